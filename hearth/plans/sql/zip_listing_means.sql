-- Five ZIPs with the highest mean median listing price over 2018 months.
SELECT zipcode, avg(median_listing_price) AS avg_median_listing_price,
       avg(active_listing_count) AS avg_active_listing_count,
       avg(median_per_sq_ft) AS avg_median_per_sq_ft, avg(avg_listing_price) AS avg_avg_listing_price
FROM inventory_zip WHERE date_col BETWEEN 201801 AND 201812
GROUP BY zipcode
ORDER BY avg_median_listing_price DESC NULLS LAST, zipcode ASC
LIMIT 5
