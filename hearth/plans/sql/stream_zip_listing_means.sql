-- After all rows arrive, per-ZIP means of four 2018 listing measures (repeats and revisions counted).
SELECT zipcode, avg(median_listing_price) AS avg_median_listing_price,
       avg(active_listing_count) AS avg_active_listing_count,
       avg(median_per_sq_ft) AS avg_median_per_sq_ft, avg(avg_listing_price) AS avg_avg_listing_price
FROM inventory_zip WHERE date_col BETWEEN 201801 AND 201812
GROUP BY zipcode
