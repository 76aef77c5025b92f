-- (month, ZIP) keys with more than one listing row: row counts, distinct rows and value spread.
SELECT date_col, zipcode, count(*) AS rows,
       count(DISTINCT (date_col, zipcode, median_listing_price, active_listing_count, median_per_sq_ft, median_sq_ft,
                       avg_listing_price, total_listing_count)) AS distinct_rows,
       min(median_listing_price) AS min_median_listing_price, max(median_listing_price) AS max_median_listing_price,
       min(active_listing_count) AS min_active_listing_count, max(active_listing_count) AS max_active_listing_count
FROM inventory_zip
GROUP BY date_col, zipcode
HAVING count(*) > 1
