-- Numeric minimum and maximum of every listing column other than the ZIP over all rows.
SELECT 'date_col' AS column_name, CAST(min(date_col) AS DOUBLE) AS min_value, CAST(max(date_col) AS DOUBLE) AS max_value FROM inventory_zip
UNION ALL SELECT 'median_listing_price', min(median_listing_price), max(median_listing_price) FROM inventory_zip
UNION ALL SELECT 'active_listing_count', min(active_listing_count), max(active_listing_count) FROM inventory_zip
UNION ALL SELECT 'median_per_sq_ft', min(median_per_sq_ft), max(median_per_sq_ft) FROM inventory_zip
UNION ALL SELECT 'median_sq_ft', min(median_sq_ft), max(median_sq_ft) FROM inventory_zip
UNION ALL SELECT 'avg_listing_price', min(avg_listing_price), max(avg_listing_price) FROM inventory_zip
UNION ALL SELECT 'total_listing_count', min(total_listing_count), max(total_listing_count) FROM inventory_zip
