-- Cleaned 2018 listings: lines of at least 36 comma pieces, not headers, month text within
-- '201801'..'201812'; eight pieces with '*' removed, counted, then typed.
WITH p AS (
  SELECT string_split(regexp_replace(value, ',+$', ''), ',') AS f FROM inventory_lines
), kept AS (
  SELECT replace(f[1], '*', '') AS date_col, replace(f[2], '*', '') AS zipcode, replace(f[6], '*', '') AS median_listing_price, replace(f[9], '*', '') AS active_listing_count, replace(f[27], '*', '') AS median_per_sq_ft, replace(f[30], '*', '') AS median_sq_ft, replace(f[33], '*', '') AS avg_listing_price, replace(f[36], '*', '') AS total_listing_count
  FROM p WHERE len(f) >= 36 AND f[1] <> 'month_date_yyyymm' AND f[1] BETWEEN '201801' AND '201812'
), g AS (
  SELECT date_col, zipcode, median_listing_price, active_listing_count, median_per_sq_ft, median_sq_ft, avg_listing_price, total_listing_count, count(*) AS dup_count FROM kept GROUP BY date_col, zipcode, median_listing_price, active_listing_count, median_per_sq_ft, median_sq_ft, avg_listing_price, total_listing_count
)
SELECT CAST(CASE WHEN CASE WHEN regexp_full_match(date_col, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(date_col AS DOUBLE)) THEN TRY_CAST(date_col AS DOUBLE) END = floor(CASE WHEN regexp_full_match(date_col, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(date_col AS DOUBLE)) THEN TRY_CAST(date_col AS DOUBLE) END) THEN CASE WHEN regexp_full_match(date_col, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(date_col AS DOUBLE)) THEN TRY_CAST(date_col AS DOUBLE) END END AS INTEGER) AS date_col, CASE WHEN regexp_full_match(zipcode, '[0-9]{1,5}') THEN lpad(zipcode, 5, '0') ELSE zipcode END AS zipcode,
       CASE WHEN regexp_full_match(median_listing_price, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(median_listing_price AS DOUBLE)) THEN TRY_CAST(median_listing_price AS DOUBLE) END AS median_listing_price,
       CASE WHEN regexp_full_match(active_listing_count, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(active_listing_count AS DOUBLE)) THEN TRY_CAST(active_listing_count AS DOUBLE) END AS active_listing_count,
       CASE WHEN regexp_full_match(median_per_sq_ft, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(median_per_sq_ft AS DOUBLE)) THEN TRY_CAST(median_per_sq_ft AS DOUBLE) END AS median_per_sq_ft,
       CASE WHEN regexp_full_match(median_sq_ft, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(median_sq_ft AS DOUBLE)) THEN TRY_CAST(median_sq_ft AS DOUBLE) END AS median_sq_ft,
       CASE WHEN regexp_full_match(avg_listing_price, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(avg_listing_price AS DOUBLE)) THEN TRY_CAST(avg_listing_price AS DOUBLE) END AS avg_listing_price,
       CASE WHEN regexp_full_match(total_listing_count, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(total_listing_count AS DOUBLE)) THEN TRY_CAST(total_listing_count AS DOUBLE) END AS total_listing_count,
       dup_count
FROM g
