-- Lines, words (runs of characters other than space, tab, CR, LF) and UTF-8 bytes plus one
-- newline per line, of raw lines and of cleaned counted-text lines.
WITH i_p AS (
  SELECT tax_year, string_split(regexp_replace(value, ',+$', ''), ',') AS f FROM agi_lines
), i_kept AS (
  SELECT tax_year, f[3] AS zipcode, f[2] AS state, f[4] AS agi_stub, f[5] AS n1, f[23] AS total_income, f[71] AS state_and_local, f[75] AS real_estate, f[80] AS num_paid, f[81] AS paid_amount, f[97] AS taxable_amount
  FROM i_p WHERE len(f) >= 97 AND regexp_full_match(f[3], '[0-9]{1,5}') AND TRY_CAST(f[3] AS INTEGER) BETWEEN 1 AND 99998
), i_g AS (
  SELECT tax_year, zipcode, state, agi_stub, n1, total_income, state_and_local, real_estate, num_paid, paid_amount, taxable_amount, count(*) AS dup_count FROM i_kept GROUP BY tax_year, zipcode, state, agi_stub, n1, total_income, state_and_local, real_estate, num_paid, paid_amount, taxable_amount
), i_lines AS (
  SELECT tax_year, concat_ws(',', coalesce(zipcode, ''), coalesce(state, ''), coalesce(agi_stub, ''), coalesce(n1, ''), coalesce(total_income, ''), coalesce(state_and_local, ''), coalesce(real_estate, ''), coalesce(num_paid, ''), coalesce(paid_amount, ''), coalesce(taxable_amount, '')) || chr(9) || CAST(dup_count AS VARCHAR) AS line FROM i_g
), l_p AS (
  SELECT string_split(regexp_replace(value, ',+$', ''), ',') AS f FROM inventory_lines
), l_kept AS (
  SELECT replace(f[1], '*', '') AS date_col, replace(f[2], '*', '') AS zipcode, replace(f[6], '*', '') AS median_listing_price, replace(f[9], '*', '') AS active_listing_count, replace(f[27], '*', '') AS median_per_sq_ft, replace(f[30], '*', '') AS median_sq_ft, replace(f[33], '*', '') AS avg_listing_price, replace(f[36], '*', '') AS total_listing_count
  FROM l_p WHERE len(f) >= 36 AND f[1] <> 'month_date_yyyymm' AND f[1] BETWEEN '201801' AND '201812'
), l_g AS (
  SELECT date_col, zipcode, median_listing_price, active_listing_count, median_per_sq_ft, median_sq_ft, avg_listing_price, total_listing_count, count(*) AS dup_count FROM l_kept GROUP BY date_col, zipcode, median_listing_price, active_listing_count, median_per_sq_ft, median_sq_ft, avg_listing_price, total_listing_count
), l_lines AS (
  SELECT concat_ws(',', coalesce(date_col, ''), coalesce(zipcode, ''), coalesce(median_listing_price, ''), coalesce(active_listing_count, ''), coalesce(median_per_sq_ft, ''), coalesce(median_sq_ft, ''), coalesce(avg_listing_price, ''), coalesce(total_listing_count, '')) || chr(9) || CAST(dup_count AS VARCHAR) AS line FROM l_g
), sizes AS (
  SELECT 'income_raw' AS dataset, value AS t FROM agi_lines
  UNION ALL SELECT 'listings_raw', value FROM inventory_lines
  UNION ALL SELECT 'income_clean', line FROM i_lines
  UNION ALL SELECT 'listings_clean', line FROM l_lines
), names AS (
  SELECT * FROM (VALUES ('income_raw'), ('listings_raw'), ('income_clean'), ('listings_clean')) v(dataset)
)
SELECT n.dataset, count(s.t) AS lines,
       CAST(coalesce(sum(len(regexp_extract_all(s.t, '[^ \t\r\n]+'))), 0) AS BIGINT) AS words,
       CAST(coalesce(sum(octet_length(encode(s.t)) + 1), 0) AS BIGINT) AS bytes
FROM names n LEFT JOIN sizes s ON n.dataset = s.dataset
GROUP BY n.dataset
