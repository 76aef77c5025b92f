-- First and last ten 2018 cleaned income lines (text, tab, count) in byte order.
WITH p AS (
  SELECT tax_year, string_split(regexp_replace(value, ',+$', ''), ',') AS f FROM agi_lines
), kept AS (
  SELECT tax_year, f[3] AS zipcode, f[2] AS state, f[4] AS agi_stub, f[5] AS n1, f[23] AS total_income, f[71] AS state_and_local, f[75] AS real_estate, f[80] AS num_paid, f[81] AS paid_amount, f[97] AS taxable_amount
  FROM p WHERE len(f) >= 97 AND regexp_full_match(f[3], '[0-9]{1,5}') AND TRY_CAST(f[3] AS INTEGER) BETWEEN 1 AND 99998
), g AS (
  SELECT tax_year, zipcode, state, agi_stub, n1, total_income, state_and_local, real_estate, num_paid, paid_amount, taxable_amount, count(*) AS dup_count FROM kept GROUP BY tax_year, zipcode, state, agi_stub, n1, total_income, state_and_local, real_estate, num_paid, paid_amount, taxable_amount
), lines AS (
  SELECT tax_year, concat_ws(',', coalesce(zipcode, ''), coalesce(state, ''), coalesce(agi_stub, ''), coalesce(n1, ''), coalesce(total_income, ''), coalesce(state_and_local, ''), coalesce(real_estate, ''), coalesce(num_paid, ''), coalesce(paid_amount, ''), coalesce(taxable_amount, '')) || chr(9) || CAST(dup_count AS VARCHAR) AS line FROM g
), y AS (
  SELECT line FROM lines WHERE tax_year = 2018
), h AS (
  SELECT 'head' AS "end", line FROM y ORDER BY line ASC LIMIT 10
), t AS (
  SELECT 'tail' AS "end", line FROM y ORDER BY line DESC LIMIT 10
)
SELECT "end", CAST(row_number() OVER (PARTITION BY "end" ORDER BY line) AS INTEGER) AS position, line
FROM (SELECT * FROM h UNION ALL SELECT * FROM t)
