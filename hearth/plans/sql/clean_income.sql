-- Cleaned income: lines of at least 97 comma pieces (trailing empty pieces dropped) whose
-- ZIP is 1-5 digits numbering 1..99998; ten projected text fields counted per tax year, then typed.
WITH p AS (
  SELECT tax_year, string_split(regexp_replace(value, ',+$', ''), ',') AS f FROM agi_lines
), kept AS (
  SELECT tax_year, f[3] AS zipcode, f[2] AS state, f[4] AS agi_stub, f[5] AS n1, f[23] AS total_income, f[71] AS state_and_local, f[75] AS real_estate, f[80] AS num_paid, f[81] AS paid_amount, f[97] AS taxable_amount
  FROM p WHERE len(f) >= 97 AND regexp_full_match(f[3], '[0-9]{1,5}') AND TRY_CAST(f[3] AS INTEGER) BETWEEN 1 AND 99998
), g AS (
  SELECT tax_year, zipcode, state, agi_stub, n1, total_income, state_and_local, real_estate, num_paid, paid_amount, taxable_amount, count(*) AS dup_count FROM kept GROUP BY tax_year, zipcode, state, agi_stub, n1, total_income, state_and_local, real_estate, num_paid, paid_amount, taxable_amount
)
SELECT CASE WHEN regexp_full_match(zipcode, '[0-9]{1,5}') THEN lpad(zipcode, 5, '0') ELSE zipcode END AS zipcode, state, CAST(CASE WHEN CASE WHEN regexp_full_match(agi_stub, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(agi_stub AS DOUBLE)) THEN TRY_CAST(agi_stub AS DOUBLE) END = floor(CASE WHEN regexp_full_match(agi_stub, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(agi_stub AS DOUBLE)) THEN TRY_CAST(agi_stub AS DOUBLE) END) THEN CASE WHEN regexp_full_match(agi_stub, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(agi_stub AS DOUBLE)) THEN TRY_CAST(agi_stub AS DOUBLE) END END AS INTEGER) AS agi_stub,
       CASE WHEN regexp_full_match(n1, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(n1 AS DOUBLE)) THEN TRY_CAST(n1 AS DOUBLE) END AS n1,
       CASE WHEN regexp_full_match(total_income, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(total_income AS DOUBLE)) THEN TRY_CAST(total_income AS DOUBLE) END AS total_income,
       CASE WHEN regexp_full_match(state_and_local, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(state_and_local AS DOUBLE)) THEN TRY_CAST(state_and_local AS DOUBLE) END AS state_and_local,
       CASE WHEN regexp_full_match(real_estate, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(real_estate AS DOUBLE)) THEN TRY_CAST(real_estate AS DOUBLE) END AS real_estate,
       CASE WHEN regexp_full_match(num_paid, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(num_paid AS DOUBLE)) THEN TRY_CAST(num_paid AS DOUBLE) END AS num_paid,
       CASE WHEN regexp_full_match(paid_amount, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(paid_amount AS DOUBLE)) THEN TRY_CAST(paid_amount AS DOUBLE) END AS paid_amount,
       CASE WHEN regexp_full_match(taxable_amount, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(taxable_amount AS DOUBLE)) THEN TRY_CAST(taxable_amount AS DOUBLE) END AS taxable_amount,
       tax_year, dup_count
FROM g
