-- One 2018 counted-text line per group of equal income rows, in byte order.
SELECT coalesce(zipcode, '') || ',' || coalesce(state, '') || ',' || coalesce(CAST(agi_stub AS VARCHAR), '') || ',' || CASE WHEN n1 IS NULL THEN '' WHEN n1 = floor(n1) AND abs(n1) < 1e15 THEN CAST(CAST(n1 AS BIGINT) AS VARCHAR) || '.0' ELSE CAST(n1 AS VARCHAR) END || ',' || CASE WHEN total_income IS NULL THEN '' WHEN total_income = floor(total_income) AND abs(total_income) < 1e15 THEN CAST(CAST(total_income AS BIGINT) AS VARCHAR) || '.0' ELSE CAST(total_income AS VARCHAR) END || ',' || CASE WHEN state_and_local IS NULL THEN '' WHEN state_and_local = floor(state_and_local) AND abs(state_and_local) < 1e15 THEN CAST(CAST(state_and_local AS BIGINT) AS VARCHAR) || '.0' ELSE CAST(state_and_local AS VARCHAR) END || ',' || CASE WHEN real_estate IS NULL THEN '' WHEN real_estate = floor(real_estate) AND abs(real_estate) < 1e15 THEN CAST(CAST(real_estate AS BIGINT) AS VARCHAR) || '.0' ELSE CAST(real_estate AS VARCHAR) END || ',' || CASE WHEN num_paid IS NULL THEN '' WHEN num_paid = floor(num_paid) AND abs(num_paid) < 1e15 THEN CAST(CAST(num_paid AS BIGINT) AS VARCHAR) || '.0' ELSE CAST(num_paid AS VARCHAR) END || ',' || CASE WHEN paid_amount IS NULL THEN '' WHEN paid_amount = floor(paid_amount) AND abs(paid_amount) < 1e15 THEN CAST(CAST(paid_amount AS BIGINT) AS VARCHAR) || '.0' ELSE CAST(paid_amount AS VARCHAR) END || ',' || CASE WHEN taxable_amount IS NULL THEN '' WHEN taxable_amount = floor(taxable_amount) AND abs(taxable_amount) < 1e15 THEN CAST(CAST(taxable_amount AS BIGINT) AS VARCHAR) || '.0' ELSE CAST(taxable_amount AS VARCHAR) END || chr(9) || CAST(count(*) AS VARCHAR) AS line
FROM agi_zip WHERE tax_year = 2018
GROUP BY zipcode, state, agi_stub, n1, total_income, state_and_local, real_estate, num_paid, paid_amount, taxable_amount
ORDER BY line
