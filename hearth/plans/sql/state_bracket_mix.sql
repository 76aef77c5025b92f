-- Per state, tax year and bracket: summed returns and percentage of the state's returns that year.
WITH b AS (
  SELECT state, tax_year, agi_stub, sum(n1) AS n1 FROM agi_zip GROUP BY state, tax_year, agi_stub
), t AS (
  SELECT state, tax_year, sum(n1) AS total FROM agi_zip GROUP BY state, tax_year
)
SELECT b.state, b.tax_year, b.agi_stub, b.n1, 100 * b.n1 / NULLIF(t.total, 0) AS percentage
FROM b JOIN t ON b.state = t.state AND b.tax_year = t.tax_year
