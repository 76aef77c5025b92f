-- Every tax year, ZIP and bracket: summed returns and percentage of the ZIP's returns that year.
WITH b AS (
  SELECT tax_year, zipcode, agi_stub, sum(n1) AS n1 FROM agi_zip GROUP BY tax_year, zipcode, agi_stub
), t AS (
  SELECT tax_year, zipcode, sum(n1) AS total FROM agi_zip GROUP BY tax_year, zipcode
)
SELECT b.tax_year, b.zipcode, b.agi_stub, b.n1, 100 * b.n1 / NULLIF(t.total, 0) AS percentage
FROM b JOIN t ON b.tax_year = t.tax_year AND b.zipcode = t.zipcode
