-- Every 2018 ZIP and bracket: summed returns and percentage of the ZIP's returns.
WITH b AS (
  SELECT zipcode, agi_stub, sum(n1) AS n1 FROM agi_zip WHERE tax_year = 2018 GROUP BY zipcode, agi_stub
), t AS (
  SELECT zipcode, sum(n1) AS total FROM agi_zip WHERE tax_year = 2018 GROUP BY zipcode
)
SELECT b.zipcode, b.agi_stub, b.n1, 100 * b.n1 / NULLIF(t.total, 0) AS percentage
FROM b JOIN t ON b.zipcode = t.zipcode
