WITH cells AS (
  SELECT zipcode, state, tax_year, agi_stub, sum(n1) AS n, sum(total_income) / sum(n1) AS m
  FROM agi_zip WHERE n1 IS NOT NULL AND total_income IS NOT NULL GROUP BY ALL HAVING sum(n1) > 0),
sums AS (SELECT zipcode, state, tax_year, count(*) AS brackets, sum(n) AS n, sum(n * m) / sum(n) AS m FROM cells GROUP BY ALL),
pairs AS (
  SELECT a.zipcode, a.state, a.tax_year, sum(a.n * b.n * abs(a.m - b.m)) AS apart
  FROM cells a JOIN cells b USING (zipcode, state, tax_year) GROUP BY ALL)
SELECT zipcode, state, tax_year, brackets, CASE WHEN m > 0 THEN apart / (2 * n * n * m) END AS gini
FROM sums JOIN pairs USING (zipcode, state, tax_year)
