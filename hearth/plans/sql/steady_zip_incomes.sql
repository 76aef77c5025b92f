WITH cells AS (
  SELECT tax_year, state, zipcode, sum(n1) AS n, sum(total_income) * 1000 / sum(n1) AS m
  FROM agi_zip WHERE n1 IS NOT NULL AND total_income IS NOT NULL GROUP BY tax_year, state, zipcode, agi_stub HAVING sum(n1) > 0),
zips AS (SELECT tax_year, state, zipcode, sum(n) AS n, sum(n * m) / sum(n) AS r FROM cells GROUP BY ALL),
states AS (SELECT tax_year, state, sum(n) AS w, sum(n * r) / sum(n) AS m FROM zips GROUP BY ALL),
within AS (
  SELECT tax_year, sum(c.n * (c.m - z.r) ** 2) / sum(c.n) AS v FROM cells c JOIN zips z USING (tax_year, state, zipcode) GROUP BY ALL),
between_zips AS (
  SELECT tax_year, sum(z.n * (z.r - s.m) ** 2) AS s, count(*) AS z, count(DISTINCT state) AS g, sum(z.n) AS t, sum(z.n ** 2 / s.w) AS u
  FROM zips z JOIN states s USING (tax_year, state) GROUP BY ALL),
spread AS (SELECT tax_year, v, CASE WHEN t <> u THEN greatest(0, (s - (z - g) * v) / (t - u)) END AS t FROM within JOIN between_zips USING (tax_year))
SELECT zipcode, state, tax_year, r AS raw_income, coalesce(m + (r - m) * n * t / nullif(n * t + v, 0), r) AS steady_income
FROM zips JOIN states USING (tax_year, state) JOIN spread USING (tax_year)
