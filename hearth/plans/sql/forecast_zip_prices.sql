WITH prices AS (
  SELECT zipcode, date_col // 100 AS year, avg(median_listing_price) AS price
  FROM inventory_zip WHERE date_col % 100 BETWEEN 1 AND 12 GROUP BY ALL HAVING count(median_listing_price) > 0),
growth AS (
  SELECT a.year, sum(a.price) / nullif(sum(b.price), 0) AS growth
  FROM prices a JOIN prices b ON b.zipcode = a.zipcode AND b.year = a.year - 1 GROUP BY a.year)
SELECT p.zipcode, CAST(p.year + 1 AS INT) AS year, p.price * coalesce(g.growth, 1) AS forecast, n.price AS actual
FROM prices p LEFT JOIN growth g USING (year) LEFT JOIN prices n ON n.zipcode = p.zipcode AND n.year = p.year + 1
