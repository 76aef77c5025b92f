WITH listings AS (
  SELECT s.state, i.date_col // 100 AS year, i.median_listing_price AS price, i.active_listing_count AS homes
  FROM inventory_zip i JOIN (SELECT DISTINCT zipcode, state FROM agi_zip) s USING (zipcode)
  WHERE i.median_listing_price IS NOT NULL AND i.active_listing_count > 0 AND i.date_col % 100 BETWEEN 1 AND 12),
running AS (
  SELECT *, sum(homes) OVER (PARTITION BY state, year ORDER BY price RANGE UNBOUNDED PRECEDING) AS upto,
    sum(homes) OVER (PARTITION BY state, year) AS total FROM listings)
SELECT state, CAST(year AS INT) AS year, sum(homes) AS homes, min(price) FILTER (upto >= 0.25 * total) AS p25,
  min(price) FILTER (upto >= 0.5 * total) AS p50, min(price) FILTER (upto >= 0.75 * total) AS p75
FROM running GROUP BY ALL
