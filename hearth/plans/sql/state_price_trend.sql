-- Per state and year: mean of ZIP yearly mean median prices over ZIPs with income rows of that state and year,
-- and the change from the preceding year.
WITH y AS (
  SELECT CAST(floor(date_col / 100) AS INTEGER) AS year, zipcode, avg(median_listing_price) AS zip_price
  FROM inventory_zip WHERE date_col % 100 BETWEEN 1 AND 12 GROUP BY 1, 2
), s AS (
  SELECT DISTINCT tax_year AS year, zipcode, state FROM agi_zip
), p AS (
  SELECT s.state, y.year, count(*) AS matched_zips, avg(zip_price) AS avg_price
  FROM y JOIN s ON y.year = s.year AND y.zipcode = s.zipcode
  GROUP BY s.state, y.year
)
SELECT cur.state, cur.year, cur.matched_zips, cur.avg_price,
       cur.avg_price - prev.avg_price AS change,
       (cur.avg_price - prev.avg_price) * 100 / NULLIF(prev.avg_price, 0) AS change_pct
FROM p cur LEFT JOIN p prev ON cur.state = prev.state AND prev.year = cur.year - 1
