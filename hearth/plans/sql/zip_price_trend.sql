-- Per ZIP and calendar year, mean median listing price and its change from the preceding year.
WITH y AS (
  SELECT zipcode, CAST(floor(date_col / 100) AS INTEGER) AS year, avg(median_listing_price) AS avg_median_listing_price
  FROM inventory_zip WHERE date_col % 100 BETWEEN 1 AND 12
  GROUP BY 1, 2
)
SELECT cur.zipcode, cur.year, cur.avg_median_listing_price,
       cur.avg_median_listing_price - prev.avg_median_listing_price AS change,
       (cur.avg_median_listing_price - prev.avg_median_listing_price) * 100
         / NULLIF(prev.avg_median_listing_price, 0) AS change_pct
FROM y cur LEFT JOIN y prev ON cur.zipcode = prev.zipcode AND prev.year = cur.year - 1
