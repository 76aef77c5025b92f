-- Every matched ZIP: gross income per return against mean median price, by gap (2018).
WITH inc AS (
  SELECT zipcode, state, sum(total_income) * 1000 / NULLIF(sum(n1), 0) AS avg_income
  FROM agi_zip WHERE tax_year = 2018 GROUP BY zipcode, state
), price AS (
  SELECT zipcode, avg(median_listing_price) AS avg_median_listing_price
  FROM inventory_zip WHERE date_col BETWEEN 201801 AND 201812 GROUP BY zipcode
)
SELECT inc.zipcode, inc.state, avg_income, avg_median_listing_price, avg_income - avg_median_listing_price AS diff
FROM inc JOIN price ON inc.zipcode = price.zipcode
ORDER BY diff ASC NULLS LAST, zipcode ASC, state ASC

