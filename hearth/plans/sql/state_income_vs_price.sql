-- Per state: mean income after income taxes, mean price and mean gap over matched 2018 ZIPs.
WITH inc AS (
  SELECT zipcode, state, (sum(total_income) - sum(state_and_local)) * 1000 / NULLIF(sum(n1), 0) AS post_tax_income
  FROM agi_zip WHERE tax_year = 2018 GROUP BY zipcode, state
), price AS (
  SELECT zipcode, avg(median_listing_price) AS avg_median_listing_price
  FROM inventory_zip WHERE date_col BETWEEN 201801 AND 201812 GROUP BY zipcode
)
SELECT state, avg(post_tax_income) AS avg_post_tax_income, avg(avg_median_listing_price) AS avg_median_listing_price,
       avg(post_tax_income - avg_median_listing_price) AS avg_diff
FROM inc JOIN price ON inc.zipcode = price.zipcode
GROUP BY state
ORDER BY avg_diff ASC NULLS LAST, state ASC
