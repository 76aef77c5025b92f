-- Ten states needing the most years of income after all taxes to pay the mean price (2018).
WITH inc AS (
  SELECT zipcode, state,
         (sum(total_income) - sum(state_and_local) - sum(real_estate)) * 1000 / NULLIF(sum(n1), 0) AS post_tax_income
  FROM agi_zip WHERE tax_year = 2018 GROUP BY zipcode, state
), price AS (
  SELECT zipcode, avg(median_listing_price) AS avg_median_listing_price
  FROM inventory_zip WHERE date_col BETWEEN 201801 AND 201812 GROUP BY zipcode
), s AS (
  SELECT state, avg(post_tax_income) AS a, avg(avg_median_listing_price) AS m,
         avg(post_tax_income - avg_median_listing_price) AS diff
  FROM inc JOIN price ON inc.zipcode = price.zipcode
  GROUP BY state
)
SELECT state, a, m, diff, m / NULLIF(a, 0) AS years
FROM s
ORDER BY years DESC NULLS LAST, state ASC
LIMIT 10
