-- Ten California-range ZIPs needing the most years of income after income taxes to pay the price (2018).
WITH inc AS (
  SELECT zipcode, state, (sum(total_income) - sum(state_and_local)) * 1000 / NULLIF(sum(n1), 0) AS post_tax_income
  FROM agi_zip WHERE tax_year = 2018 AND zipcode BETWEEN '90001' AND '96162' GROUP BY zipcode, state
), price AS (
  SELECT zipcode, avg(median_listing_price) AS avg_median_listing_price
  FROM inventory_zip WHERE date_col BETWEEN 201801 AND 201812 AND zipcode BETWEEN '90001' AND '96162'
  GROUP BY zipcode
)
SELECT inc.zipcode, inc.state, post_tax_income, avg_median_listing_price,
       post_tax_income - avg_median_listing_price AS diff,
       avg_median_listing_price / NULLIF(post_tax_income, 0) AS years
FROM inc JOIN price ON inc.zipcode = price.zipcode
ORDER BY years DESC NULLS LAST, zipcode ASC, state ASC
LIMIT 10
