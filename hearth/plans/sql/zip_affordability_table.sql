-- Matched ZIPs of 2018: income measures, mean median price and years of each income to pay it.
WITH inc AS (
  SELECT zipcode, state,
         sum(total_income) * 1000 / NULLIF(sum(n1), 0) AS gross_income,
         (sum(total_income) - sum(state_and_local)) * 1000 / NULLIF(sum(n1), 0) AS net_income_tax,
         (sum(total_income) - sum(state_and_local) - sum(real_estate)) * 1000 / NULLIF(sum(n1), 0) AS net_all_tax
  FROM agi_zip WHERE tax_year = 2018 GROUP BY zipcode, state
), price AS (
  SELECT zipcode, avg(median_listing_price) AS avg_median_listing_price
  FROM inventory_zip WHERE date_col BETWEEN 201801 AND 201812 GROUP BY zipcode
)
SELECT inc.zipcode, inc.state, gross_income, net_income_tax, net_all_tax, avg_median_listing_price,
       avg_median_listing_price / NULLIF(gross_income, 0) AS years_gross,
       avg_median_listing_price / NULLIF(net_income_tax, 0) AS years_income_tax,
       avg_median_listing_price / NULLIF(net_all_tax, 0) AS years_all_tax
FROM inc JOIN price ON inc.zipcode = price.zipcode
