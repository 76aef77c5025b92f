-- Per state: matched ZIPs, mean income measures, mean price, and years as ratios of means (2018).
WITH inc AS (
  SELECT zipcode, state,
         sum(total_income) * 1000 / NULLIF(sum(n1), 0) AS gross_income,
         (sum(total_income) - sum(state_and_local)) * 1000 / NULLIF(sum(n1), 0) AS net_income_tax,
         (sum(total_income) - sum(state_and_local) - sum(real_estate)) * 1000 / NULLIF(sum(n1), 0) AS net_all_tax
  FROM agi_zip WHERE tax_year = 2018 GROUP BY zipcode, state
), price AS (
  SELECT zipcode, avg(median_listing_price) AS avg_median_listing_price
  FROM inventory_zip WHERE date_col BETWEEN 201801 AND 201812 GROUP BY zipcode
), s AS (
  SELECT state, count(*) AS matched_zips,
         avg(gross_income) AS mean_gross, avg(net_income_tax) AS mean_income_tax,
         avg(net_all_tax) AS mean_all_tax, avg(avg_median_listing_price) AS mean_price
  FROM inc JOIN price ON inc.zipcode = price.zipcode GROUP BY state
)
SELECT state, matched_zips, mean_gross, mean_income_tax, mean_all_tax, mean_price,
       mean_price / NULLIF(mean_gross, 0) AS years_gross,
       mean_price / NULLIF(mean_income_tax, 0) AS years_income_tax,
       mean_price / NULLIF(mean_all_tax, 0) AS years_all_tax
FROM s
