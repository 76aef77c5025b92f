-- Years to buy per state for every year with both income (tax_year) and listings (months Y01..Y12).
WITH inc AS (
  SELECT tax_year AS year, zipcode, state,
         (sum(total_income) - sum(state_and_local) - sum(real_estate)) * 1000 / NULLIF(sum(n1), 0) AS post_tax_income
  FROM agi_zip GROUP BY tax_year, zipcode, state
), price AS (
  SELECT CAST(floor(date_col / 100) AS INTEGER) AS year, zipcode,
         avg(median_listing_price) AS avg_median_listing_price
  FROM inventory_zip WHERE date_col % 100 BETWEEN 1 AND 12
  GROUP BY 1, 2
), s AS (
  SELECT inc.year, state, avg(post_tax_income) AS a, avg(avg_median_listing_price) AS m,
         avg(post_tax_income - avg_median_listing_price) AS diff
  FROM inc JOIN price ON inc.year = price.year AND inc.zipcode = price.zipcode
  GROUP BY inc.year, state
)
SELECT year, state, a, m, diff, m / NULLIF(a, 0) AS years FROM s
