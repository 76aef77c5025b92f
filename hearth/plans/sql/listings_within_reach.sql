WITH brackets AS (
  SELECT tax_year AS year, state, agi_stub, (sum(total_income) - sum(state_and_local) - sum(real_estate)) * 1000 / nullif(sum(n1), 0) AS income
  FROM agi_zip GROUP BY ALL),
listings AS (
  SELECT a.year, a.state, i.median_listing_price AS price, i.active_listing_count AS homes
  FROM inventory_zip i JOIN (SELECT DISTINCT tax_year AS year, state, zipcode FROM agi_zip) a
    ON a.zipcode = i.zipcode AND i.date_col BETWEEN a.year * 100 + 1 AND a.year * 100 + 12
  WHERE i.median_listing_price IS NOT NULL AND i.active_listing_count > 0)
SELECT year, state, agi_stub, income, sum(homes) AS homes,
  CASE WHEN income IS NOT NULL THEN coalesce(sum(homes) FILTER (price <= 3 * income), 0) / sum(homes) * 100 END AS share
FROM listings JOIN brackets USING (year, state) GROUP BY year, state, agi_stub, income
