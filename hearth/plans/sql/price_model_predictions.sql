-- Held-out ZIPs scored by the closed-form elastic-net line of avg_median_listing_price on post-tax income.
WITH inc AS (
  SELECT zipcode, state, (sum(total_income) - sum(state_and_local)) * 1000 / NULLIF(sum(n1), 0) AS post_tax_income
  FROM agi_zip WHERE tax_year = 2018 GROUP BY zipcode, state
), price AS (
  SELECT zipcode, avg(median_listing_price) AS avg_median_listing_price
  FROM inventory_zip WHERE date_col BETWEEN 201801 AND 201812 GROUP BY zipcode
), split AS (
  SELECT inc.zipcode, inc.state, post_tax_income, avg_median_listing_price,
         CAST(CAST(('0x' || substr(md5('42:' || inc.zipcode), 1, 8)) AS BIGINT) % 100 AS INTEGER) AS bucket
  FROM inc JOIN price ON inc.zipcode = price.zipcode
  WHERE post_tax_income IS NOT NULL AND avg_median_listing_price IS NOT NULL
), rows AS (
  SELECT *, bucket < 70 AS is_train FROM split
), st AS (
  SELECT count(*) AS n, avg(post_tax_income) AS mx, avg(avg_median_listing_price) AS my,
         stddev_pop(post_tax_income) AS sx, stddev_pop(avg_median_listing_price) AS sy, corr(post_tax_income, avg_median_listing_price) AS r
  FROM rows WHERE is_train
), coef AS (
  SELECT CASE WHEN sx = 0 OR sy = 0 OR r IS NULL OR isnan(r) THEN 0.0
              ELSE sign(r) * greatest(abs(r) * sy - 0.3 * 0.8, 0.0) / (sx * (1 + 0.3 * (1 - 0.8) / sy)) END AS slope,
         mx, my
  FROM st
), line AS (
  SELECT slope, my - slope * mx AS intercept FROM coef
)
SELECT zipcode, state, post_tax_income, avg_median_listing_price,
       (SELECT intercept FROM line) + (SELECT slope FROM line) * post_tax_income AS prediction
FROM rows WHERE NOT is_train
