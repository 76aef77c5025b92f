-- Count, mean, sample deviation, minimum and maximum of feature and label over training rows.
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
)
SELECT 'post_tax_income' AS column_name, count(post_tax_income) AS count, avg(post_tax_income) AS mean,
       stddev_samp(post_tax_income) AS stddev, min(post_tax_income) AS min, max(post_tax_income) AS max
FROM rows WHERE is_train
UNION ALL
SELECT 'avg_median_listing_price', count(avg_median_listing_price), avg(avg_median_listing_price),
       stddev_samp(avg_median_listing_price), min(avg_median_listing_price), max(avg_median_listing_price)
FROM rows WHERE is_train
