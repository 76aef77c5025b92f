-- Closed-form one-feature elastic net (lambda 0.3, alpha 0.8, standardised) of avg_median_per_sq_ft
-- on post-tax income over training rows, with training and held-out fit.
WITH inc AS (
  SELECT zipcode, state, (sum(total_income) - sum(state_and_local)) * 1000 / NULLIF(sum(n1), 0) AS post_tax_income
  FROM agi_zip WHERE tax_year = 2018 GROUP BY zipcode, state
), price AS (
  SELECT zipcode, avg(median_per_sq_ft) AS avg_median_per_sq_ft
  FROM inventory_zip WHERE date_col BETWEEN 201801 AND 201812 GROUP BY zipcode
), split AS (
  SELECT inc.zipcode, inc.state, post_tax_income, avg_median_per_sq_ft,
         CAST(CAST(('0x' || substr(md5('42:' || inc.zipcode), 1, 8)) AS BIGINT) % 100 AS INTEGER) AS bucket
  FROM inc JOIN price ON inc.zipcode = price.zipcode
  WHERE post_tax_income IS NOT NULL AND avg_median_per_sq_ft IS NOT NULL
), rows AS (
  SELECT *, bucket < 70 AS is_train FROM split
), st AS (
  SELECT count(*) AS n, avg(post_tax_income) AS mx, avg(avg_median_per_sq_ft) AS my,
         stddev_pop(post_tax_income) AS sx, stddev_pop(avg_median_per_sq_ft) AS sy, corr(post_tax_income, avg_median_per_sq_ft) AS r
  FROM rows WHERE is_train
), coef AS (
  SELECT CASE WHEN sx = 0 OR sy = 0 OR r IS NULL OR isnan(r) THEN 0.0
              ELSE sign(r) * greatest(abs(r) * sy - 0.3 * 0.8, 0.0) / (sx * (1 + 0.3 * (1 - 0.8) / sy)) END AS slope,
         mx, my
  FROM st
), line AS (
  SELECT slope, my - slope * mx AS intercept FROM coef
), scored AS (
  SELECT rows.*, (SELECT intercept FROM line) + (SELECT slope FROM line) * post_tax_income AS prediction FROM rows
), m AS (
  SELECT count(*) FILTER (WHERE is_train) AS train_rows, count(*) FILTER (WHERE NOT is_train) AS test_rows,
         sum((avg_median_per_sq_ft - prediction) ^ 2) FILTER (WHERE is_train) AS train_res,
         sum((avg_median_per_sq_ft - prediction) ^ 2) FILTER (WHERE NOT is_train) AS test_res,
         var_pop(avg_median_per_sq_ft) FILTER (WHERE is_train) AS train_var,
         var_pop(avg_median_per_sq_ft) FILTER (WHERE NOT is_train) AS test_var
  FROM scored
)
SELECT (SELECT slope FROM line) AS slope, (SELECT intercept FROM line) AS intercept,
       sqrt(train_res / NULLIF(train_rows, 0)) AS train_rmse,
       1 - train_res / NULLIF(train_var * train_rows, 0) AS train_r2,
       CASE WHEN test_rows >= 2 THEN 1 - test_res / NULLIF(test_var * test_rows, 0) END AS test_r2,
       CAST(train_rows AS BIGINT) AS train_rows, CAST(test_rows AS BIGINT) AS test_rows
FROM m
