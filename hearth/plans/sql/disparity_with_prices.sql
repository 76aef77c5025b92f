-- California-range bracket disparity beside four mean listing measures, by bracket-6 share (2018).
WITH region AS (
  SELECT * FROM agi_zip WHERE tax_year = 2018 AND zipcode BETWEEN '90001' AND '96162'
), z AS (
  SELECT zipcode, sum(n1) AS total_n1,
         sum(CASE WHEN agi_stub = 1 THEN n1 END) AS low_n1,
         sum(CASE WHEN agi_stub = 6 THEN n1 END) AS high_n1
  FROM region GROUP BY zipcode
  HAVING count(*) FILTER (WHERE agi_stub = 1) > 0 AND count(*) FILTER (WHERE agi_stub = 6) > 0
), p AS (
  SELECT zipcode, total_n1, 100 * low_n1 / NULLIF(total_n1, 0) AS percentage_low,
         100 * high_n1 / NULLIF(total_n1, 0) AS percentage_high
  FROM z
), m AS (
  SELECT zipcode, avg(median_listing_price) AS med, avg(active_listing_count) AS act,
         avg(median_per_sq_ft) AS med_sq, avg(avg_listing_price) AS avg_l
  FROM inventory_zip WHERE date_col BETWEEN 201801 AND 201812 GROUP BY zipcode
)
SELECT p.zipcode, total_n1, percentage_low, percentage_high, percentage_high - percentage_low AS diff,
       med, act, med_sq, avg_l
FROM p JOIN m ON p.zipcode = m.zipcode
ORDER BY percentage_high DESC NULLS LAST, zipcode ASC
LIMIT 10
