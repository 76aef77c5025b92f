-- Raw listing lines the cleaner drops, with the first reason: 'short', 'header', 'out_of_range'.
WITH p AS (
  SELECT value, string_split(regexp_replace(value, ',+$', ''), ',') AS f FROM inventory_lines
), r AS (
  SELECT value,
         CASE WHEN len(f) < 36 THEN 'short'
              WHEN f[1] = 'month_date_yyyymm' THEN 'header'
              WHEN NOT coalesce(f[1] BETWEEN '201801' AND '201812', false) THEN 'out_of_range' END AS reason
  FROM p
)
SELECT value, reason FROM r WHERE reason IS NOT NULL
