-- Raw income lines the cleaner drops: 'short' below 97 pieces, otherwise 'bad_zip'.
WITH p AS (
  SELECT value, tax_year, string_split(regexp_replace(value, ',+$', ''), ',') AS f FROM agi_lines
), r AS (
  SELECT value, tax_year,
         CASE WHEN len(f) < 97 THEN 'short'
              WHEN NOT coalesce(regexp_full_match(f[3], '[0-9]{1,5}') AND TRY_CAST(f[3] AS INTEGER) BETWEEN 1 AND 99998, false) THEN 'bad_zip' END AS reason
  FROM p
)
SELECT value, tax_year, reason FROM r WHERE reason IS NOT NULL
