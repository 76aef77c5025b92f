WITH pieces AS (
  SELECT tax_year, string_split(value, ',') AS f, len(string_split(rtrim(value, ','), ',')) AS n FROM agi_lines),
kept AS (
  SELECT DISTINCT tax_year, f[3] AS z, f[2] AS state, f[4], f[5] AS n1, f[23] AS income, f[71], f[75], f[80], f[81], f[97]
  FROM pieces WHERE n >= 97 AND regexp_full_match(f[3], '[0-9]{1,5}') AND TRY_CAST(f[3] AS INT) BETWEEN 1 AND 99998),
typed AS (
  SELECT tax_year, state, lpad(z, 5, '0') AS zipcode, TRY_CAST(n1 AS DOUBLE) AS n1, TRY_CAST(income AS DOUBLE) AS income FROM kept),
years AS (SELECT tax_year, lag(tax_year) OVER (ORDER BY tax_year) AS before FROM (SELECT DISTINCT tax_year FROM typed)),
sums AS (SELECT tax_year, state, count(DISTINCT zipcode) AS zips, sum(n1) AS returns, sum(income) AS income FROM typed GROUP BY ALL),
keys AS (
  SELECT y.tax_year, y.before, s.state FROM years y JOIN (SELECT DISTINCT tax_year, state FROM typed) s ON s.tax_year IN (y.tax_year, y.before)
  GROUP BY ALL)
SELECT k.tax_year, k.state, coalesce(now.zips, 0) AS zips,
  CASE WHEN k.before IS NOT NULL THEN (SELECT count(DISTINCT a.zipcode) FROM typed a WHERE a.tax_year = k.tax_year AND a.state = k.state
    AND NOT EXISTS (SELECT 1 FROM typed b WHERE b.tax_year = k.before AND b.state = k.state AND b.zipcode = a.zipcode)) END AS new_zips,
  CASE WHEN k.before IS NOT NULL THEN (SELECT count(DISTINCT a.zipcode) FROM typed a WHERE a.tax_year = k.before AND a.state = k.state
    AND NOT EXISTS (SELECT 1 FROM typed b WHERE b.tax_year = k.tax_year AND b.state = k.state AND b.zipcode = a.zipcode)) END AS lost_zips,
  now.returns, now.income,
  (now.returns - old.returns) / nullif(old.returns, 0) * 100 AS returns_change,
  (now.income - old.income) / nullif(old.income, 0) * 100 AS income_change
FROM keys k
LEFT JOIN sums now ON now.tax_year = k.tax_year AND now.state = k.state
LEFT JOIN sums old ON old.tax_year = k.before AND old.state = k.state
