-- Per state: ZIPs with 2018 income, and of those ZIPs with 2018 listings; plus listing-only ZIPs.
WITH ik AS (SELECT DISTINCT zipcode, state FROM agi_zip WHERE tax_year = 2018),
     lk AS (SELECT DISTINCT zipcode FROM inventory_zip WHERE date_col BETWEEN 201801 AND 201812)
SELECT state, count(*) AS income_zips,
       count(*) FILTER (WHERE zipcode IN (SELECT zipcode FROM lk)) AS matched_zips,
       CAST(0 AS BIGINT) AS listing_only_zips
FROM ik GROUP BY state
UNION ALL
SELECT NULL AS state, CAST(0 AS BIGINT), CAST(0 AS BIGINT), count(*)
FROM lk WHERE zipcode NOT IN (SELECT zipcode FROM ik)
