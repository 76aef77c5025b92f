-- Ten smallest distinct ZIPs with 2018 income rows of NY.
SELECT DISTINCT zipcode FROM agi_zip WHERE tax_year = 2018 AND state = 'NY'
ORDER BY zipcode LIMIT 10
