-- After all lines arrive, the number of raw lines received per dataset.
SELECT 'income_raw' AS dataset, (SELECT count(*) FROM agi_lines) AS lines
UNION ALL SELECT 'listings_raw', (SELECT count(*) FROM inventory_lines)
