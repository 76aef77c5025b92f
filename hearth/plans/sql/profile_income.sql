-- Numeric minimum and maximum of every numeric income column over all rows.
SELECT 'agi_stub' AS column_name, CAST(min(agi_stub) AS DOUBLE) AS min_value, CAST(max(agi_stub) AS DOUBLE) AS max_value FROM agi_zip
UNION ALL SELECT 'n1', min(n1), max(n1) FROM agi_zip
UNION ALL SELECT 'total_income', min(total_income), max(total_income) FROM agi_zip
UNION ALL SELECT 'state_and_local', min(state_and_local), max(state_and_local) FROM agi_zip
UNION ALL SELECT 'real_estate', min(real_estate), max(real_estate) FROM agi_zip
UNION ALL SELECT 'num_paid', min(num_paid), max(num_paid) FROM agi_zip
UNION ALL SELECT 'paid_amount', min(paid_amount), max(paid_amount) FROM agi_zip
UNION ALL SELECT 'taxable_amount', min(taxable_amount), max(taxable_amount) FROM agi_zip
UNION ALL SELECT 'tax_year', CAST(min(tax_year) AS DOUBLE), CAST(max(tax_year) AS DOUBLE) FROM agi_zip
