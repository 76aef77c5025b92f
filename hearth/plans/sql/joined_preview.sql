-- First five income x listing pairs of the same ZIP (2018), ordered by all six columns.
SELECT i.zipcode, i.state, i.agi_stub, i.total_income, l.active_listing_count, l.avg_listing_price
FROM agi_zip i JOIN inventory_zip l ON i.zipcode = l.zipcode
WHERE i.tax_year = 2018 AND l.date_col BETWEEN 201801 AND 201812
ORDER BY 1 ASC NULLS LAST, 2 ASC NULLS LAST, 3 ASC NULLS LAST, 4 ASC NULLS LAST, 5 ASC NULLS LAST, 6 ASC NULLS LAST
LIMIT 5
