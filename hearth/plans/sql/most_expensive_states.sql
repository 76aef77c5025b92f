-- Five states with the highest mean avg_listing_price over the full bracket x month join (2018).
SELECT i.state, avg(l.avg_listing_price) AS avg_state_price
FROM agi_zip i JOIN inventory_zip l ON i.zipcode = l.zipcode
WHERE i.tax_year = 2018 AND l.date_col BETWEEN 201801 AND 201812
GROUP BY i.state
ORDER BY avg_state_price DESC NULLS LAST, state ASC
LIMIT 5
