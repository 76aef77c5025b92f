-- First ten 2018 listing rows of ZIPs that have 2018 NY income rows.
SELECT zipcode, active_listing_count, avg_listing_price
FROM inventory_zip
WHERE date_col BETWEEN 201801 AND 201812
  AND zipcode IN (SELECT zipcode FROM agi_zip WHERE tax_year = 2018 AND state = 'NY')
ORDER BY 1 ASC NULLS LAST, 2 ASC NULLS LAST, 3 ASC NULLS LAST
LIMIT 10
