-- The first five 2018 income rows paired with the first five 2018 listing rows, each ordered by all columns.
WITH i AS (
  SELECT * FROM agi_zip WHERE tax_year = 2018
  ORDER BY zipcode NULLS LAST, state NULLS LAST, agi_stub NULLS LAST, n1 NULLS LAST, total_income NULLS LAST,
           state_and_local NULLS LAST, real_estate NULLS LAST, num_paid NULLS LAST, paid_amount NULLS LAST,
           taxable_amount NULLS LAST, tax_year NULLS LAST
  LIMIT 5
), l AS (
  SELECT * FROM inventory_zip WHERE date_col BETWEEN 201801 AND 201812
  ORDER BY date_col NULLS LAST, zipcode NULLS LAST, median_listing_price NULLS LAST, active_listing_count NULLS LAST,
           median_per_sq_ft NULLS LAST, median_sq_ft NULLS LAST, avg_listing_price NULLS LAST,
           total_listing_count NULLS LAST
  LIMIT 5
)
SELECT i.zipcode, i.state, i.agi_stub, i.total_income, l.zipcode AS listing_zipcode,
       l.active_listing_count, l.avg_listing_price
FROM i CROSS JOIN l
