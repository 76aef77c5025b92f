-- Columns and SQL types of the two cleaned tables, in column order.
SELECT * FROM (VALUES
  ('income_clean', 1, 'zipcode', 'string'), ('income_clean', 2, 'state', 'string'),
  ('income_clean', 3, 'agi_stub', 'int'), ('income_clean', 4, 'n1', 'double'),
  ('income_clean', 5, 'total_income', 'double'), ('income_clean', 6, 'state_and_local', 'double'),
  ('income_clean', 7, 'real_estate', 'double'), ('income_clean', 8, 'num_paid', 'double'),
  ('income_clean', 9, 'paid_amount', 'double'), ('income_clean', 10, 'taxable_amount', 'double'),
  ('income_clean', 11, 'tax_year', 'int'), ('income_clean', 12, 'dup_count', 'bigint'),
  ('listings_clean', 1, 'date_col', 'int'), ('listings_clean', 2, 'zipcode', 'string'),
  ('listings_clean', 3, 'median_listing_price', 'double'), ('listings_clean', 4, 'active_listing_count', 'double'),
  ('listings_clean', 5, 'median_per_sq_ft', 'double'), ('listings_clean', 6, 'median_sq_ft', 'double'),
  ('listings_clean', 7, 'avg_listing_price', 'double'), ('listings_clean', 8, 'total_listing_count', 'double'),
  ('listings_clean', 9, 'dup_count', 'bigint')
) AS t(table_name, position, column_name, data_type)
