-- (ZIP, tax year, bracket) keys with more than one income row: row counts, distinct rows and value spread.
SELECT zipcode, tax_year, agi_stub, count(*) AS rows,
       count(DISTINCT (zipcode, state, agi_stub, n1, total_income, state_and_local, real_estate, num_paid,
                       paid_amount, taxable_amount)) AS distinct_rows,
       min(n1) AS min_n1, max(n1) AS max_n1, min(total_income) AS min_total_income, max(total_income) AS max_total_income
FROM agi_zip
GROUP BY zipcode, tax_year, agi_stub
HAVING count(*) > 1
