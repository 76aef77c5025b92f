-- Five California-range income rows of the lowest bracket with the most returns (2018).
SELECT zipcode, state, agi_stub, n1, total_income, state_and_local, real_estate, num_paid, paid_amount, taxable_amount
FROM agi_zip
WHERE tax_year = 2018 AND zipcode BETWEEN '90001' AND '96162' AND agi_stub = 1
ORDER BY n1 DESC NULLS LAST, zipcode ASC NULLS LAST, state ASC NULLS LAST, agi_stub ASC NULLS LAST,
         total_income ASC NULLS LAST, state_and_local ASC NULLS LAST, real_estate ASC NULLS LAST,
         num_paid ASC NULLS LAST, paid_amount ASC NULLS LAST, taxable_amount ASC NULLS LAST
LIMIT 5
