-- Ten ZIPs with the largest summed total income (2018).
SELECT zipcode, sum(n1) AS sum_n1, avg(agi_stub) AS avg_agi_stub, sum(total_income) AS total_income,
       sum(state_and_local) AS sum_state_and_local, sum(real_estate) AS sum_real_estate,
       sum(num_paid) AS sum_num_paid, sum(paid_amount) AS sum_paid_amount
FROM agi_zip WHERE tax_year = 2018
GROUP BY zipcode
ORDER BY total_income DESC NULLS LAST, zipcode ASC
LIMIT 10
