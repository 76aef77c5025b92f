-- Per (ZIP, state) of 2018 income rows: returns and three income-per-return measures.
SELECT zipcode, state,
       sum(n1) AS returns,
       sum(total_income) * 1000 / NULLIF(sum(n1), 0) AS gross_income,
       (sum(total_income) - sum(state_and_local)) * 1000 / NULLIF(sum(n1), 0) AS net_income_tax,
       (sum(total_income) - sum(state_and_local) - sum(real_estate)) * 1000 / NULLIF(sum(n1), 0) AS net_all_tax
FROM agi_zip
WHERE tax_year = 2018
GROUP BY zipcode, state
