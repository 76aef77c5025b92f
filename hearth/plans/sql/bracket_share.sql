-- Five California-range ZIPs with the largest share of returns in bracket 1 (2018), written as a join to totals.
WITH region AS (
  SELECT * FROM agi_zip WHERE tax_year = 2018 AND zipcode BETWEEN '90001' AND '96162'
), totals AS (
  SELECT zipcode, sum(n1) AS total_n1 FROM region GROUP BY zipcode
)
SELECT r.zipcode, r.n1, r.agi_stub, r.n1 * 100 / NULLIF(t.total_n1, 0) AS percentage
FROM region r JOIN totals t ON r.zipcode = t.zipcode
WHERE r.agi_stub = 1
ORDER BY percentage DESC NULLS LAST, zipcode ASC, n1 ASC NULLS LAST
LIMIT 5
