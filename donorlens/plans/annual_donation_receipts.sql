-- Numbered donation receipts per donor and ended local year, net of refunds.
WITH c AS (
  SELECT DISTINCT f.id_charge, f.id_customer, year(timezone('$tz', d.creation_date AT TIME ZONE 'UTC')) AS year,
         f.amount - coalesce(f.amount_refunded, 0) AS net
  FROM fact_charge f JOIN dim_charge_detail d ON d.id_charge_detail = f.id_charge_detail
  WHERE lower(d.status) = 'succeeded' AND d.is_refunded = 0
), g AS (
  SELECT c.year, lower(k.email) AS email, lower(k.firstname) AS f, lower(k.lastname) AS l, min(k.firstname) AS firstname,
         min(k.lastname) AS lastname, count(*) AS gifts, CAST(sum(c.net) AS DECIMAL(18,2)) AS total
  FROM c JOIN dim_customer k ON k.id_customer = c.id_customer
  WHERE c.net > 0 AND c.year < year(DATE '$as_of') AND trim(k.email, ' ') <> ''
  GROUP BY ALL
)
SELECT year, row_number() OVER (PARTITION BY year ORDER BY email NULLS FIRST, f NULLS FIRST, l NULLS FIRST) AS receipt_number,
       email, firstname, lastname, gifts, total
FROM g
