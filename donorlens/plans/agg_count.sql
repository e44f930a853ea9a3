-- Per member: valid rows and non-null amounts.
SELECT lower(c.email) AS email, CAST(count(*) AS BIGINT) AS charges, CAST(count(f.amount) AS BIGINT) AS amounts
FROM fact_charge f
JOIN dim_customer c ON c.id_customer = f.id_customer
JOIN dim_charge_detail d ON d.id_charge_detail = f.id_charge_detail
WHERE lower(d.status) = 'succeeded' AND d.is_refunded = 0
  AND c.email IS NOT NULL AND trim(c.email, ' ') <> ''
GROUP BY 1
