-- Per member: sum of valid amounts.
SELECT lower(c.email) AS email, CAST(sum(f.amount) AS DECIMAL(18,2)) AS total
FROM fact_charge f
JOIN dim_customer c ON c.id_customer = f.id_customer
JOIN dim_charge_detail d ON d.id_charge_detail = f.id_charge_detail
WHERE lower(d.status) = 'succeeded' AND d.is_refunded = 0
  AND c.email IS NOT NULL AND trim(c.email, ' ') <> ''
GROUP BY 1
