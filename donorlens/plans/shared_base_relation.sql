-- Several aggregates over the one valid-charge relation.
SELECT CAST(count(*) AS BIGINT) AS charges,
       CAST(count(*) FILTER (WHERE lower(d.description) <> 'contribution unique') AS BIGINT) AS recurring_charges,
       CAST(count(*) FILTER (WHERE lower(d.description) = 'contribution unique') AS BIGINT) AS one_time_charges,
       CAST(count(DISTINCT lower(c.email)) AS BIGINT) AS members,
       CAST(sum(f.amount) AS DECIMAL(18,2)) AS dollars
FROM fact_charge f
JOIN dim_customer c ON c.id_customer = f.id_customer
JOIN dim_charge_detail d ON d.id_charge_detail = f.id_charge_detail
WHERE lower(d.status) = 'succeeded' AND d.is_refunded = 0
  AND c.email IS NOT NULL AND trim(c.email, ' ') <> ''
