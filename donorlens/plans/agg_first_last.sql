-- Per member: local days of the first and last valid charge.
SELECT lower(c.email) AS email,
       strftime(timezone('$tz', min(d.creation_date) AT TIME ZONE 'UTC'), '%Y-%m-%d') AS first_day,
       strftime(timezone('$tz', max(d.creation_date) AT TIME ZONE 'UTC'), '%Y-%m-%d') AS last_day
FROM fact_charge f
JOIN dim_customer c ON c.id_customer = f.id_customer
JOIN dim_charge_detail d ON d.id_charge_detail = f.id_charge_detail
WHERE lower(d.status) = 'succeeded' AND d.is_refunded = 0
  AND c.email IS NOT NULL AND trim(c.email, ' ') <> ''
GROUP BY 1
