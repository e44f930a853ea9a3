-- Valid charges by local weekday and hour.
WITH v AS (SELECT f.id_charge, c.email, lower(c.email) AS email_l, f.amount, d.creation_date, d.description
  FROM fact_charge f
  JOIN dim_customer c ON c.id_customer = f.id_customer
  JOIN dim_charge_detail d ON d.id_charge_detail = f.id_charge_detail
  WHERE lower(d.status) = 'succeeded' AND d.is_refunded = 0
    AND c.email IS NOT NULL AND trim(c.email, ' ') <> '')
SELECT CAST(isodow(timezone('$tz', creation_date AT TIME ZONE 'UTC')) AS INTEGER) AS weekday, CAST(hour(timezone('$tz', creation_date AT TIME ZONE 'UTC')) AS INTEGER) AS hour,
       CAST(count(*) AS BIGINT) AS charges, CAST(sum(amount) AS DECIMAL(18,2)) AS total,
       CAST(count(*) FILTER (WHERE lower(description) = 'contribution unique') AS BIGINT) AS one_time
FROM v GROUP BY 1, 2
