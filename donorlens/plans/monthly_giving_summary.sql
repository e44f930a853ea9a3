-- Monthly valid giving by kind.
WITH v AS (SELECT f.id_charge, c.email, lower(c.email) AS email_l, f.amount, d.creation_date, d.description
  FROM fact_charge f
  JOIN dim_customer c ON c.id_customer = f.id_customer
  JOIN dim_charge_detail d ON d.id_charge_detail = f.id_charge_detail
  WHERE lower(d.status) = 'succeeded' AND d.is_refunded = 0
    AND c.email IS NOT NULL AND trim(c.email, ' ') <> '')
SELECT strftime(timezone('$tz', creation_date AT TIME ZONE 'UTC'), '%Y-%m') AS month,
       CASE WHEN description IS NULL THEN 'unknown' WHEN lower(description) = 'contribution unique' THEN 'one_time' ELSE 'recurring' END AS kind,
       CAST(count(*) AS BIGINT) AS charges, CAST(count(DISTINCT email_l) AS BIGINT) AS donors,
       CAST(sum(amount) AS DECIMAL(18,2)) AS total, CASE WHEN count(amount) > 0 THEN CAST(CAST(sign(sum(amount)) * ((2 * abs(CAST(sum(amount) * 100 AS HUGEINT)) + count(amount)) // (2 * count(amount))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) END AS average
FROM v GROUP BY 1, 2
