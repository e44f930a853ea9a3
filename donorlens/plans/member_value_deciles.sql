-- Members in ten near-equal groups by lifetime valid giving.
WITH v AS (SELECT f.id_charge, c.email, lower(c.email) AS email_l, f.amount, d.creation_date, d.description
  FROM fact_charge f
  JOIN dim_customer c ON c.id_customer = f.id_customer
  JOIN dim_charge_detail d ON d.id_charge_detail = f.id_charge_detail
  WHERE lower(d.status) = 'succeeded' AND d.is_refunded = 0
    AND c.email IS NOT NULL AND trim(c.email, ' ') <> ''),
t AS (SELECT email_l AS email, CAST(sum(amount) AS DECIMAL(18,2)) AS total FROM v GROUP BY email_l)
SELECT email, total, CAST(ntile(10) OVER (ORDER BY total DESC NULLS LAST, email) AS INTEGER) AS decile FROM t
