-- Donors by first-gift month giving again n months later.
WITH v AS (SELECT f.id_charge, c.email, lower(c.email) AS email_l, f.amount, d.creation_date, d.description
  FROM fact_charge f
  JOIN dim_customer c ON c.id_customer = f.id_customer
  JOIN dim_charge_detail d ON d.id_charge_detail = f.id_charge_detail
  WHERE lower(d.status) = 'succeeded' AND d.is_refunded = 0
    AND c.email IS NOT NULL AND trim(c.email, ' ') <> ''),
a AS (SELECT DISTINCT email_l AS email, date_trunc('month', timezone('$tz', creation_date AT TIME ZONE 'UTC')) AS m FROM v),
c AS (SELECT email, min(m) AS cohort FROM a GROUP BY email),
z AS (SELECT cohort, count(*) AS cohort_size FROM c GROUP BY cohort)
SELECT strftime(c.cohort, '%Y-%m') AS cohort_month, CAST(date_diff('month', c.cohort, a.m) AS INTEGER) AS months_since,
       CAST(count(*) AS BIGINT) AS donors, CAST(min(z.cohort_size) AS BIGINT) AS cohort_size
FROM a JOIN c ON c.email = a.email JOIN z ON z.cohort = c.cohort
GROUP BY 1, 2
