-- Members with a valid charge, left-joined to their subscription count.
WITH base AS (
  SELECT DISTINCT lower(c.email) AS email
  FROM fact_charge f
  JOIN dim_customer c ON c.id_customer = f.id_customer
  JOIN dim_charge_detail d ON d.id_charge_detail = f.id_charge_detail
  WHERE lower(d.status) = 'succeeded' AND d.is_refunded = 0
    AND c.email IS NOT NULL AND trim(c.email, ' ') <> ''
), subs AS (
  SELECT lower(c.email) AS email, count(*) AS n
  FROM fact_subscription s
  JOIN dim_customer c ON c.id_customer = s.id_customer
  JOIN dim_subscription_detail d ON d.id_subscription_detail = s.id_subscription_detail
  WHERE c.email IS NOT NULL AND trim(c.email, ' ') <> ''
  GROUP BY 1
)
SELECT base.email, CAST(subs.n AS BIGINT) AS nb_subscription FROM base LEFT JOIN subs ON subs.email = base.email
