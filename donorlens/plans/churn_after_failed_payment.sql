-- Cancelled subscriptions with their owner's last recurring charge before the first cancellation.
WITH x AS (SELECT id, min(canceled_at) AS canceled_at FROM cancelled_subscription GROUP BY id),
s AS (SELECT DISTINCT s.id_subscription_detail, s.id_customer, x.canceled_at FROM fact_subscription s
  JOIN dim_subscription_detail d ON d.id_subscription_detail = s.id_subscription_detail JOIN x ON x.id = s.id_subscription_detail),
c AS (SELECT DISTINCT f.id_charge, f.id_customer, d.creation_date, lower(d.status) AS status FROM fact_charge f
  JOIN dim_charge_detail d ON d.id_charge_detail = f.id_charge_detail WHERE d.description NOT ILIKE '%unique%')
SELECT s.id_subscription_detail, s.id_customer, s.canceled_at, c.id_charge AS last_charge, c.creation_date AS last_charge_at,
       c.status AS last_status, coalesce(c.status = 'failed', false) AS after_failure
FROM s LEFT JOIN c ON c.id_customer = s.id_customer AND c.creation_date <= s.canceled_at
QUALIFY row_number() OVER (PARTITION BY s.id_subscription_detail ORDER BY c.creation_date DESC NULLS LAST, c.id_charge DESC) = 1
