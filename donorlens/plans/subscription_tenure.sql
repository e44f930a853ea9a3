-- Per subscription: owner, amount, creation, first cancellation and tenure in days.
WITH s AS (SELECT DISTINCT s.id_subscription_detail, s.id_customer, s.amount, d.status, d.creation_date
  FROM fact_subscription s JOIN dim_subscription_detail d ON d.id_subscription_detail = s.id_subscription_detail),
x AS (SELECT id, min(canceled_at) AS canceled_at FROM cancelled_subscription GROUP BY id)
SELECT s.id_subscription_detail, s.id_customer, s.amount, s.creation_date AS created, x.canceled_at,
       CAST(floor((epoch_us(x.canceled_at) - epoch_us(s.creation_date)) / 86400000000.0) AS BIGINT) AS tenure_days,
       s.status
FROM s LEFT JOIN x ON x.id = s.id_subscription_detail
