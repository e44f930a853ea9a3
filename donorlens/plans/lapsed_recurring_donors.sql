-- Customers with an open subscription and no recurring charge for 45 days.
WITH o AS (
  SELECT id_customer, count(*) AS open_subscriptions FROM (
    SELECT DISTINCT id_subscription_detail, id_customer FROM fact_subscription s
    WHERE NOT EXISTS (SELECT 1 FROM cancelled_subscription c WHERE c.id = s.id_subscription_detail AND c.canceled_at <= timezone('UTC', TIMESTAMP '$as_of 00:00:00' AT TIME ZONE '$tz')))
  GROUP BY id_customer
), l AS (
  SELECT f.id_customer, max(d.creation_date) AS last_recurring_at
  FROM fact_charge f JOIN dim_charge_detail d ON d.id_charge_detail = f.id_charge_detail
  WHERE lower(d.status) = 'succeeded' AND NOT (lower(d.description) LIKE '%unique%') AND d.creation_date < timezone('UTC', TIMESTAMP '$as_of 00:00:00' AT TIME ZONE '$tz')
  GROUP BY f.id_customer
)
SELECT o.id_customer, CAST(o.open_subscriptions AS BIGINT) AS open_subscriptions, l.last_recurring_at,
       CAST(floor((epoch_us(timezone('UTC', TIMESTAMP '$as_of 00:00:00' AT TIME ZONE '$tz')) - epoch_us(l.last_recurring_at)) / 86400000000.0) AS BIGINT) AS days_since
FROM o LEFT JOIN l ON l.id_customer = o.id_customer
WHERE l.last_recurring_at IS NULL OR epoch_us(timezone('UTC', TIMESTAMP '$as_of 00:00:00' AT TIME ZONE '$tz')) - epoch_us(l.last_recurring_at) > 45 * 86400000000
