-- Subscriptions, owners and monthly value by status.
WITH s AS (SELECT DISTINCT s.id_subscription_detail, s.id_customer, s.amount, d.status, d.creation_date
  FROM fact_subscription s JOIN dim_subscription_detail d ON d.id_subscription_detail = s.id_subscription_detail)
SELECT coalesce(lower(trim(status)), 'unknown') AS status, CAST(count(*) AS BIGINT) AS subscriptions,
       CAST(count(DISTINCT id_customer) AS BIGINT) AS customers, CAST(sum(amount) AS DECIMAL(18,2)) AS monthly_amount
FROM s GROUP BY 1
