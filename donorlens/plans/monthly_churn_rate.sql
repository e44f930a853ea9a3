-- Per local month: active at start, cancelled during it, and churn rate.
WITH s AS (SELECT DISTINCT fs.id_subscription_detail, d.creation_date AS created, x.canceled_at
  FROM fact_subscription fs JOIN dim_subscription_detail d ON d.id_subscription_detail = fs.id_subscription_detail
  LEFT JOIN (SELECT id, min(canceled_at) AS canceled_at FROM cancelled_subscription GROUP BY id) x ON x.id = fs.id_subscription_detail),
months AS (SELECT CAST(generate_series AS DATE) AS m FROM generate_series(date_trunc('month', DATE '$start'), date_trunc('month', DATE '$as_of') - INTERVAL 1 MONTH, INTERVAL 1 MONTH)),
b AS (SELECT m, timezone('UTC', CAST(m AS TIMESTAMP) AT TIME ZONE '$tz') AS ms, timezone('UTC', CAST(m + INTERVAL 1 MONTH AS TIMESTAMP) AT TIME ZONE '$tz') AS me FROM months),
c AS (SELECT b.m, count(s.id_subscription_detail) AS active_at_start,
             count(s.id_subscription_detail) FILTER (WHERE s.canceled_at >= b.ms AND s.canceled_at < b.me) AS cancelled
      FROM b LEFT JOIN s ON s.created < b.ms AND (s.canceled_at IS NULL OR s.canceled_at >= b.ms) GROUP BY b.m)
SELECT strftime(m, '%Y-%m') AS month, CAST(active_at_start AS BIGINT) AS active_at_start, CAST(cancelled AS BIGINT) AS cancelled,
       CASE WHEN active_at_start > 0 THEN cancelled / active_at_start END AS churn_rate
FROM c
