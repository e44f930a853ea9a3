-- Cancellation ids matching no fact_subscription row.
SELECT id, CAST(count(*) AS BIGINT) AS events, min(canceled_at) AS first_canceled_at, max(canceled_at) AS last_canceled_at,
       CAST(sum(amount) AS DECIMAL(18,2)) AS total_amount
FROM cancelled_subscription c
WHERE NOT EXISTS (SELECT 1 FROM fact_subscription s WHERE s.id_subscription_detail = c.id)
GROUP BY id
