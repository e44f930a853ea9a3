-- Latest cancellation per subscription id, with event count and first instant.
WITH g AS (SELECT id, max(canceled_at) AS mx, min(canceled_at) AS mn, count(*) AS events FROM cancelled_subscription GROUP BY id)
SELECT g.id, g.mx AS canceled_at, (SELECT max(c.amount) FROM cancelled_subscription c WHERE c.id = g.id AND c.canceled_at = g.mx) AS amount,
       CAST(g.events AS BIGINT) AS events, g.mn AS first_canceled_at
FROM g
