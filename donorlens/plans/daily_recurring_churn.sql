-- Cancellations filtered on local time and grouped by UTC day.
SELECT strftime(canceled_at, '%Y-%m-%d') AS journee, 'Attrition des récurrents' AS information_extraite,
       CAST(count(DISTINCT id) AS BIGINT) AS quantite, CAST(sum(amount) AS DECIMAL(18,2)) AS dollars
FROM cancelled_subscription
WHERE timezone('$tz', canceled_at AT TIME ZONE 'UTC') >= TIMESTAMP '$start 00:00:00' AND timezone('$tz', canceled_at AT TIME ZONE 'UTC') < TIMESTAMP '$as_of 00:00:00'
GROUP BY 1
