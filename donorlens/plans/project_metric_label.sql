-- In-window snapshots as labelled report rows.
SELECT strftime(timezone('$tz', date AT TIME ZONE 'UTC'), '%Y-%m-%d') AS journee, 'Contributeur mensuel actif' AS information_extraite,
       CAST(nb_active AS BIGINT) AS quantite, CAST(0 AS DECIMAL(18,2)) AS dollars
FROM fact_history_subscription WHERE timezone('$tz', date AT TIME ZONE 'UTC') >= TIMESTAMP '$start 00:00:00' AND timezone('$tz', date AT TIME ZONE 'UTC') < TIMESTAMP '$as_of 00:00:00'
