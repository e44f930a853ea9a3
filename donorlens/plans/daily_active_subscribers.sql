-- Active-subscriber count of each local day from its latest snapshot.
WITH s AS (
  SELECT date, nb_active, strftime(timezone('$tz', date AT TIME ZONE 'UTC'), '%Y-%m-%d') AS journee
  FROM fact_history_subscription WHERE timezone('$tz', date AT TIME ZONE 'UTC') >= TIMESTAMP '$start 00:00:00' AND timezone('$tz', date AT TIME ZONE 'UTC') < TIMESTAMP '$as_of 00:00:00'
), m AS (SELECT journee, max(date) AS mx FROM s GROUP BY journee)
SELECT m.journee, 'Contributeur mensuel actif' AS information_extraite,
       CAST(max(s.nb_active) AS BIGINT) AS quantite, CAST(0 AS DECIMAL(18,2)) AS dollars
FROM m JOIN s ON s.journee = m.journee AND s.date = m.mx
GROUP BY m.journee
