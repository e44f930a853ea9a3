-- Per local day of all snapshots: the latest snapshot's count, ties to the larger.
WITH s AS (
  SELECT date, nb_active, strftime(timezone('$tz', date AT TIME ZONE 'UTC'), '%Y-%m-%d') AS journee FROM fact_history_subscription
), m AS (SELECT journee, max(date) AS mx FROM s GROUP BY journee)
SELECT m.journee, CAST(max(s.nb_active) AS BIGINT) AS nb_active
FROM m JOIN s ON s.journee = m.journee AND s.date = m.mx
GROUP BY m.journee
