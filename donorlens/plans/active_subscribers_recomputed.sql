-- Active subscriptions at the end of each local day beside the snapshot.
WITH s AS (SELECT DISTINCT fs.id_subscription_detail, d.creation_date AS created, x.canceled_at
  FROM fact_subscription fs JOIN dim_subscription_detail d ON d.id_subscription_detail = fs.id_subscription_detail
  LEFT JOIN (SELECT id, min(canceled_at) AS canceled_at FROM cancelled_subscription GROUP BY id) x ON x.id = fs.id_subscription_detail),
days AS (SELECT CAST(generate_series AS DATE) AS d FROM generate_series(DATE '$start', DATE '$as_of' - INTERVAL 1 DAY, INTERVAL 1 DAY)),
e AS (SELECT d, timezone('UTC', CAST(d + INTERVAL 1 DAY AS TIMESTAMP) AT TIME ZONE '$tz') AS end_utc FROM days),
a AS (SELECT e.d, count(s.id_subscription_detail) AS active FROM e LEFT JOIN s ON s.created < e.end_utc AND (s.canceled_at IS NULL OR s.canceled_at >= e.end_utc) GROUP BY e.d),
snap AS (WITH s AS (
  SELECT date, nb_active, strftime(timezone('$tz', date AT TIME ZONE 'UTC'), '%Y-%m-%d') AS journee
  FROM fact_history_subscription WHERE timezone('$tz', date AT TIME ZONE 'UTC') >= TIMESTAMP '$start 00:00:00' AND timezone('$tz', date AT TIME ZONE 'UTC') < TIMESTAMP '$as_of 00:00:00'
), m AS (SELECT journee, max(date) AS mx FROM s GROUP BY journee)
SELECT m.journee, 'Contributeur mensuel actif' AS information_extraite,
       CAST(max(s.nb_active) AS BIGINT) AS quantite, CAST(0 AS DECIMAL(18,2)) AS dollars
FROM m JOIN s ON s.journee = m.journee AND s.date = m.mx
GROUP BY m.journee
)
SELECT strftime(a.d, '%Y-%m-%d') AS journee, CAST(a.active AS BIGINT) AS active, snap.quantite AS snapshot,
       CAST(a.active - snap.quantite AS BIGINT) AS difference
FROM a LEFT JOIN snap ON snap.journee = strftime(a.d, '%Y-%m-%d')
