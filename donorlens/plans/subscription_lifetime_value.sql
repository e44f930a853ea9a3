-- Survival of subscriptions by amount band and 30-day month of life.
WITH s AS (
  SELECT DISTINCT fs.id_subscription_detail, fs.amount, d.creation_date AS c, greatest(x.canceled_at, CASE WHEN x.canceled_at IS NOT NULL THEN d.creation_date END) AS gone,
         timezone('UTC', TIMESTAMP '$as_of 00:00:00' AT TIME ZONE '$tz') AS ref
  FROM fact_subscription fs JOIN dim_subscription_detail d ON d.id_subscription_detail = fs.id_subscription_detail
  LEFT JOIN (SELECT id, min(canceled_at) AS canceled_at FROM cancelled_subscription GROUP BY id) x ON x.id = fs.id_subscription_detail
), b AS (
  SELECT *, CASE WHEN amount IS NULL THEN 'null' WHEN amount < 10 THEN '<10' WHEN amount < 25 THEN '10-25'
                 WHEN amount < 50 THEN '25-50' WHEN amount < 100 THEN '50-100' WHEN amount < 250 THEN '100-250'
                 WHEN amount < 1000 THEN '250-1000' ELSE '>=1000' END AS band
  FROM s WHERE c < ref
), r AS (
  SELECT band, CAST(n AS INT) AS n, count(*) AS at_risk, count(*) FILTER (WHERE gone < c + to_days(CAST(30 * n AS INT))) AS lost
  FROM b, (SELECT generate_series AS n FROM generate_series(1, 200))
  WHERE c + to_days(CAST(30 * n AS INT)) <= ref AND (gone IS NULL OR gone >= c + to_days(CAST(30 * (n - 1) AS INT)))
  GROUP BY band, n
), v AS (
  SELECT *, product(1 - lost / at_risk) OVER (PARTITION BY band ORDER BY n) AS survival FROM r
), m AS (SELECT band, CAST(sum(amount) AS DOUBLE) / count(amount) AS mean FROM b GROUP BY band)
SELECT v.band, n, at_risk, lost, survival,
       CASE WHEN v.band <> 'null' THEN mean * (1 + coalesce(sum(survival) OVER (PARTITION BY v.band ORDER BY n ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)) END AS value
FROM v JOIN m ON m.band = v.band
