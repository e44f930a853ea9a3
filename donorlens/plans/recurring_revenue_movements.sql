-- Pledges per donor at the start and end of each complete month, compared.
WITH s AS (
  SELECT DISTINCT fs.id_subscription_detail, fs.id_customer, fs.amount, d.creation_date AS created, x.canceled_at AS gone
  FROM fact_subscription fs JOIN dim_subscription_detail d ON d.id_subscription_detail = fs.id_subscription_detail
  LEFT JOIN (SELECT id, min(canceled_at) AS canceled_at FROM cancelled_subscription GROUP BY id) x ON x.id = fs.id_subscription_detail
), o AS (
  SELECT s.*, CASE WHEN trim(c.email, ' ') <> '' THEN 'email ' || lower(c.email) ELSE 'record ' || s.id_customer END AS donor
  FROM s LEFT JOIN dim_customer c ON c.id_customer = s.id_customer
), months AS (
  SELECT m, timezone('UTC', CAST(m AS TIMESTAMP) AT TIME ZONE '$tz') AS a, timezone('UTC', CAST(m + INTERVAL 1 MONTH AS TIMESTAMP) AT TIME ZONE '$tz') AS b
  FROM (SELECT CAST(generate_series AS DATE) AS m FROM generate_series(date_trunc('month', DATE '$start'), DATE '$as_of', INTERVAL 1 MONTH))
  WHERE m >= DATE '$start' AND m + INTERVAL 1 MONTH <= DATE '$as_of'
), p AS (
  SELECT m, donor, bool_or(created < a) AS known,
         coalesce(sum(amount) FILTER (WHERE created < a AND (gone IS NULL OR gone >= a)), 0) AS x,
         coalesce(sum(amount) FILTER (WHERE gone IS NULL OR gone >= b), 0) AS y
  FROM months JOIN o ON created < b GROUP BY m, donor
)
SELECT strftime(months.m, '%Y-%m') AS month,
       CAST(coalesce(sum(x), 0) AS DECIMAL(18,2)) AS opening,
       CAST(coalesce(sum(y) FILTER (WHERE x = 0 AND NOT known), 0) AS DECIMAL(18,2)) AS joined,
       CAST(coalesce(sum(y) FILTER (WHERE x = 0 AND known), 0) AS DECIMAL(18,2)) AS returned,
       CAST(coalesce(sum(y - x) FILTER (WHERE x <> 0 AND y > x), 0) AS DECIMAL(18,2)) AS raised,
       CAST(coalesce(sum(x - y) FILTER (WHERE y <> 0 AND x > y), 0) AS DECIMAL(18,2)) AS lowered,
       CAST(coalesce(sum(x) FILTER (WHERE y = 0), 0) AS DECIMAL(18,2)) AS stopped,
       CAST(coalesce(sum(y), 0) AS DECIMAL(18,2)) AS closing,
       CAST(count(*) FILTER (WHERE y <> 0) AS BIGINT) AS donors
FROM months LEFT JOIN p ON p.m = months.m GROUP BY months.m
