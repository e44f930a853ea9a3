-- The daily breakdown pivoted to one row per day.
WITH b AS (
SELECT * FROM (
WITH ch AS (
  SELECT f.id_customer, d.creation_date
  FROM fact_charge f
  JOIN dim_customer c ON c.id_customer = f.id_customer
  JOIN dim_charge_detail d ON d.id_charge_detail = f.id_charge_detail
  WHERE lower(d.status) = 'succeeded' AND timezone('$tz', d.creation_date AT TIME ZONE 'UTC') >= TIMESTAMP '$start 00:00:00' AND timezone('$tz', d.creation_date AT TIME ZONE 'UTC') < TIMESTAMP '$as_of 00:00:00'
), sb AS (
  SELECT s.id_customer, s.amount, CAST(sd.creation_date AS DATE) AS day
  FROM fact_subscription s
  JOIN dim_subscription_detail sd ON sd.id_subscription_detail = s.id_subscription_detail
), p AS (
  SELECT DISTINCT ch.id_customer, ch.creation_date, sb.amount
  FROM ch JOIN sb ON sb.id_customer = ch.id_customer AND sb.day = CAST(ch.creation_date AS DATE)
)
SELECT strftime(timezone('$tz', creation_date AT TIME ZONE 'UTC'), '%Y-%m-%d') AS journee, 'Nouvelle contribution récurrente mensuelle' AS information_extraite,
       CAST(count(*) AS BIGINT) AS quantite, CAST(sum(amount) AS DECIMAL(18,2)) AS dollars
FROM p GROUP BY 1
)
UNION ALL
SELECT * FROM (
WITH x AS (
  SELECT DISTINCT f.id_charge, d.creation_date, f.amount
  FROM fact_charge f
  JOIN dim_charge_detail d ON d.id_charge_detail = f.id_charge_detail
  WHERE lower(d.status) = 'succeeded' AND NOT (lower(d.description) LIKE '%unique%')
    AND timezone('$tz', d.creation_date AT TIME ZONE 'UTC') >= TIMESTAMP '$start 00:00:00' AND timezone('$tz', d.creation_date AT TIME ZONE 'UTC') < TIMESTAMP '$as_of 00:00:00'
)
SELECT strftime(timezone('$tz', creation_date AT TIME ZONE 'UTC'), '%Y-%m-%d') AS journee, 'Total Récurrent Encaissés' AS information_extraite,
       CAST(0 AS BIGINT) AS quantite, CAST(sum(amount) AS DECIMAL(18,2)) AS dollars
FROM x GROUP BY 1
)
UNION ALL
SELECT * FROM (
WITH s AS (
  SELECT date, nb_active, strftime(timezone('$tz', date AT TIME ZONE 'UTC'), '%Y-%m-%d') AS journee
  FROM fact_history_subscription WHERE timezone('$tz', date AT TIME ZONE 'UTC') >= TIMESTAMP '$start 00:00:00' AND timezone('$tz', date AT TIME ZONE 'UTC') < TIMESTAMP '$as_of 00:00:00'
), m AS (SELECT journee, max(date) AS mx FROM s GROUP BY journee)
SELECT m.journee, 'Contributeur mensuel actif' AS information_extraite,
       CAST(max(s.nb_active) AS BIGINT) AS quantite, CAST(0 AS DECIMAL(18,2)) AS dollars
FROM m JOIN s ON s.journee = m.journee AND s.date = m.mx
GROUP BY m.journee
)
UNION ALL
SELECT * FROM (
WITH g AS (
  SELECT DISTINCT lower(c.email) AS email, c.id_customer_stripe, d.creation_date, f.amount
  FROM fact_charge f
  JOIN dim_customer c ON c.id_customer = f.id_customer
  JOIN dim_charge_detail d ON d.id_charge_detail = f.id_charge_detail
  WHERE lower(d.status) = 'succeeded' AND lower(d.description) = 'contribution unique'
    AND timezone('$tz', d.creation_date AT TIME ZONE 'UTC') >= TIMESTAMP '$start 00:00:00' AND timezone('$tz', d.creation_date AT TIME ZONE 'UTC') < TIMESTAMP '$as_of 00:00:00'
), k AS (
  SELECT email, creation_date, count(DISTINCT id_customer_stripe) AS n, min(amount) AS amount
  FROM g
  WHERE email NOT IN (SELECT lower(email) FROM dim_customer WHERE creation_date <= timezone('UTC', TIMESTAMP '$cohort_start 00:00:00' AT TIME ZONE '$tz'))
  GROUP BY email, creation_date
)
SELECT strftime(timezone('$tz', creation_date AT TIME ZONE 'UTC'), '%Y-%m-%d') AS journee, 'Nouvelle Contribution Unique' AS information_extraite,
       CAST(sum(n) AS BIGINT) AS quantite, CAST(sum(n * amount) AS DECIMAL(18,2)) AS dollars
FROM k GROUP BY 1
)
UNION ALL
SELECT * FROM (
WITH g AS (
  SELECT DISTINCT lower(c.email) AS email, c.id_customer_stripe, d.creation_date, f.amount
  FROM fact_charge f
  JOIN dim_customer c ON c.id_customer = f.id_customer
  JOIN dim_charge_detail d ON d.id_charge_detail = f.id_charge_detail
  WHERE lower(d.status) = 'succeeded' AND lower(d.description) = 'contribution unique'
    AND timezone('$tz', d.creation_date AT TIME ZONE 'UTC') >= TIMESTAMP '$start 00:00:00' AND timezone('$tz', d.creation_date AT TIME ZONE 'UTC') < TIMESTAMP '$as_of 00:00:00'
), k AS (
  SELECT creation_date, amount, count(DISTINCT id_customer_stripe) AS n
  FROM g
  WHERE email IN (SELECT lower(email) FROM dim_customer WHERE creation_date <= timezone('UTC', TIMESTAMP '$cohort_start 00:00:00' AT TIME ZONE '$tz'))
  GROUP BY creation_date, amount
)
SELECT strftime(timezone('$tz', creation_date AT TIME ZONE 'UTC'), '%Y-%m-%d') AS journee, 'Renouvellement contribution unique' AS information_extraite,
       CAST(sum(n) AS BIGINT) AS quantite, CAST(sum(n * amount) AS DECIMAL(18,2)) AS dollars
FROM k GROUP BY 1
)
UNION ALL
SELECT * FROM (
WITH g AS (
  SELECT DISTINCT lower(c.email) AS email, c.id_customer_stripe, d.creation_date, f.amount
  FROM fact_charge f
  JOIN dim_customer c ON c.id_customer = f.id_customer
  JOIN dim_charge_detail d ON d.id_charge_detail = f.id_charge_detail
  WHERE lower(d.status) = 'succeeded' AND lower(d.description) = 'contribution unique'
    AND timezone('$tz', d.creation_date AT TIME ZONE 'UTC') >= TIMESTAMP '$start 00:00:00' AND timezone('$tz', d.creation_date AT TIME ZONE 'UTC') < TIMESTAMP '$as_of 00:00:00'
), k AS (
  SELECT creation_date, amount, count(DISTINCT id_customer_stripe) AS n
  FROM g GROUP BY creation_date, amount
)
SELECT strftime(timezone('$tz', creation_date AT TIME ZONE 'UTC'), '%Y-%m-%d') AS journee, 'Total contribution unique' AS information_extraite,
       CAST(sum(n) AS BIGINT) AS quantite, CAST(sum(n * amount) AS DECIMAL(18,2)) AS dollars
FROM k GROUP BY 1
)
UNION ALL
SELECT * FROM (
SELECT strftime(canceled_at, '%Y-%m-%d') AS journee, 'Attrition des récurrents' AS information_extraite,
       CAST(count(DISTINCT id) AS BIGINT) AS quantite, CAST(sum(amount) AS DECIMAL(18,2)) AS dollars
FROM cancelled_subscription
WHERE timezone('$tz', canceled_at AT TIME ZONE 'UTC') >= TIMESTAMP '$start 00:00:00' AND timezone('$tz', canceled_at AT TIME ZONE 'UTC') < TIMESTAMP '$as_of 00:00:00'
GROUP BY 1
)
)
SELECT journee,
       max(quantite) FILTER (WHERE information_extraite = 'Nouvelle contribution récurrente mensuelle') AS new_recurring_n, max(dollars) FILTER (WHERE information_extraite = 'Nouvelle contribution récurrente mensuelle') AS new_recurring_usd,
       max(quantite) FILTER (WHERE information_extraite = 'Total Récurrent Encaissés') AS recurring_collected_n, max(dollars) FILTER (WHERE information_extraite = 'Total Récurrent Encaissés') AS recurring_collected_usd,
       max(quantite) FILTER (WHERE information_extraite = 'Contributeur mensuel actif') AS active_subscribers_n, max(dollars) FILTER (WHERE information_extraite = 'Contributeur mensuel actif') AS active_subscribers_usd,
       max(quantite) FILTER (WHERE information_extraite = 'Nouvelle Contribution Unique') AS new_one_time_n, max(dollars) FILTER (WHERE information_extraite = 'Nouvelle Contribution Unique') AS new_one_time_usd,
       max(quantite) FILTER (WHERE information_extraite = 'Renouvellement contribution unique') AS renewed_one_time_n, max(dollars) FILTER (WHERE information_extraite = 'Renouvellement contribution unique') AS renewed_one_time_usd,
       max(quantite) FILTER (WHERE information_extraite = 'Total contribution unique') AS total_one_time_n, max(dollars) FILTER (WHERE information_extraite = 'Total contribution unique') AS total_one_time_usd,
       max(quantite) FILTER (WHERE information_extraite = 'Attrition des récurrents') AS churn_n, max(dollars) FILTER (WHERE information_extraite = 'Attrition des récurrents') AS churn_usd
FROM b GROUP BY journee ORDER BY journee
