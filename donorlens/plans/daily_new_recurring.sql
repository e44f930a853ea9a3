-- Charges on the UTC day their customer created a subscription, per local day.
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
