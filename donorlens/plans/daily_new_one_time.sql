-- One-time gifts from emails NOT IN the existing-donor cohort (SQL null rules), per local day.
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
