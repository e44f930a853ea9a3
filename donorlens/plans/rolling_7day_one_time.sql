-- Seven-day rolling one-time gifts for every day of the window.
WITH t AS (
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
), days AS (SELECT CAST(generate_series AS DATE) AS d FROM generate_series(DATE '$start', DATE '$as_of' - INTERVAL 1 DAY, INTERVAL 1 DAY))
SELECT strftime(days.d, '%Y-%m-%d') AS journee, CAST(coalesce(sum(t.quantite), 0) AS BIGINT) AS gifts_7d,
       CAST(coalesce(sum(t.dollars), 0) AS DECIMAL(18,2)) AS dollars_7d
FROM days LEFT JOIN t ON CAST(t.journee AS DATE) BETWEEN days.d - INTERVAL 6 DAY AND days.d
GROUP BY days.d
