-- Dollars of succeeded charges whose description does not mention unique, per local day.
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
