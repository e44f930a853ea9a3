-- Per local day: attempts, successes, failures and failure rate.
WITH c AS (
  SELECT DISTINCT f.id_charge, d.creation_date, lower(trim(d.status)) AS st
  FROM fact_charge f JOIN dim_charge_detail d ON d.id_charge_detail = f.id_charge_detail
  WHERE timezone('$tz', d.creation_date AT TIME ZONE 'UTC') >= TIMESTAMP '$start 00:00:00' AND timezone('$tz', d.creation_date AT TIME ZONE 'UTC') < TIMESTAMP '$as_of 00:00:00')
SELECT strftime(timezone('$tz', creation_date AT TIME ZONE 'UTC'), '%Y-%m-%d') AS journee, CAST(count(*) AS BIGINT) AS attempts,
       CAST(count(*) FILTER (WHERE st = 'succeeded') AS BIGINT) AS succeeded,
       CAST(count(*) FILTER (WHERE st = 'failed') AS BIGINT) AS failed,
       count(*) FILTER (WHERE st = 'failed') / count(*) AS failure_rate
FROM c GROUP BY 1
