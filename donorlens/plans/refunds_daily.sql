-- Per local day of the charge: refunded charges, dollars, and flagged ones.
WITH c AS (
  SELECT DISTINCT f.id_charge, d.creation_date, d.is_refunded, f.amount_refunded
  FROM fact_charge f JOIN dim_charge_detail d ON d.id_charge_detail = f.id_charge_detail
  WHERE lower(d.status) = 'succeeded' AND timezone('$tz', d.creation_date AT TIME ZONE 'UTC') >= TIMESTAMP '$start 00:00:00' AND timezone('$tz', d.creation_date AT TIME ZONE 'UTC') < TIMESTAMP '$as_of 00:00:00'
    AND (d.is_refunded = 1 OR f.amount_refunded > 0))
SELECT strftime(timezone('$tz', creation_date AT TIME ZONE 'UTC'), '%Y-%m-%d') AS journee, CAST(count(*) AS BIGINT) AS refunded_charges,
       CAST(sum(amount_refunded) AS DECIMAL(18,2)) AS refunded_amount,
       CAST(count(*) FILTER (WHERE is_refunded = 1) AS BIGINT) AS flagged
FROM c GROUP BY 1
