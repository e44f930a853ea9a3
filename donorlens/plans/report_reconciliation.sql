-- Per local month, the lines that lead from the daily breakdown's dollars to the member overview's.
WITH r AS (
  SELECT f.id_charge, f.amount, d.creation_date, strftime(timezone('$tz', d.creation_date AT TIME ZONE 'UTC'), '%Y-%m') AS month,
         lower(d.description) AS d, d.is_refunded IS DISTINCT FROM 0 AS refunded, c.id_customer IS NULL AS stranger,
         coalesce(trim(c.email, ' '), '') = '' AS mailless, c.id_customer_stripe AS provider
  FROM fact_charge f JOIN dim_charge_detail d ON d.id_charge_detail = f.id_charge_detail
  LEFT JOIN dim_customer c ON c.id_customer = f.id_customer
  WHERE lower(d.status) = 'succeeded' AND timezone('$tz', d.creation_date AT TIME ZONE 'UTC') >= TIMESTAMP '$start 00:00:00'
    AND timezone('$tz', d.creation_date AT TIME ZONE 'UTC') < TIMESTAMP '$as_of 00:00:00'
), u AS (
  SELECT DISTINCT *, coalesce(d NOT LIKE '%unique%', false) OR (coalesce(d = 'contribution unique', false) AND NOT stranger AND provider IS NOT NULL) AS daily,
         NOT (refunded OR stranger OR mailless) AS overview
  FROM r
), gift AS (
  SELECT month, creation_date, amount, count(DISTINCT provider) AS kept, count(provider) AS had
  FROM u WHERE d = 'contribution unique' AND NOT stranger GROUP BY ALL
), l AS (
  SELECT month, 'daily' AS line, amount AS dollars FROM u WHERE d NOT LIKE '%unique%'
  UNION ALL SELECT month, 'daily', amount * kept FROM gift
  UNION ALL SELECT month, 'merged_gifts', amount * (had - kept) FROM gift
  UNION ALL SELECT month, CASE WHEN refunded THEN 'refunded' WHEN stranger THEN 'no_customer' ELSE 'no_email' END, -amount FROM u WHERE daily AND NOT overview
  UNION ALL SELECT month, CASE WHEN d = 'contribution unique' THEN 'no_provider_id' ELSE 'description' END, amount FROM u WHERE overview AND NOT daily
  UNION ALL SELECT month, 'overview', amount FROM r WHERE NOT (refunded OR stranger OR mailless)
  UNION ALL SELECT month, 'repeated_rows', amount FROM r WHERE NOT (refunded OR stranger OR mailless)
  UNION ALL SELECT month, 'repeated_rows', -amount FROM u WHERE overview
  UNION ALL SELECT DISTINCT month, unnest(['daily', 'refunded', 'no_customer', 'no_email', 'no_provider_id', 'description', 'merged_gifts', 'repeated_rows', 'overview']), 0 FROM r
)
SELECT month, line, CAST(sum(dollars) AS DECIMAL(18,2)) AS dollars FROM l GROUP BY month, line
