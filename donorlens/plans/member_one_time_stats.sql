-- Per email: statistics of valid charges described exactly as a one-time contribution (case ignored).
WITH v AS (
  SELECT lower(c.email) AS email, f.amount, d.creation_date
  FROM fact_charge f
  JOIN dim_customer c ON c.id_customer = f.id_customer
  JOIN dim_charge_detail d ON d.id_charge_detail = f.id_charge_detail
  WHERE lower(d.status) = 'succeeded' AND d.is_refunded = 0
    AND c.email IS NOT NULL AND trim(c.email, ' ') <> ''
    AND lower(d.description) = 'contribution unique'
), g AS (
  SELECT email, count(*) AS n, count(DISTINCT amount) AS nd, sum(amount) AS s, count(amount) AS na,
         min(creation_date) AS lo, max(creation_date) AS hi
  FROM v GROUP BY email
)
SELECT email,
       CAST(n AS BIGINT) AS nbs_txn_unique,
       CAST(nd AS BIGINT) AS nbs_de_montant_unique_different,
       CASE WHEN na > 0 THEN CAST(CAST(sign(s) * ((2 * abs(CAST(s * 100 AS HUGEINT)) + na) // (2 * na)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) END AS montant_moyen_unique,
       CAST(s AS DECIMAL(18,2)) AS montant_unique_total,
       strftime(timezone('$tz', lo AT TIME ZONE 'UTC'), '%Y-%m-%d') AS premiere_txn_unique,
       strftime(timezone('$tz', hi AT TIME ZONE 'UTC'), '%Y-%m-%d') AS derniere_txn_unique
FROM g
