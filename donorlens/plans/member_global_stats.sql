-- Per identity (lowercased email and names): count, sum, exact rounded mean, first and last local day.
WITH v AS (
  SELECT lower(c.email) AS email, c.firstname, c.lastname, c.gender, f.amount, d.creation_date
  FROM fact_charge f
  JOIN dim_customer c ON c.id_customer = f.id_customer
  JOIN dim_charge_detail d ON d.id_charge_detail = f.id_charge_detail
  WHERE lower(d.status) = 'succeeded' AND d.is_refunded = 0
    AND c.email IS NOT NULL AND trim(c.email, ' ') <> ''
), g AS (
  SELECT email, min(firstname) AS prenom, min(lastname) AS nom_de_famille, min(gender) AS genre,
         count(*) AS n, sum(amount) AS s, count(amount) AS na,
         min(creation_date) AS lo, max(creation_date) AS hi
  FROM v GROUP BY email, lower(firstname), lower(lastname), lower(gender)
)
SELECT email, prenom, nom_de_famille, genre,
       CAST(n AS BIGINT) AS nbs_de_txns_globales,
       CAST(s AS DECIMAL(18,2)) AS montant_global,
       CASE WHEN na > 0 THEN CAST(CAST(sign(s) * ((2 * abs(CAST(s * 100 AS HUGEINT)) + na) // (2 * na)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) END AS montant_global_moyen,
       strftime(timezone('$tz', lo AT TIME ZONE 'UTC'), '%Y-%m-%d') AS premiere_txn,
       strftime(timezone('$tz', hi AT TIME ZONE 'UTC'), '%Y-%m-%d') AS derniere_txn
FROM g
