-- Records without an email, and what other records with the same provider id or full name hold.
WITH c AS (
  SELECT id_customer, id_customer_stripe, coalesce(trim(email, ' '), '') <> '' AS mailed,
         nullif(regexp_replace(lower(email), '^[\s\pZ\x{85}\x{1C}-\x{1F}]+|[\s\pZ\x{85}\x{1C}-\x{1F}]+$$', '', 'g'), '') AS found,
         nullif(regexp_replace(lower(strip_accents(firstname)), '^[\s\pZ\x{85}\x{1C}-\x{1F}]+|[\s\pZ\x{85}\x{1C}-\x{1F}]+$$', '', 'g'), '') AS f,
         nullif(regexp_replace(lower(strip_accents(lastname)), '^[\s\pZ\x{85}\x{1C}-\x{1F}]+|[\s\pZ\x{85}\x{1C}-\x{1F}]+$$', '', 'g'), '') AS l
  FROM dim_customer
), e AS (
  SELECT * FROM c WHERE mailed AND found IS NOT NULL AND found NOT IN (
    SELECT found FROM c WHERE mailed AND found IS NOT NULL AND f IS NOT NULL AND l IS NOT NULL
    GROUP BY found HAVING count(DISTINCT (f, l)) > 3)
), p AS (
  SELECT m.id_customer, count(DISTINCT e.found) AS n, min(e.found) AS email
  FROM c m JOIN e ON e.id_customer_stripe = m.id_customer_stripe WHERE NOT m.mailed GROUP BY 1
), a AS (
  SELECT m.id_customer, count(DISTINCT e.found) AS n, min(e.found) AS email
  FROM c m JOIN e ON e.f = m.f AND e.l = m.l WHERE NOT m.mailed GROUP BY 1
), g AS (
  SELECT f.id_customer, count(*) AS charges, sum(f.amount) AS dollars
  FROM fact_charge f JOIN dim_charge_detail d ON d.id_charge_detail = f.id_charge_detail
  WHERE lower(d.status) = 'succeeded' AND d.is_refunded = 0 GROUP BY 1
)
SELECT m.id_customer,
       CASE WHEN p.n = 1 THEN p.email WHEN p.n IS NULL AND a.n = 1 THEN a.email END AS email,
       CASE WHEN p.n > 0 THEN 'provider_id' WHEN a.n > 0 THEN 'name' END AS evidence,
       CAST(coalesce(p.n, a.n, 0) AS BIGINT) AS candidates, CAST(coalesce(g.charges, 0) AS BIGINT) AS charges,
       CAST(coalesce(g.dollars, 0) AS DECIMAL(18,2)) AS dollars
FROM c m LEFT JOIN p ON p.id_customer = m.id_customer LEFT JOIN a ON a.id_customer = m.id_customer
LEFT JOIN g ON g.id_customer = m.id_customer WHERE NOT m.mailed
