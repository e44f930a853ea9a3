-- Per member: exact mean of valid amounts, rounded half up to cents.
WITH g AS (
  SELECT lower(c.email) AS email, sum(f.amount) AS s, count(f.amount) AS na
  FROM fact_charge f
  JOIN dim_customer c ON c.id_customer = f.id_customer
  JOIN dim_charge_detail d ON d.id_charge_detail = f.id_charge_detail
  WHERE lower(d.status) = 'succeeded' AND d.is_refunded = 0
    AND c.email IS NOT NULL AND trim(c.email, ' ') <> ''
  GROUP BY 1
)
SELECT email, CASE WHEN na > 0 THEN CAST(CAST(sign(s) * ((2 * abs(CAST(s * 100 AS HUGEINT)) + na) // (2 * na)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) END AS average FROM g
