-- Per customer: first and last recurring amount and number of changes.
WITH c AS (
  SELECT DISTINCT f.id_charge, f.id_customer, d.creation_date, f.amount
  FROM fact_charge f JOIN dim_charge_detail d ON d.id_charge_detail = f.id_charge_detail
  WHERE lower(d.status) = 'succeeded' AND NOT (lower(d.description) LIKE '%unique%')
    AND f.id_customer IS NOT NULL AND f.amount IS NOT NULL
), o AS (
  SELECT *, lag(amount) OVER (PARTITION BY id_customer ORDER BY creation_date, id_charge) AS prev,
         first_value(amount) OVER (PARTITION BY id_customer ORDER BY creation_date, id_charge ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS fa,
         last_value(amount) OVER (PARTITION BY id_customer ORDER BY creation_date, id_charge ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS la
  FROM c
)
SELECT id_customer, min(fa) AS first_amount, min(la) AS last_amount, CAST(count(*) AS BIGINT) AS charges,
       CAST(count(*) FILTER (WHERE prev IS NOT NULL AND prev <> amount) AS BIGINT) AS changes,
       CASE WHEN min(la) > min(fa) THEN 'up' WHEN min(la) < min(fa) THEN 'down' ELSE 'same' END AS direction
FROM o GROUP BY id_customer HAVING count(*) >= 2
