-- Valid amounts in dollar bands by kind.
WITH v AS (SELECT f.id_charge, c.email, lower(c.email) AS email_l, f.amount, d.creation_date, d.description
  FROM fact_charge f
  JOIN dim_customer c ON c.id_customer = f.id_customer
  JOIN dim_charge_detail d ON d.id_charge_detail = f.id_charge_detail
  WHERE lower(d.status) = 'succeeded' AND d.is_refunded = 0
    AND c.email IS NOT NULL AND trim(c.email, ' ') <> '')
SELECT CASE WHEN lower(description) = 'contribution unique' THEN 'one_time' ELSE 'other' END AS kind,
       CASE WHEN amount IS NULL THEN 'null' WHEN amount < 10 THEN '<10' WHEN amount < 25 THEN '10-25'
            WHEN amount < 50 THEN '25-50' WHEN amount < 100 THEN '50-100' WHEN amount < 250 THEN '100-250'
            WHEN amount < 1000 THEN '250-1000' ELSE '>=1000' END AS band,
       CAST(count(*) AS BIGINT) AS charges, CAST(sum(amount) AS DECIMAL(18,2)) AS total
FROM v GROUP BY 1, 2
