-- Succeeded charges by gift kind; null descriptions are in neither kind.
SELECT CASE WHEN lower(d.description) = 'contribution unique' THEN 'one_time' ELSE 'recurring' END AS kind,
       CAST(count(*) AS BIGINT) AS charges, CAST(sum(f.amount) AS DECIMAL(18,2)) AS dollars
FROM fact_charge f JOIN dim_charge_detail d ON d.id_charge_detail = f.id_charge_detail
WHERE lower(d.status) = 'succeeded' AND d.description IS NOT NULL
GROUP BY 1
