-- Succeeded charges whose description does not mention 'unique'.
SELECT f.id_charge, d.creation_date, f.amount, d.description
FROM fact_charge f JOIN dim_charge_detail d ON d.id_charge_detail = f.id_charge_detail
WHERE lower(d.status) = 'succeeded' AND NOT (d.description ILIKE '%unique%')
