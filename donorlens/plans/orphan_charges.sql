-- Charges with an unknown or missing customer, or no detail row; one row per reason.
SELECT DISTINCT f.id_charge, 'missing_customer' AS reason, f.id_customer, f.id_charge_detail, f.amount
FROM fact_charge f WHERE f.id_customer IS NULL OR f.id_customer NOT IN (SELECT id_customer FROM dim_customer)
UNION ALL
SELECT DISTINCT f.id_charge, 'missing_detail', f.id_customer, f.id_charge_detail, f.amount
FROM fact_charge f WHERE NOT EXISTS (SELECT 1 FROM dim_charge_detail d WHERE d.id_charge_detail = f.id_charge_detail)
