-- Succeeded, unrefunded charges.
SELECT f.id_charge, f.id_customer, f.amount, d.creation_date, d.status
FROM fact_charge f JOIN dim_charge_detail d ON d.id_charge_detail = f.id_charge_detail
WHERE lower(d.status) = 'succeeded' AND d.is_refunded = 0
