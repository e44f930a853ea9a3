-- Charge facts joined to customer and detail.
SELECT f.id_charge, f.id_customer, c.email, d.creation_date, d.status, f.amount
FROM fact_charge f
JOIN dim_customer c ON c.id_customer = f.id_customer
JOIN dim_charge_detail d ON d.id_charge_detail = f.id_charge_detail
