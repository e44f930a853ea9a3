-- Succeeded, unrefunded charges of customers with a usable email (bag semantics).
SELECT f.id_charge, c.email, c.firstname, c.lastname, c.gender, f.amount, d.creation_date, d.description
FROM fact_charge f
JOIN dim_customer c ON c.id_customer = f.id_customer
JOIN dim_charge_detail d ON d.id_charge_detail = f.id_charge_detail
WHERE lower(d.status) = 'succeeded' AND d.is_refunded = 0
  AND c.email IS NOT NULL AND trim(c.email, ' ') <> ''
