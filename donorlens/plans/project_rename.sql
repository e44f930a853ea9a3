-- Valid charges with identity columns under the overview's names.
SELECT f.id_charge, lower(c.email) AS email, c.firstname AS prenom, c.lastname AS nom_de_famille, c.gender AS genre, f.amount AS montant
FROM fact_charge f
JOIN dim_customer c ON c.id_customer = f.id_customer
JOIN dim_charge_detail d ON d.id_charge_detail = f.id_charge_detail
WHERE lower(d.status) = 'succeeded' AND d.is_refunded = 0
  AND c.email IS NOT NULL AND trim(c.email, ' ') <> ''
