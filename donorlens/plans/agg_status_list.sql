-- Per member: statuses in subscription-id order.
SELECT lower(c.email) AS email, string_agg(d.status, ', ' ORDER BY s.id_subscription_detail) AS statut_souscription
FROM fact_subscription s
JOIN dim_customer c ON c.id_customer = s.id_customer
JOIN dim_subscription_detail d ON d.id_subscription_detail = s.id_subscription_detail
WHERE c.email IS NOT NULL AND trim(c.email, ' ') <> ''
GROUP BY lower(c.email)
