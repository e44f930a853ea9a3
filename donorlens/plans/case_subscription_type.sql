-- Subscription rows with their type from the id.
SELECT s.id_subscription_detail,
       CASE WHEN NOT (s.id_subscription_detail ILIKE '%unique%') THEN 'recurrent' ELSE '0' END AS subscription_type
FROM fact_subscription s JOIN dim_subscription_detail d ON d.id_subscription_detail = s.id_subscription_detail
