-- Rows and rule violations per source table.
SELECT table_name, rule, CAST(table_rows AS BIGINT) AS table_rows, CAST(violations AS BIGINT) AS violations FROM (
SELECT 'dim_customer' AS table_name, 'null_key' AS rule, (SELECT count(*) FROM dim_customer) AS table_rows, (SELECT count(*) FROM dim_customer WHERE id_customer IS NULL) AS violations
UNION ALL
SELECT 'dim_customer', 'duplicate_key', (SELECT count(*) FROM dim_customer), (SELECT coalesce(sum(n), 0) FROM (SELECT id_customer, count(*) AS n FROM dim_customer WHERE id_customer IS NOT NULL GROUP BY id_customer HAVING count(*) > 1))
UNION ALL
SELECT 'dim_customer', 'exact_duplicate', (SELECT count(*) FROM dim_customer), (SELECT count(*) FROM dim_customer) - (SELECT count(*) FROM (SELECT DISTINCT * FROM dim_customer))
UNION ALL
SELECT 'fact_charge' AS table_name, 'null_key' AS rule, (SELECT count(*) FROM fact_charge) AS table_rows, (SELECT count(*) FROM fact_charge WHERE id_charge IS NULL) AS violations
UNION ALL
SELECT 'fact_charge', 'duplicate_key', (SELECT count(*) FROM fact_charge), (SELECT coalesce(sum(n), 0) FROM (SELECT id_charge, count(*) AS n FROM fact_charge WHERE id_charge IS NOT NULL GROUP BY id_charge HAVING count(*) > 1))
UNION ALL
SELECT 'fact_charge', 'exact_duplicate', (SELECT count(*) FROM fact_charge), (SELECT count(*) FROM fact_charge) - (SELECT count(*) FROM (SELECT DISTINCT * FROM fact_charge))
UNION ALL
SELECT 'dim_charge_detail' AS table_name, 'null_key' AS rule, (SELECT count(*) FROM dim_charge_detail) AS table_rows, (SELECT count(*) FROM dim_charge_detail WHERE id_charge_detail IS NULL) AS violations
UNION ALL
SELECT 'dim_charge_detail', 'duplicate_key', (SELECT count(*) FROM dim_charge_detail), (SELECT coalesce(sum(n), 0) FROM (SELECT id_charge_detail, count(*) AS n FROM dim_charge_detail WHERE id_charge_detail IS NOT NULL GROUP BY id_charge_detail HAVING count(*) > 1))
UNION ALL
SELECT 'dim_charge_detail', 'exact_duplicate', (SELECT count(*) FROM dim_charge_detail), (SELECT count(*) FROM dim_charge_detail) - (SELECT count(*) FROM (SELECT DISTINCT * FROM dim_charge_detail))
UNION ALL
SELECT 'fact_subscription' AS table_name, 'null_key' AS rule, (SELECT count(*) FROM fact_subscription) AS table_rows, (SELECT count(*) FROM fact_subscription WHERE id_customer IS NULL) AS violations
UNION ALL
SELECT 'fact_subscription', 'duplicate_key', (SELECT count(*) FROM fact_subscription), (SELECT coalesce(sum(n), 0) FROM (SELECT id_customer, count(*) AS n FROM fact_subscription WHERE id_customer IS NOT NULL GROUP BY id_customer HAVING count(*) > 1))
UNION ALL
SELECT 'fact_subscription', 'exact_duplicate', (SELECT count(*) FROM fact_subscription), (SELECT count(*) FROM fact_subscription) - (SELECT count(*) FROM (SELECT DISTINCT * FROM fact_subscription))
UNION ALL
SELECT 'dim_subscription_detail' AS table_name, 'null_key' AS rule, (SELECT count(*) FROM dim_subscription_detail) AS table_rows, (SELECT count(*) FROM dim_subscription_detail WHERE id_subscription_detail IS NULL) AS violations
UNION ALL
SELECT 'dim_subscription_detail', 'duplicate_key', (SELECT count(*) FROM dim_subscription_detail), (SELECT coalesce(sum(n), 0) FROM (SELECT id_subscription_detail, count(*) AS n FROM dim_subscription_detail WHERE id_subscription_detail IS NOT NULL GROUP BY id_subscription_detail HAVING count(*) > 1))
UNION ALL
SELECT 'dim_subscription_detail', 'exact_duplicate', (SELECT count(*) FROM dim_subscription_detail), (SELECT count(*) FROM dim_subscription_detail) - (SELECT count(*) FROM (SELECT DISTINCT * FROM dim_subscription_detail))
UNION ALL
SELECT 'cancelled_subscription' AS table_name, 'null_key' AS rule, (SELECT count(*) FROM cancelled_subscription) AS table_rows, (SELECT count(*) FROM cancelled_subscription WHERE id IS NULL) AS violations
UNION ALL
SELECT 'cancelled_subscription', 'duplicate_key', (SELECT count(*) FROM cancelled_subscription), (SELECT coalesce(sum(n), 0) FROM (SELECT id, count(*) AS n FROM cancelled_subscription WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1))
UNION ALL
SELECT 'cancelled_subscription', 'exact_duplicate', (SELECT count(*) FROM cancelled_subscription), (SELECT count(*) FROM cancelled_subscription) - (SELECT count(*) FROM (SELECT DISTINCT * FROM cancelled_subscription))
UNION ALL
SELECT 'fact_history_subscription' AS table_name, 'null_key' AS rule, (SELECT count(*) FROM fact_history_subscription) AS table_rows, (SELECT count(*) FROM fact_history_subscription WHERE date IS NULL) AS violations
UNION ALL
SELECT 'fact_history_subscription', 'duplicate_key', (SELECT count(*) FROM fact_history_subscription), (SELECT coalesce(sum(n), 0) FROM (SELECT date, count(*) AS n FROM fact_history_subscription WHERE date IS NOT NULL GROUP BY date HAVING count(*) > 1))
UNION ALL
SELECT 'fact_history_subscription', 'exact_duplicate', (SELECT count(*) FROM fact_history_subscription), (SELECT count(*) FROM fact_history_subscription) - (SELECT count(*) FROM (SELECT DISTINCT * FROM fact_history_subscription))
UNION ALL
SELECT 'fact_charge', 'orphan_reference', (SELECT count(*) FROM fact_charge), (SELECT count(*) FROM fact_charge f WHERE NOT EXISTS (SELECT 1 FROM dim_customer c WHERE c.id_customer = f.id_customer) OR NOT EXISTS (SELECT 1 FROM dim_charge_detail d WHERE d.id_charge_detail = f.id_charge_detail))
UNION ALL
SELECT 'fact_subscription', 'orphan_reference', (SELECT count(*) FROM fact_subscription), (SELECT count(*) FROM fact_subscription f WHERE NOT EXISTS (SELECT 1 FROM dim_customer c WHERE c.id_customer = f.id_customer) OR NOT EXISTS (SELECT 1 FROM dim_subscription_detail d WHERE d.id_subscription_detail = f.id_subscription_detail))
UNION ALL
SELECT 'cancelled_subscription', 'orphan_reference', (SELECT count(*) FROM cancelled_subscription), (SELECT count(*) FROM cancelled_subscription c WHERE NOT EXISTS (SELECT 1 FROM fact_subscription s WHERE s.id_subscription_detail = c.id))
)
