-- Rows and declared columns of each source table.
SELECT 'dim_customer' AS table_name, CAST(count(*) AS BIGINT) AS row_count, 7 AS column_count FROM dim_customer
UNION ALL
SELECT 'fact_charge' AS table_name, CAST(count(*) AS BIGINT) AS row_count, 5 AS column_count FROM fact_charge
UNION ALL
SELECT 'dim_charge_detail' AS table_name, CAST(count(*) AS BIGINT) AS row_count, 5 AS column_count FROM dim_charge_detail
UNION ALL
SELECT 'fact_subscription' AS table_name, CAST(count(*) AS BIGINT) AS row_count, 3 AS column_count FROM fact_subscription
UNION ALL
SELECT 'dim_subscription_detail' AS table_name, CAST(count(*) AS BIGINT) AS row_count, 3 AS column_count FROM dim_subscription_detail
UNION ALL
SELECT 'cancelled_subscription' AS table_name, CAST(count(*) AS BIGINT) AS row_count, 3 AS column_count FROM cancelled_subscription
UNION ALL
SELECT 'fact_history_subscription' AS table_name, CAST(count(*) AS BIGINT) AS row_count, 2 AS column_count FROM fact_history_subscription
