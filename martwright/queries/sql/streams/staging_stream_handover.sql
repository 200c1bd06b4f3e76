WITH staged_orders AS (SELECT * FROM {tidied_orders@2024-04-01}),
     staged_customers AS (SELECT * FROM {tidied_customers@2024-04-01}),
     staged_products AS (SELECT * FROM {tidied_products@2024-04-01}),
     staged_geolocation AS (SELECT * FROM {tidied_geolocation@2024-04-01}),
     staged_order_items AS (SELECT * EXCLUDE (run_number) FROM {refresh_items_by_key} WHERE run_number < 3),
     staged_order_payments AS (SELECT * FROM {refresh_payments_restart}),
     staged_sellers AS (SELECT * EXCLUDE (run_number) FROM {refresh_sellers_by_key} WHERE run_number < 3),
     staged_order_reviews AS (SELECT * FROM {refresh_reviews_by_timestamp} WHERE run_number < 3)
SELECT phase, 'stg_order_payments' AS table_name, count(attempt) AS row_count,
       sum(payment_value)::DECIMAL(28, 2) AS amount
FROM (VALUES (1), (2), (3)) AS phases(phase) LEFT JOIN staged_order_payments ON attempt <= phase GROUP BY phase
UNION ALL SELECT 1, 'stg_customers', count(*), NULL FROM {tidied_customers@2023-07-01}
UNION ALL SELECT 2, 'stg_customers', count(*), NULL FROM {tidied_customers@2023-10-01}
UNION ALL SELECT 3, 'stg_customers', count(*), NULL FROM staged_customers
UNION ALL SELECT 4, 'mart_customer', count(*), sum(lifetime_value)::DECIMAL(28, 2) FROM {mart_customer}
UNION ALL SELECT 4, 'mart_payments', count(*), sum(total_paid)::DECIMAL(28, 2) FROM {mart_payments}
