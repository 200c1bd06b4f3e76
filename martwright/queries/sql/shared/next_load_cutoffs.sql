-- The eight staging tables with their last logged load, or the default.
SELECT table_name, coalesce(last_loaded_at, '2000-01-01') AS last_loaded_at, coalesce(run_number, 0) AS run_number
FROM (SELECT 'stg_' || unnest(['orders', 'order_items', 'order_payments', 'order_reviews', 'customers', 'products',
                               'sellers', 'geolocation']) AS table_name)
LEFT JOIN {logged_state} USING (table_name)
