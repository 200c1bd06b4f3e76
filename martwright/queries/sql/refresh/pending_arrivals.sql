WITH arrivals(table_name, landed_at) AS (
    SELECT 'stg_orders', landed_at FROM raw_orders
    UNION ALL SELECT 'stg_order_items', landed_at FROM raw_order_items
    UNION ALL SELECT 'stg_order_payments', landed_at FROM raw_order_payments
    UNION ALL SELECT 'stg_order_reviews', landed_at FROM raw_order_reviews
    UNION ALL SELECT 'stg_customers', landed_at FROM raw_customers
    UNION ALL SELECT 'stg_products', landed_at FROM raw_products
    UNION ALL SELECT 'stg_sellers', landed_at FROM raw_sellers
    UNION ALL SELECT 'stg_geolocation', landed_at FROM raw_geolocation
)
SELECT table_name, last_loaded_at, run_number, count(*) FILTER (landed_at > last_loaded_at) AS pending_rows
FROM {next_load_cutoffs} LEFT JOIN arrivals USING (table_name)
GROUP BY ALL
