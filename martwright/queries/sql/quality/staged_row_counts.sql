SELECT 'stg_orders' AS table_name, count(*) AS row_count FROM {staged_orders}
UNION ALL SELECT 'stg_order_items', count(*) FROM {staged_order_items}
UNION ALL SELECT 'stg_order_payments', count(*) FROM {staged_order_payments}
UNION ALL SELECT 'stg_order_reviews', count(*) FROM {staged_order_reviews}
UNION ALL SELECT 'stg_customers', count(*) FROM {staged_customers}
UNION ALL SELECT 'stg_products', count(*) FROM {staged_products}
UNION ALL SELECT 'stg_sellers', count(*) FROM {staged_sellers}
UNION ALL SELECT 'stg_geolocation', count(*) FROM {staged_geolocation}
