SELECT table_name, row_count, accounts FROM {warehouse_census}
UNION ALL SELECT 'stg_orders', count(*), count(DISTINCT customer_id) FROM {staged_orders}
UNION ALL SELECT 'stg_customers', count(*), count(DISTINCT customer_id) FROM {staged_customers}
UNION ALL SELECT 'stg_order_items', count(*), NULL FROM {staged_order_items}
UNION ALL SELECT 'stg_order_payments', count(*), NULL FROM {staged_order_payments}
UNION ALL SELECT 'stg_order_reviews', count(*), NULL FROM {staged_order_reviews}
UNION ALL SELECT 'stg_products', count(*), NULL FROM {staged_products}
UNION ALL SELECT 'stg_sellers', count(*), NULL FROM {staged_sellers}
UNION ALL SELECT 'stg_geolocation', count(*), NULL FROM {staged_geolocation}
