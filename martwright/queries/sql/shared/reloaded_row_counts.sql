-- The sizes of the four tables that every refresh replaces.
SELECT 'stg_orders' AS table_name, count(*) AS row_count FROM {tidied_orders}
UNION ALL SELECT 'stg_customers', count(*) FROM {tidied_customers}
UNION ALL SELECT 'stg_products', count(*) FROM {tidied_products}
UNION ALL SELECT 'stg_geolocation', count(*) FROM {tidied_geolocation}
