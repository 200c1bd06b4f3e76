WITH links(child, parent, ids) AS (
    SELECT 'order_items', 'orders', list(order_id) FROM {staged_order_items}
    UNION ALL SELECT 'order_payments', 'orders', list(order_id) FROM {staged_order_payments}
    UNION ALL SELECT 'order_reviews', 'orders', list(order_id) FROM {staged_order_reviews}
    UNION ALL SELECT 'orders', 'customers', list(customer_id) FROM {staged_orders}
    UNION ALL SELECT 'order_items', 'products', list(product_id) FROM {staged_order_items}
    UNION ALL SELECT 'order_items', 'sellers', list(seller_id) FROM {staged_order_items}
    UNION ALL SELECT 'customers', 'geolocation', list(customer_zip_code_prefix::VARCHAR) FROM {staged_customers}
    UNION ALL SELECT 'sellers', 'geolocation', list(seller_zip_code_prefix::VARCHAR) FROM {staged_sellers}
), known(parent, id) AS (
    SELECT 'orders', order_id FROM {staged_orders}
    UNION SELECT 'customers', customer_id FROM {staged_customers}
    UNION SELECT 'products', product_id FROM {staged_products}
    UNION SELECT 'sellers', seller_id FROM {staged_sellers}
    UNION SELECT 'geolocation', geolocation_zip_code_prefix::VARCHAR FROM {staged_geolocation}
), unmatched AS (
    SELECT child, parent, count(*) - count(id) AS null_keys, count(id) AS orphan_rows,
           count(DISTINCT id) AS orphan_keys
    FROM (SELECT child, parent, unnest(ids) AS id FROM links) ANTI JOIN known USING (parent, id)
    GROUP BY ALL
)
SELECT 'stg_' || child AS child_table, 'stg_' || parent AS parent_table, coalesce(len(ids), 0) AS child_rows,
       coalesce(null_keys, 0) AS null_keys, coalesce(orphan_rows, 0) AS orphan_rows,
       coalesce(orphan_keys, 0) AS orphan_keys
FROM links LEFT JOIN unmatched USING (child, parent)
