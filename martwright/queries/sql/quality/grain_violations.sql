WITH keyed(table_name, id, content) AS (
    SELECT 'stg_orders', order_id, staged::VARCHAR FROM {staged_orders} AS staged
    UNION ALL SELECT 'stg_order_items', order_item_id || ' ' || order_id, staged::VARCHAR
              FROM {staged_order_items} AS staged
    UNION ALL SELECT 'stg_order_payments', payment_sequential || ' ' || order_id, staged::VARCHAR
              FROM {staged_order_payments} AS staged
    UNION ALL SELECT 'stg_order_reviews', review_id, staged::VARCHAR FROM {staged_order_reviews} AS staged
    UNION ALL SELECT 'stg_customers', customer_id, staged::VARCHAR FROM {staged_customers} AS staged
    UNION ALL SELECT 'stg_products', product_id, staged::VARCHAR FROM {staged_products} AS staged
    UNION ALL SELECT 'stg_sellers', seller_id, staged::VARCHAR FROM {staged_sellers} AS staged
), ids AS (
    SELECT table_name, id, count(*) AS uses, count(DISTINCT content) AS variants FROM keyed GROUP BY ALL
)
SELECT table_name, row_count AS staged_rows, coalesce(max(uses) FILTER (id IS NULL), 0) AS incomplete_rows,
       count(id) AS distinct_keys, count(id) FILTER (uses > 1) AS repeated_keys,
       count(id) FILTER (variants > 1) AS conflicting_keys,
       coalesce(max(uses) FILTER (id IS NOT NULL), 0) AS max_rows_per_key
FROM {staged_row_counts} LEFT JOIN ids USING (table_name)
WHERE table_name <> 'stg_geolocation'
GROUP BY ALL
