WITH arrivals AS (
    SELECT order_id, landed_at FROM {read_orders} UNION ALL SELECT order_id, landed_at FROM {read_order_items}
)
SELECT *, EXISTS (FROM arrivals WHERE landed_at > '2023-10-01'
                  AND arrivals.order_id IS NOT DISTINCT FROM mart.order_id) AS recomputed
FROM {mart_orders} AS mart
