SELECT product_id, count(DISTINCT order_id) AS total_orders FROM {staged_order_items} GROUP BY ALL
