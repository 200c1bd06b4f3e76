SELECT customer_id, count(*) FILTER (delivery_status = 'late') AS late_orders FROM {int_orders_enriched} GROUP BY ALL
