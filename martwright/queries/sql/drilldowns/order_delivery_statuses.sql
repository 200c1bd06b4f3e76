SELECT order_id, delivery_status FROM {int_orders_enriched}
