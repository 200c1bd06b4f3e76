SELECT order_id, order_item_id, price, customer_id, order_status
FROM {staged_order_items} JOIN {staged_orders} USING (order_id)
