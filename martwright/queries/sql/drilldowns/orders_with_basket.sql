SELECT order_id, order_status, item_rows, revenue
FROM {staged_orders} LEFT JOIN {store_order_revenues} USING (order_id)
