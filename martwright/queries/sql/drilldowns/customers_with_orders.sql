SELECT customer_id, customer_state, order_id FROM {staged_customers} LEFT JOIN {staged_orders} USING (customer_id)
