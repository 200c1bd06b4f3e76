SELECT order_id, customer_id, payment_sequential, payment_type, payment_value, review_id, review_score
FROM {staged_orders}
LEFT JOIN {staged_order_payments} USING (order_id)
LEFT JOIN {staged_order_reviews} USING (order_id)
