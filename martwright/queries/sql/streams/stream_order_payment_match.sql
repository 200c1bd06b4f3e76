SELECT DISTINCT orders.line_no AS order_line_no, payments.line_no AS payment_line_no, orders.order_id, payment_value
FROM {read_orders} AS orders
LEFT JOIN {read_order_payments} AS payments
    ON payments.order_id = orders.order_id
   AND payments.landed_at BETWEEN orders.landed_at - INTERVAL 60 DAY AND orders.landed_at + INTERVAL 7 DAY
WHERE orders.order_id IS NOT NULL
