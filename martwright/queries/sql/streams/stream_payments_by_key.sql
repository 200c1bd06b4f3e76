SELECT * EXCLUDE (landed_at) FROM {lines_order_payments}
QUALIFY row_number() OVER (PARTITION BY order_id, payment_sequential ORDER BY line_no) = 1
