SELECT * FROM {staged_order_payments}
