SELECT * FROM {staged_order_reviews}
