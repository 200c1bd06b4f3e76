SELECT * FROM {staged_order_items}
