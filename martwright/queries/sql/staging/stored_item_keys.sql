SELECT order_id, order_item_id FROM {staged_order_items}
