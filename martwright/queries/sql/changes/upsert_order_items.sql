SELECT * EXCLUDE (landed_at) FROM {current_order_items}
