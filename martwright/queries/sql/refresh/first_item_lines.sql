SELECT * EXCLUDE (landed_at) FROM {lines_order_items}
QUALIFY row_number() OVER (PARTITION BY order_id, order_item_id ORDER BY line_no) = 1
