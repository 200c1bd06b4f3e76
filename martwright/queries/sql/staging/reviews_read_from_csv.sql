SELECT * EXCLUDE (line_no) FROM {text_order_reviews}
