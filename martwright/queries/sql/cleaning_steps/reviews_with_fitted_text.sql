SELECT left({trim(COLUMNS(* EXCLUDE line_no))}, 255), line_no FROM {text_order_reviews}
