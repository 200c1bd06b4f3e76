SELECT * EXCLUDE (shipping_limit_date), (price::DECIMAL(27, 2) + freight_value)::DECIMAL(28, 2) AS item_total
FROM {staged_order_items}
