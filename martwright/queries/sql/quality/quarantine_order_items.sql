SELECT * FROM (
    SELECT DISTINCT line_no, order_id, concat_ws(',',
        IF(order_id IS NULL OR order_item_id IS NULL, 'no_key', NULL),
        IF(price >= 0, NULL, 'bad_price'),
        IF(freight_value >= 0, NULL, 'bad_freight'),
        IF(order_id IN (SELECT order_id FROM {staged_orders}), NULL, 'unknown_order'),
        IF(product_id IN (SELECT product_id FROM {staged_products}), NULL, 'unknown_product'),
        IF(seller_id IN (SELECT seller_id FROM {staged_sellers}), NULL, 'unknown_seller')) AS reasons
    FROM {read_order_items})
WHERE reasons <> ''
