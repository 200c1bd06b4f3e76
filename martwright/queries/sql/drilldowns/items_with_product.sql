SELECT order_id, order_item_id, product_id, product_category_name, product_weight_g
FROM {staged_order_items} LEFT JOIN {staged_products} USING (product_id)
