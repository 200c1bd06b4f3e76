SELECT items.*, product_category_name, product_weight_g, seller_city, seller_state, seller_zip_code_prefix
FROM {item_totals} AS items
LEFT JOIN {staged_products} USING (product_id)
LEFT JOIN {staged_sellers} USING (seller_id)
