-- The current items with the distance from their seller to their customer.
SELECT product_id, freight_value, seller_state, delivery_days, {kilometres(origin, destination)} AS distance_km
FROM {current_order_items}
LEFT JOIN {current_sellers} USING (seller_id)
LEFT JOIN {order_outcomes} USING (order_id)
LEFT JOIN {current_customers} USING (customer_id)
LEFT JOIN {zip_centres} AS origin ON origin.prefix = seller_zip_code_prefix
LEFT JOIN {zip_centres} AS destination ON destination.prefix = customer_zip_code_prefix
