SELECT order_id, order_item_id, product_id, seller_id, orders.customer_id, price, freight_value, item_total,
       product_category_name, delivery_status, actual_delivery_days, avg_review_score, order_date, order_month,
       order_year
FROM {int_order_items_enriched}
JOIN {dated_orders} AS orders USING (order_id)
JOIN {int_payments_reviews} USING (order_id)
