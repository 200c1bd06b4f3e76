SELECT seller_id, coalesce(sum(gmv), 0)::DECIMAL(28, 2) AS total_gmv, count(*) AS total_orders,
       count(order_delivered_customer_date) AS delivered_orders, count(*) FILTER (late) AS late_orders,
       late_orders / nullif(delivered_orders, 0) AS late_rate, avg(score) AS avg_review_score
FROM (SELECT seller_id, order_id, sum(price + freight_value) AS gmv FROM {current_order_items} GROUP BY ALL)
JOIN {order_outcomes} USING (order_id)
LEFT JOIN (SELECT order_id, avg(review_score) AS score FROM {current_order_reviews} GROUP BY ALL) USING (order_id)
WHERE seller_id IS NOT NULL
GROUP BY seller_id
