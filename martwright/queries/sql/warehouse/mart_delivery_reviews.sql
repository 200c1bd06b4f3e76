SELECT order_id, orders.customer_id, order_year, order_month, delivery_status, actual_delivery_days,
       early_vs_late_days, avg_review_score, review_response_days,
       IF(avg_review_score >= 4, 'positive', IF(avg_review_score >= 3, 'neutral', 'negative')) AS sentiment
FROM {dated_orders} AS orders LEFT JOIN {int_payments_reviews} USING (order_id)
