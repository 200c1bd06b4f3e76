SELECT order_id, customer_id, sum(payment_value)::DECIMAL(28, 2) AS total_paid,
       max(payment_installments) AS max_installments,
       string_agg(DISTINCT payment_type, ',' ORDER BY payment_type) AS payment_types_used,
       avg(review_score) AS avg_review_score, min(review_score) AS min_review_score,
       (max(review_answer_timestamp)::DATE - min(review_creation_date)::DATE)::INT AS review_response_days
FROM {staged_orders}
LEFT JOIN {staged_order_payments} USING (order_id)
LEFT JOIN {staged_order_reviews} USING (order_id)
GROUP BY ALL
