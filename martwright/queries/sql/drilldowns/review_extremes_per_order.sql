SELECT order_id, min(review_score) AS min_review_score,
       (max(review_answer_timestamp)::DATE - min(review_creation_date)::DATE)::INT AS review_response_days
FROM {staged_order_reviews} GROUP BY ALL
