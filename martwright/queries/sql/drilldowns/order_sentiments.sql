SELECT order_id, avg(review_score) AS avg_review_score,
       IF(avg_review_score >= 4, 'positive', IF(avg_review_score >= 3, 'neutral', 'negative')) AS sentiment
FROM {staged_order_reviews} GROUP BY order_id
