SELECT order_month, delivery_status, count(*) AS order_rows, count(*) - count(avg_review_score) AS unscored_rows,
       count(avg_review_score) FILTER (sentiment = 'positive') AS positive_rows,
       count(avg_review_score) FILTER (sentiment = 'neutral') AS neutral_rows,
       count(avg_review_score) FILTER (sentiment = 'negative') AS negative_rows,
       avg(avg_review_score) AS mean_score, avg(review_response_days) AS mean_response_days
FROM {mart_delivery_reviews} GROUP BY ALL
