SELECT strftime(review_creation_date, '%Y-%m') AS review_month, count(*) AS review_rows
FROM {staged_order_reviews} GROUP BY ALL
