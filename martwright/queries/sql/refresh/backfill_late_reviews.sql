WITH loaded AS (SELECT * FROM {refresh_reviews_by_timestamp} WHERE run_number < 3)
SELECT * FROM loaded
UNION ALL BY NAME (
    SELECT * FROM {tidied_order_reviews} WHERE review_creation_date IS NULL OR review_creation_date <= '2024-04-01'
    EXCEPT
    SELECT * EXCLUDE (run_number) FROM loaded)
