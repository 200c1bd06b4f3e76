SELECT *, 1::BIGINT AS run_number FROM {tidied_order_reviews@2023-07-01}
UNION ALL
SELECT *, 2 FROM {tidied_order_reviews@2024-04-01} WHERE review_creation_date > '2023-07-01'
UNION ALL
SELECT *, 3 FROM {tidied_order_reviews@2024-04-02} WHERE review_creation_date > '2024-04-01'
