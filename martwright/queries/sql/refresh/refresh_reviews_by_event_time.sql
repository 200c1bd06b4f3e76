WITH after_first AS (
    SELECT *, 1::BIGINT AS run_number FROM {tidied_order_reviews@2023-07-01}
), after_second AS (
    SELECT * FROM after_first
    UNION ALL
    SELECT *, 2 FROM {tidied_order_reviews@2024-04-01}
    WHERE review_creation_date > (SELECT coalesce(max(review_creation_date), '2000-01-01')
                                  FROM after_first WHERE review_creation_date <= '2023-07-01')
)
SELECT * FROM after_second
UNION ALL
SELECT *, 3 FROM {tidied_order_reviews@2024-04-02}
WHERE review_creation_date > (SELECT coalesce(max(review_creation_date), '2000-01-01')
                              FROM after_second WHERE review_creation_date <= '2024-04-01')
