SELECT * EXCLUDE (file_name)
FROM (
    PIVOT (SELECT * REPLACE ({text(cell)} AS cell) FROM {inbox_cells})
    ON column_name IN ('review_id', 'order_id', 'review_score', 'review_comment_message',
                       'review_creation_date', 'review_answer_timestamp')
    USING max(cell))
WHERE starts_with(file_name, 'order_reviews_')
