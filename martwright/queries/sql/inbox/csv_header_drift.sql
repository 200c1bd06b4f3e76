WITH headers AS (
    SELECT * FROM {inbox_column_names}
), expected AS (
    SELECT file_id, unnest(CASE
        WHEN starts_with(file_name, 'order_items_') THEN
            ['order_id', 'order_item_id', 'product_id', 'seller_id', 'shipping_limit_date', 'price', 'freight_value']
        WHEN starts_with(file_name, 'order_reviews_') THEN
            ['review_id', 'order_id', 'review_score', 'review_comment_message', 'review_creation_date',
             'review_answer_timestamp'] END) AS column_name
    FROM inbox_files SEMI JOIN headers USING (file_id)
), found AS (
    SELECT * FROM headers SEMI JOIN expected USING (file_id)
)
SELECT file_id, column_name, 'absent' AS finding FROM expected ANTI JOIN found USING (file_id, column_name)
UNION
SELECT file_id, column_name, 'unexpected' FROM found ANTI JOIN expected USING (file_id, column_name)
UNION
SELECT file_id, column_name, 'repeated' FROM found GROUP BY 1, 2 HAVING count(*) > 1
UNION
SELECT file_id, column_name, 'respelled' FROM found JOIN expected USING (file_id, column_name)
WHERE written_name <> column_name
