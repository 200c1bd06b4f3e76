WITH old_orders AS (SELECT * FROM {staged_orders@9999-12-31}),
     old_customers AS (SELECT * FROM {staged_customers@9999-12-31}),
     old_reviews AS (SELECT * FROM {staged_order_reviews@9999-12-31}),
     expired AS (
         SELECT customer_id FROM old_orders WHERE customer_id IS NOT NULL
         GROUP BY customer_id HAVING max(order_purchase_timestamp) < TIMESTAMP '2022-07-01'
     ),
     their_orders AS (SELECT order_id FROM old_orders SEMI JOIN expired USING (customer_id)),
     staged_customers AS (SELECT * FROM old_customers ANTI JOIN expired USING (customer_id)),
     staged_orders AS (
         SELECT * REPLACE (IF(customer_id IN (FROM expired), NULL, customer_id) AS customer_id) FROM old_orders
     ),
     staged_order_reviews AS (
         SELECT * REPLACE (IF(order_id IN (FROM their_orders), NULL, review_comment_message) AS review_comment_message)
         FROM old_reviews
     )
SELECT table_name, old.row_count AS rows_before, new.row_count AS rows_after, new.accounts AS accounts_after,
       IF(table_name = 'stg_order_reviews', (SELECT count(review_comment_message) FROM staged_order_reviews), NULL)
           AS comments_after
FROM {stored_accounts@9999-12-31} AS old JOIN {stored_accounts} AS new USING (table_name)
