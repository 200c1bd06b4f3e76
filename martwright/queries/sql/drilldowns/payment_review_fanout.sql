SELECT order_id, count(DISTINCT payment) AS payment_rows, count(DISTINCT review) AS review_rows,
       count(*) AS joined_rows
FROM (SELECT order_id, row_number() OVER () AS order_row FROM {staged_orders})
LEFT JOIN (SELECT order_id, row_number() OVER () AS payment FROM {staged_order_payments}) USING (order_id)
LEFT JOIN (SELECT order_id, row_number() OVER () AS review FROM {staged_order_reviews}) USING (order_id)
GROUP BY order_id, order_row
