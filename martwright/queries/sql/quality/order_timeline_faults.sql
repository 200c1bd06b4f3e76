WITH orders AS (
    SELECT order_id, order_status, order_purchase_timestamp AS bought, {time(order_approved_at)} AS approved,
           order_delivered_customer_date AS delivered, order_estimated_delivery_date AS promised
    FROM {current_orders}
)
SELECT order_id, 'undated' AS fault FROM orders WHERE bought IS NULL
UNION SELECT order_id, 'approved_before_purchase' FROM orders WHERE approved < bought
UNION SELECT order_id, 'delivered_before_purchase' FROM orders WHERE delivered < bought
UNION SELECT order_id, 'promised_before_purchase' FROM orders WHERE promised::DATE < bought::DATE
UNION SELECT order_id, 'delivered_without_time' FROM orders WHERE order_status = 'delivered' AND delivered IS NULL
UNION SELECT order_id, 'delivered_without_promise' FROM orders WHERE delivered IS NOT NULL AND promised IS NULL
UNION SELECT order_id, 'reviewed_before_purchase' FROM orders JOIN {current_order_reviews} USING (order_id)
      WHERE review_creation_date::DATE < bought::DATE
