WITH live AS (
    SELECT customer_state, order_purchase_timestamp::DATE AS bought, order_delivered_customer_date::DATE AS delivered,
           order_estimated_delivery_date::DATE AS promised
    FROM {current_orders} LEFT JOIN {current_customers} USING (customer_id)
    WHERE order_purchase_timestamp IS NOT NULL AND coalesce(order_status, '') NOT IN ('canceled', 'unavailable')
)
SELECT backlog_date, customer_state, count(*) AS open_orders,
       count(*) FILTER (promised < backlog_date) AS overdue_orders
FROM (SELECT unnest(generate_series(min(bought), max(bought), INTERVAL 1 DAY))::DATE AS backlog_date FROM live)
JOIN live ON bought <= backlog_date AND backlog_date < coalesce(delivered, DATE '9999-01-01')
GROUP BY ALL
