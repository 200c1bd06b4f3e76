-- The current orders with their delivery days and whether they were late.
SELECT *, (order_delivered_customer_date::DATE - order_purchase_timestamp::DATE)::INT AS delivery_days,
       order_delivered_customer_date IS NOT NULL
           AND coalesce(order_delivered_customer_date > order_estimated_delivery_date, true) AS late
FROM {current_orders}
