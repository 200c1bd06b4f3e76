SELECT *,
       (order_delivered_customer_date::DATE - order_purchase_timestamp::DATE)::INT AS actual_delivery_days,
       (order_estimated_delivery_date::DATE - order_delivered_customer_date::DATE)::INT AS early_vs_late_days,
       IF(order_delivered_customer_date IS NULL, 'not_delivered',
          IF(order_delivered_customer_date <= order_estimated_delivery_date, 'on_time', 'late')) AS delivery_status
FROM {staged_orders}
