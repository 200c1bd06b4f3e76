SELECT strftime(order_purchase_timestamp, '%Y-%m') AS order_month, payment_type, count(*) AS payments,
       count(DISTINCT order_id) AS total_orders, coalesce(sum(payment_value), 0)::DECIMAL(28, 2) AS total_paid,
       total_paid::DOUBLE / nullif(sum(total_paid) OVER (PARTITION BY order_month), 0)::DOUBLE AS paid_share,
       avg(payment_installments) AS avg_installments
FROM {current_order_payments} JOIN {current_orders} USING (order_id)
WHERE order_purchase_timestamp IS NOT NULL
GROUP BY order_month, payment_type
