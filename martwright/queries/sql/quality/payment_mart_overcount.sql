SELECT order_month, coalesce(sum(total_paid), 0)::DECIMAL(28, 2) AS reported_paid,
       coalesce(sum(payment_value), 0)::DECIMAL(28, 2) AS actually_paid,
       (reported_paid - actually_paid)::DOUBLE / nullif(actually_paid, 0)::DOUBLE AS overcount
FROM (SELECT order_month, total_paid FROM {mart_payments}
      UNION ALL BY NAME
      SELECT strftime(order_purchase_timestamp, '%Y-%m') AS order_month, payment_value
      FROM {current_order_payments} JOIN {current_orders} USING (order_id))
GROUP BY order_month
