SELECT order_id, sum(payment_value)::DECIMAL(28, 2) AS paid FROM {staged_order_payments} GROUP BY ALL
