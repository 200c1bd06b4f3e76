SELECT order_id, max(payment_installments) AS max_installments,
       IF(max_installments = 1, 'full_payment', IF(max_installments <= 6, 'short_emi', 'long_emi')) AS payment_segment
FROM {staged_order_payments} GROUP BY order_id
