SELECT order_id, summaries.customer_id, total_paid, max_installments, payment_types_used, order_year, order_month,
       IF(max_installments = 1, 'full_payment', IF(max_installments <= 6, 'short_emi', 'long_emi')) AS payment_segment
FROM {int_payments_reviews} AS summaries LEFT JOIN {dated_orders} USING (order_id)
