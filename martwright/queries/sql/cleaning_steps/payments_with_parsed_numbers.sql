SELECT written.order_id, parsed.payment_sequential, written.payment_type, parsed.payment_installments,
       parsed.payment_value, line_no
FROM {text_order_payments} AS written
JOIN (SELECT DISTINCT * FROM {read_order_payments}) AS parsed USING (line_no)
