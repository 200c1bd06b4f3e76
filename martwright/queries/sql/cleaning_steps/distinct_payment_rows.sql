SELECT parsed.* EXCLUDE (line_no)
FROM {payments_with_parsed_numbers} AS parsed
JOIN {text_order_payments} AS written USING (line_no)
QUALIFY 1 = row_number() OVER (
    PARTITION BY parsed.order_id, parsed.payment_type,
                 coalesce(parsed.payment_sequential::VARCHAR, written.payment_sequential),
                 coalesce(parsed.payment_installments::VARCHAR, written.payment_installments),
                 coalesce(parsed.payment_value::VARCHAR, written.payment_value))
