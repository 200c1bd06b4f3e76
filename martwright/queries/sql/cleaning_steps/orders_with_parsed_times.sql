SELECT written.order_id, written.customer_id, written.order_status, parsed.order_purchase_timestamp,
       written.order_approved_at, parsed.order_delivered_customer_date, parsed.order_estimated_delivery_date,
       line_no
FROM {text_orders} AS written
JOIN (SELECT DISTINCT * FROM {read_orders}) AS parsed USING (line_no)
