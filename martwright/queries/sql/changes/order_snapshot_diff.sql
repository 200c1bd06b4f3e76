SELECT * FROM (
    SELECT new.order_id, IF(old.order_id IS NULL, 'inserted', 'updated') AS change_type,
           IF(old.order_id IS NULL, NULL, concat_ws(',',
               IF(old.customer_id IS DISTINCT FROM new.customer_id, 'customer_id', NULL),
               IF(old.order_approved_at IS DISTINCT FROM new.order_approved_at, 'order_approved_at', NULL),
               IF(old.order_delivered_customer_date IS DISTINCT FROM new.order_delivered_customer_date,
                  'order_delivered_customer_date', NULL),
               IF(old.order_estimated_delivery_date IS DISTINCT FROM new.order_estimated_delivery_date,
                  'order_estimated_delivery_date', NULL),
               IF(old.order_purchase_timestamp IS DISTINCT FROM new.order_purchase_timestamp,
                  'order_purchase_timestamp', NULL),
               IF(old.order_status IS DISTINCT FROM new.order_status, 'order_status', NULL))) AS changed_fields,
           old.order_status AS old_status, new.order_status AS new_status
    FROM {current_orders} AS new LEFT JOIN {current_orders@2023-07-01} AS old ON old.order_id = new.order_id)
WHERE changed_fields IS DISTINCT FROM ''
