SELECT order_id, order_item_id, items.seller_id, order_purchase_timestamp, version_no, seller_zip_code_prefix,
       seller_city, seller_state
FROM {current_order_items} AS items
JOIN {current_orders} USING (order_id)
LEFT JOIN {seller_address_history} AS history
    ON history.seller_id = items.seller_id
   AND valid_from <= order_purchase_timestamp AND order_purchase_timestamp < coalesce(valid_to, 'infinity')
WHERE order_purchase_timestamp IS NOT NULL
