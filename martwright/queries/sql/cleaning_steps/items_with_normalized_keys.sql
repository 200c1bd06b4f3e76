SELECT * REPLACE (upper({trim(order_id)}) AS order_id, upper({trim(product_id)}) AS product_id,
                  upper({trim(seller_id)}) AS seller_id)
FROM {text_order_items}
