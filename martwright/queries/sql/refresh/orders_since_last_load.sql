SELECT orders.*
FROM {tidied_orders} AS orders,
     (SELECT max(last_loaded_at) AS cutoff FROM {logged_state} WHERE table_name = 'stg_orders')
WHERE cutoff IS NULL OR order_purchase_timestamp > cutoff
