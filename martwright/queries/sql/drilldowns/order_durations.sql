SELECT order_id, actual_delivery_days, early_vs_late_days FROM {int_orders_enriched}
