SELECT * FROM {tidied_orders}
