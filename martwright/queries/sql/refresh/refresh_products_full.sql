SELECT * FROM {tidied_products@2024-04-01}
