SELECT * FROM {tidied_customers@2024-04-01}
