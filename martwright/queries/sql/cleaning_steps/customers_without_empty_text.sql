SELECT nullif(customer_id, '') AS customer_id, nullif(customer_unique_id, '') AS customer_unique_id,
       nullif(customer_zip_code_prefix, '') AS customer_zip_code_prefix,
       nullif(customer_city, '') AS customer_city, nullif(customer_state, '') AS customer_state, line_no
FROM raw_customers
