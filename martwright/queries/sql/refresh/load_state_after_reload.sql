SELECT * FROM {logged_state} WHERE table_name <> 'stg_products'
UNION ALL
SELECT table_name, TIMESTAMP '2024-04-01', (SELECT count(*) FROM {tidied_products}), 'full', run_number + 1
FROM {next_load_cutoffs} WHERE table_name = 'stg_products'
