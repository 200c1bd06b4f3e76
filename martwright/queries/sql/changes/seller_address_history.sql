WITH starts AS (
    SELECT * FROM {read_sellers} WHERE seller_id IS NOT NULL
    WINDOW arrival AS (PARTITION BY seller_id ORDER BY landed_at, line_no)
    QUALIFY row_number() OVER arrival = 1
         OR seller_zip_code_prefix IS DISTINCT FROM lag(seller_zip_code_prefix) OVER arrival
         OR seller_city IS DISTINCT FROM lag(seller_city) OVER arrival
         OR seller_state IS DISTINCT FROM lag(seller_state) OVER arrival
)
SELECT seller_id, (row_number() OVER moves)::INT AS version_no, seller_zip_code_prefix, seller_city,
       seller_state, landed_at AS valid_from, lead(landed_at) OVER moves AS valid_to
FROM starts WINDOW moves AS (PARTITION BY seller_id ORDER BY landed_at, line_no)
