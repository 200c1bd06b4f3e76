SELECT reviews.*
FROM {tidied_order_reviews} AS reviews,
     (SELECT max(last_loaded_at) AS cutoff FROM {logged_state} WHERE table_name = 'stg_order_reviews')
WHERE cutoff IS NULL OR review_creation_date > cutoff
