SELECT *, IF(review_creation_date IS NULL, 'undated', 'late') AS reason
FROM (SELECT * FROM {tidied_order_reviews@2024-04-02}
      EXCEPT
      SELECT * EXCLUDE (run_number) FROM {refresh_reviews_by_timestamp})
