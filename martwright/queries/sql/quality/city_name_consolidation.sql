SELECT *, first(city) OVER (
           PARTITION BY state, lower(strip_accents({trim(city)})) ORDER BY row_count DESC, city) AS canonical_city
FROM (
    SELECT state, city, count(*) AS row_count
    FROM (SELECT customer_state AS state, customer_city AS city FROM {staged_customers}
          UNION ALL SELECT seller_state, seller_city FROM {staged_sellers})
    WHERE {trim(city)} <> ''
    GROUP BY ALL)
