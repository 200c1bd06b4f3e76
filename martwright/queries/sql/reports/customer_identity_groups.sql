WITH RECURSIVE accounts AS (
    SELECT DISTINCT customer_id, customer_unique_id FROM {staged_customers} WHERE customer_id IS NOT NULL
), links AS (
    SELECT a.customer_id AS here, b.customer_id AS there
    FROM accounts AS a JOIN accounts AS b USING (customer_unique_id)
    WHERE {trim(customer_unique_id)} <> ''
), reach(customer_id, reached) AS (
    SELECT customer_id, customer_id FROM accounts
    UNION
    SELECT customer_id, there FROM reach JOIN links ON here = reached
)
SELECT customer_id, min(reached) AS group_id, count(DISTINCT reached) AS group_accounts FROM reach GROUP BY ALL
