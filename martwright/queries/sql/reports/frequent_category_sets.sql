WITH RECURSIVE members AS (
    SELECT DISTINCT order_id, product_category_name AS category
    FROM {current_order_items} JOIN {current_products} USING (product_id)
    WHERE product_category_name IS NOT NULL
), holdings(order_id, held) AS (
    SELECT DISTINCT order_id, []::VARCHAR[] FROM members
    UNION ALL
    SELECT order_id, list_append(held, category)
    FROM holdings JOIN members USING (order_id)
    WHERE len(held) = 0 OR category > held[-1]
    QUALIFY count(*) OVER (PARTITION BY held, category)
            >= (SELECT greatest(5, 0.002 * count(DISTINCT order_id)) FROM members)
)
SELECT array_to_string(held, '|') AS categories, len(held)::INT AS set_size, count(*) AS baskets
FROM holdings WHERE len(held) > 0 GROUP BY held
