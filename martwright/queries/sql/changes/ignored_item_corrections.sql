SELECT order_id, order_item_id, old.price AS first_price, new.price AS last_price,
       old.freight_value AS first_freight, new.freight_value AS last_freight,
       (coalesce(new.price + new.freight_value, 0) - coalesce(old.price + old.freight_value, 0))::DECIMAL(28, 2)
           AS revenue_change
FROM {current_order_items} AS new
JOIN (SELECT * FROM {read_order_items}
      QUALIFY row_number() OVER (PARTITION BY order_id, order_item_id ORDER BY line_no) = 1) AS old
    USING (order_id, order_item_id)
WHERE old.price IS DISTINCT FROM new.price OR old.freight_value IS DISTINCT FROM new.freight_value
