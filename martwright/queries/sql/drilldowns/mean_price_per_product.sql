SELECT product_id, {mean_in_cents(price)} AS avg_price FROM {staged_order_items} GROUP BY ALL
