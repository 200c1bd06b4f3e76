SELECT file_id, record_no, {id(r.order_id)} AS order_id, {whole(r.order_item_id)} AS order_item_id,
       {id(r.product_id)} AS product_id, {id(r.seller_id)} AS seller_id,
       {time(r.shipping_limit_date)} AS shipping_limit_date, {money(r.price)} AS price,
       {money(r.freight_value)} AS freight_value
FROM (
    PIVOT (SELECT * REPLACE ({text(cell)} AS cell) FROM {inbox_cells})
    ON column_name IN ('order_id', 'order_item_id', 'product_id', 'seller_id', 'shipping_limit_date', 'price',
                       'freight_value')
    USING max(cell)) AS r
WHERE starts_with(file_name, 'order_items_')
  AND coalesce(r.order_id, r.order_item_id, r.product_id, r.seller_id, r.shipping_limit_date, r.price,
               r.freight_value) IS NOT NULL
