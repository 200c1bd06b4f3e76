-- The enriched orders with the calendar fields of their purchase.
SELECT *, order_purchase_timestamp::DATE AS order_date, strftime(order_purchase_timestamp, '%Y-%m') AS order_month,
       year(order_purchase_timestamp)::INT AS order_year
FROM {int_orders_enriched}
