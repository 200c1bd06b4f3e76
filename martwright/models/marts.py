"""The fact table and the six marts. Orders of every status count toward revenue.

Where a mart aggregates over joined rows, both sides are reduced to one row per order first and carry
their row counts as weights. The result is that of the full join, which is never built.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr

from martwright.functions.amounts import (
    TOTAL_TYPE,
    item_total,
    coalesce_zero,
    rounded_mean,
    total,
)
from martwright.functions.dates import order_date, order_month, order_year
from martwright.functions.labels import payment_segment, sentiment
from martwright.models.layout import SKEW_SAFE_LAYOUT, Layout
from martwright.operators.joins import skew_join
from martwright.operators.ordered import with_descending_rank


def fact_order_items(
    items: DataFrame,
    orders: DataFrame,
    summaries: DataFrame,
    layout: Layout = SKEW_SAFE_LAYOUT,
) -> DataFrame:
    """Each enriched item with the delivery, score and calendar of its order; items without one drop out."""
    reviewed = layout.join(
        orders, summaries.select("order_id", "avg_review_score"), "order_id"
    )
    return layout.join(items, reviewed, "order_id", "inner").select(
        "order_id",
        "order_item_id",
        "product_id",
        "seller_id",
        "customer_id",
        "price",
        "freight_value",
        "item_total",
        "product_category_name",
        "delivery_status",
        "actual_delivery_days",
        "avg_review_score",
        order_date(),
        order_month(),
        order_year(),
    )


def aggregate_revenue_by_order(items: DataFrame) -> DataFrame:
    """The number of item rows of each order and their `revenue`, to which an incomplete item adds nothing."""
    return items.groupBy("order_id").agg(
        count("*").alias("item_rows"), total(item_total()).alias("revenue")
    )


def mart_orders(
    orders: DataFrame, items: DataFrame, layout: Layout = SKEW_SAFE_LAYOUT
) -> DataFrame:
    """Each staged order row with its date, status and revenue, which is 0 without items."""
    return layout.join(orders, aggregate_revenue_by_order(items), "order_id").select(
        "order_id",
        "customer_id",
        order_date(),
        coalesce_zero("revenue").alias("total_revenue"),
        "order_status",
    )


def mart_customer(
    customers: DataFrame,
    orders: DataFrame,
    items: DataFrame,
    layout: Layout = SKEW_SAFE_LAYOUT,
) -> DataFrame:
    """Location, order count, lifetime value and lateness of each account, with or without orders.

    `avg_order_value` and `late_deliveries` are measured over items, not over orders.
    """
    baskets = items.groupBy("order_id").agg(
        count("*").alias("item_rows"),
        count("item_total").alias("priced_rows"),
        total("item_total").alias("revenue"),
    )
    purchases = (
        layout.gather(orders, "order_id")
        .groupBy("customer_id", "order_id")
        .agg(
            count("*").alias("order_rows"),
            expr("count_if(delivery_status = 'late') AS late_rows"),
        )
    )
    spending = (
        layout.join(purchases, baskets, "order_id")
        .groupBy("customer_id")
        .agg(
            expr("count(order_id) AS total_orders"),
            expr("sum(order_rows * revenue) AS revenue"),
            expr("sum(order_rows * priced_rows) AS priced_rows"),
            expr("sum(late_rows * coalesce(item_rows, 1)) AS late_rows"),
        )
    )
    accounts = (
        layout.gather(customers, "customer_id")
        .groupBy("customer_id", "customer_unique_id")
        .agg(
            F.min("customer_city").alias("customer_city"),
            F.min("customer_state").alias("customer_state"),
            F.round(avg("lat"), 5).alias("lat"),
            F.round(avg("lng"), 5).alias("lng"),
            count("*").alias("addresses"),
        )
    )
    return layout.join(accounts, spending, "customer_id").select(
        "customer_id",
        "customer_unique_id",
        "customer_city",
        "customer_state",
        "lat",
        "lng",
        coalesce_zero("total_orders").alias("total_orders"),
        expr(f"CAST(revenue * addresses AS {TOTAL_TYPE}) AS lifetime_value"),
        rounded_mean("revenue", "priced_rows").alias("avg_order_value"),
        expr("coalesce(late_rows * addresses, 0) AS late_deliveries"),
    )


def mart_delivery_reviews(
    orders: DataFrame, summaries: DataFrame, layout: Layout = SKEW_SAFE_LAYOUT
) -> DataFrame:
    """The delivery outcome of each enriched order beside the sentiment of its reviews."""
    scores = summaries.select("order_id", "avg_review_score", "review_response_days")
    return layout.join(orders, scores, "order_id").select(
        "order_id",
        "customer_id",
        order_year(),
        order_month(),
        "delivery_status",
        "actual_delivery_days",
        "early_vs_late_days",
        "avg_review_score",
        "review_response_days",
        sentiment(col("avg_review_score")).alias("sentiment"),
    )


def mart_payments(
    summaries: DataFrame, orders: DataFrame, layout: Layout = SKEW_SAFE_LAYOUT
) -> DataFrame:
    """The payment summary of each order with its purchase month and installment segment."""
    months = orders.dropna(subset="order_id").select(
        "order_id", order_year(), order_month()
    )
    if layout.hot_keys:
        # Every summary has an order row, given one undated row for the null id. An inner join is then enough,
        # and unlike a left join it can be split where an order has very many rows.
        months = months.union(orders.sparkSession.sql("SELECT NULL, NULL, NULL"))
        dated = skew_join(summaries, months, "order_id", "inner", nulls_match=True)
    else:
        dated = summaries.join(months, "order_id", "left")
    return dated.select(
        "order_id",
        "customer_id",
        "total_paid",
        "max_installments",
        "payment_types_used",
        "order_year",
        "order_month",
        payment_segment(col("max_installments")).alias("payment_segment"),
    )


def product_months(
    items: DataFrame, orders: DataFrame, layout: Layout = SKEW_SAFE_LAYOUT
) -> DataFrame:
    """Monthly sales per product: `mart_product` without its rank."""
    product = ["product_id", "product_category_name"]
    return _aggregate_monthly_sales(items, orders, product, layout).select(
        *product,
        "order_year",
        "order_month",
        "total_orders",
        col("revenue").alias("total_revenue"),
        rounded_mean("price_sum", "priced_rows").alias("avg_price"),
    )


def mart_product(
    items: DataFrame, orders: DataFrame, layout: Layout = SKEW_SAFE_LAYOUT
) -> DataFrame:
    """Monthly sales per product, with one revenue rank over all products and months."""
    return with_descending_rank(
        product_months(items, orders, layout), "total_revenue", "revenue_rank"
    )


def mart_seller(
    items: DataFrame, orders: DataFrame, layout: Layout = SKEW_SAFE_LAYOUT
) -> DataFrame:
    """Monthly sales per seller. `avg_delivery_days` and `late_orders` are measured over items."""
    seller = ["seller_id", "seller_city", "seller_state"]
    return _aggregate_monthly_sales(items, orders, seller, layout).select(
        *seller,
        "order_year",
        "order_month",
        "total_orders",
        col("revenue").alias("total_gmv"),
        rounded_mean("price_sum", "priced_rows").alias("avg_item_price"),
        rounded_mean("delivery_days", "delivered_rows", places=1, digits=10).alias(
            "avg_delivery_days"
        ),
        coalesce_zero("late_rows").alias("late_orders"),
    )


def _aggregate_monthly_sales(
    items: DataFrame, orders: DataFrame, by: Sequence[str], layout: Layout
) -> DataFrame:
    """Sums over all pairs of an item and a row of its order. Items without one fall in the null month."""
    sales = (
        layout.gather(items, "order_id")
        .groupBy(*by, "order_id")
        .agg(
            count("*").alias("item_rows"),
            total("item_total").alias("revenue"),
            total("price").alias("price_sum"),
            count("price").alias("priced_rows"),
        )
    )
    deliveries = (
        layout.gather(orders, "order_id")
        .groupBy("order_id", order_year(), order_month())
        .agg(
            count("*").alias("order_rows"),
            F.sum("actual_delivery_days").alias("delivery_days"),
            count("actual_delivery_days").alias("delivered_rows"),
            expr("count_if(delivery_status = 'late') AS late_rows"),
        )
    )
    return (
        layout.join(sales, deliveries, "order_id")
        .fillna({"order_rows": 1})
        .groupBy(*by, "order_year", "order_month")
        .agg(
            expr("count(order_id) AS total_orders"),
            total(expr("order_rows * revenue")).alias("revenue"),
            expr("sum(order_rows * price_sum) AS price_sum"),
            expr("sum(order_rows * priced_rows) AS priced_rows"),
            expr("sum(item_rows * delivery_days) AS delivery_days"),
            expr("sum(item_rows * delivered_rows) AS delivered_rows"),
            expr("sum(item_rows * late_rows) AS late_rows"),
        )
    )
