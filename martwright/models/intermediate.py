"""The four intermediate tables, built from staging.

Staging keys are not unique, so duplicate parent rows cause join fan-out. This is part of these
tables' semantics; `martwright.quality` measures how often it happens.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    col,
    collect_set,
    count,
    datediff,
    sort_array,
    when,
)

from martwright.functions.amounts import TOTAL_TYPE, item_total, total
from martwright.functions.dates import DELIVERED_AT, PROMISED_AT, delivery_days
from martwright.functions.labels import delivery_status
from martwright.models.layout import SKEW_SAFE_LAYOUT, Layout
from martwright.operators.joins import left_join_children, skew_join
from martwright.schema import CUSTOMERS, ORDERS, PRODUCTS


def average_coordinates_by_zip(
    geolocation: DataFrame, zip_col: str = "zip_code_prefix"
) -> DataFrame:
    """Compute the mean `lat` and `lng` for each zip prefix, aliasing the prefix column to `zip_col`."""
    return geolocation.groupBy(col("geolocation_zip_code_prefix").alias(zip_col)).agg(
        avg("geolocation_lat").alias("lat"), avg("geolocation_lng").alias("lng")
    )


def int_customers_geo(customers: DataFrame, geolocation: DataFrame) -> DataFrame:
    """Deduplicate customer rows and add the mean coordinates of their zip prefix, without filtering outliers."""
    zip_col = "customer_zip_code_prefix"
    distinct_customers = customers.select(*CUSTOMERS.fields).distinct()
    return skew_join(
        distinct_customers, average_coordinates_by_zip(geolocation, zip_col), zip_col
    )


def int_orders_enriched(orders: DataFrame) -> DataFrame:
    """Add delivery time, days ahead of the promised date (positive is early) and delivery status to each order row."""
    return orders.select(
        *ORDERS.fields,
        delivery_days(),
        datediff(PROMISED_AT, DELIVERED_AT).alias("early_vs_late_days"),
        delivery_status().alias("delivery_status"),
    )


def compute_item_totals(items: DataFrame) -> DataFrame:
    """Select the id and amount columns of each item row and add `item_total`."""
    id_cols = ["order_id", "order_item_id", "product_id", "seller_id"]
    return items.select(
        *id_cols, "price", "freight_value", item_total().alias("item_total")
    )


def int_order_items_enriched(
    items: DataFrame, products: DataFrame, sellers: DataFrame
) -> DataFrame:
    """Compute each item row's total and left join its product and seller attributes."""
    seller_addresses = sellers.select(
        "seller_id", "seller_city", "seller_state", "seller_zip_code_prefix"
    )
    return left_join_children(
        compute_item_totals(items),
        (products.select(*PRODUCTS.fields), "product_id"),
        (seller_addresses, "seller_id"),
    )


def aggregate_payments_by_order(payments: DataFrame) -> DataFrame:
    """Compute the total paid, maximum installment count and payment types used for each order."""
    payment_types = array_join(sort_array(collect_set("payment_type")), ",")
    return payments.groupBy("order_id").agg(
        total("payment_value").alias("paid"),
        F.max("payment_installments").alias("max_installments"),
        when(count("payment_type") > 0, payment_types).alias("payment_types_used"),
    )


def aggregate_reviews_by_order(reviews: DataFrame) -> DataFrame:
    """Compute each order's review count, score statistics and days from the first request to the last answer."""
    response_days = datediff(
        F.max("review_answer_timestamp"), F.min("review_creation_date")
    )
    return reviews.groupBy("order_id").agg(
        count("*").alias("review_rows"),
        avg("review_score").alias("avg_review_score"),
        F.min("review_score").alias("min_review_score"),
        response_days.alias("review_response_days"),
    )


def review_summaries(
    orders: DataFrame, reviews: DataFrame, layout: Layout = SKEW_SAFE_LAYOUT
) -> DataFrame:
    """Build the rows and review columns of `int_payments_reviews` without reading payments."""
    order_customers = (
        layout.gather(orders, "order_id").select("order_id", "customer_id").distinct()
    )
    return layout.join(order_customers, aggregate_reviews_by_order(reviews), "order_id")


def int_payments_reviews(
    orders: DataFrame,
    payments: DataFrame,
    reviews: DataFrame,
    count_payments_once: bool = False,
    layout: Layout = SKEW_SAFE_LAYOUT,
) -> DataFrame:
    """Aggregate payments and reviews for each distinct (order, customer) pair.

    `total_paid` is defined over the join of orders, payments and reviews, so it counts a payment once per
    review and per duplicate order row; set `count_payments_once` to get the true sum instead. The fan-out
    is never materialized: payments and reviews are pre-aggregated and the sum is multiplied.
    """
    order_customers = (
        layout.gather(orders, "order_id")
        .groupBy("order_id", "customer_id")
        .agg(count("*").alias("order_rows"))
    )
    payments_agg = aggregate_payments_by_order(payments)
    reviews_agg = aggregate_reviews_by_order(reviews)
    if layout.hot_keys:
        summaries = skew_join(
            order_customers,
            payments_agg.join(reviews_agg, "order_id", "full"),
            "order_id",
        )
    else:
        summaries = order_customers.join(payments_agg, "order_id", "left").join(
            reviews_agg, "order_id", "left"
        )
    fanout_expr = (
        "1" if count_payments_once else "order_rows * coalesce(review_rows, 1)"
    )
    return summaries.selectExpr(
        "order_id",
        "customer_id",
        f"CAST(paid * ({fanout_expr}) AS {TOTAL_TYPE}) AS total_paid",
        "max_installments",
        "payment_types_used",
        "avg_review_score",
        "min_review_score",
        "review_response_days",
    )
