"""Individual mart transformations run on staged data, for tracing a metric back to its source."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, count_distinct, count_if, when

from martwright.functions.amounts import coalesce_zero, rounded_mean
from martwright.functions.dates import format_month, order_date, order_month, order_year
from martwright.functions.labels import is_late, payment_segment, sentiment
from martwright.models.intermediate import (
    int_orders_enriched,
    average_coordinates_by_zip,
    aggregate_payments_by_order,
    compute_item_totals,
    aggregate_reviews_by_order,
)
from martwright.models.marts import aggregate_revenue_by_order
from martwright.operators.joins import left_join_children, skew_join
from martwright.operators.ordered import with_descending_rank
from martwright.schema import (
    CUSTOMERS,
    GEOLOCATION,
    ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    REVIEWS,
)
from martwright.sources.export import Export
from martwright.sources.tables import Store


def item_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return price plus freight for each item, or null if either is null."""
    return compute_item_totals(Export(spark, data_dir).staged(ITEMS))


def items_with_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join items to their product's category and weight, which are null for unmatched items."""
    export = Export(spark, data_dir)
    return left_join_children(
        export.staged(ITEMS).select(*ITEMS.key, "product_id"),
        (export.staged(PRODUCTS), "product_id"),
    )


def items_with_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join items to orders to add the customer ID and order status."""
    export = Export(spark, data_dir)
    orders = export.staged(ORDERS).select("order_id", "customer_id", "order_status")
    return skew_join(
        export.staged(ITEMS).select(*ITEMS.key, "price"), orders, "order_id", "inner"
    )


def orders_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct orders per product."""
    items = Export(spark, data_dir).staged(ITEMS)
    return items.groupBy("product_id").agg(
        count_distinct("order_id").alias("total_orders")
    )


def mean_price_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean price per product, rounded to the nearest cent with ties away from zero."""
    items = Export(spark, data_dir).staged(ITEMS)
    return items.groupBy("product_id").agg(
        rounded_mean("sum(price)", "count(price)").alias("avg_price")
    )


def store_order_revenues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate item count and revenue per order ID and save the result as a separate table."""
    return Store.scratch(spark).save(
        "order_revenues",
        aggregate_revenue_by_order(Export(spark, data_dir).staged(ITEMS)),
    )


def order_revenue_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all order IDs by item revenue in descending order."""
    return with_descending_rank(
        aggregate_revenue_by_order(Export(spark, data_dir).staged(ITEMS)),
        "revenue",
        "revenue_rank",
    )


def orders_with_basket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add item count and revenue to each order row; both are null for orders without items."""
    export = Export(spark, data_dir)
    orders = export.staged(ORDERS).select("order_id", "order_status")
    return skew_join(
        orders, aggregate_revenue_by_order(export.staged(ITEMS)), "order_id"
    )


def customers_with_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join customers to orders; customer rows without orders appear once with a null order ID."""
    export = Export(spark, data_dir)
    customers = export.staged(CUSTOMERS).select("customer_id", "customer_state")
    return left_join_children(
        customers,
        (export.staged(ORDERS).select("customer_id", "order_id"), "customer_id"),
    )


def order_delivery_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each order as on time, late or not delivered."""
    return int_orders_enriched(Export(spark, data_dir).staged(ORDERS)).select(
        "order_id", "delivery_status"
    )


def order_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's delivery time in calendar days and how many days before the promised date it arrived."""
    orders = int_orders_enriched(Export(spark, data_dir).staged(ORDERS))
    return orders.select("order_id", "actual_delivery_days", "early_vs_late_days")


def late_orders_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count order rows delivered late per customer ID."""
    orders = Export(spark, data_dir).staged(ORDERS)
    return orders.groupBy("customer_id").agg(count_if(is_late()).alias("late_orders"))


def delivery_days_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean delivery days per purchase month, for all delivered orders and for late orders only."""
    orders = int_orders_enriched(Export(spark, data_dir).staged(ORDERS))
    return orders.groupBy(order_month()).agg(
        avg("actual_delivery_days").alias("avg_days"),
        avg(when(is_late(), col("actual_delivery_days"))).alias("avg_days_when_late"),
    )


def orders_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count order rows per purchase date."""
    return (
        Export(spark, data_dir)
        .staged(ORDERS)
        .groupBy(order_date())
        .agg(count("*").alias("order_rows"))
    )


def orders_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count order rows per purchase year."""
    return (
        Export(spark, data_dir)
        .staged(ORDERS)
        .groupBy(order_year())
        .agg(count("*").alias("order_rows"))
    )


def orders_per_status_and_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count order rows per status and purchase month; rows without a purchase date are grouped under a null month."""
    orders = Export(spark, data_dir).staged(ORDERS)
    return orders.groupBy("order_status", order_year(), order_month()).agg(
        count("*").alias("order_rows")
    )


def paid_per_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum payments per order ID, counting each once; the total is null if all values are null."""
    return aggregate_payments_by_order(Export(spark, data_dir).staged(PAYMENTS)).select(
        "order_id", "paid"
    )


def orders_with_amount_paid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the total amount paid to each order row, defaulting to 0."""
    orders = Export(spark, data_dir).staged(ORDERS).select("order_id")
    return skew_join(orders, paid_per_order(spark, data_dir), "order_id").withColumn(
        "paid", coalesce_zero("paid")
    )


def payment_types_per_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's distinct payment types as a sorted, comma-separated string."""
    return aggregate_payments_by_order(Export(spark, data_dir).staged(PAYMENTS)).select(
        "order_id", "payment_types_used"
    )


def order_payment_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment orders into single payment, short installment plan or long installment plan."""
    return aggregate_payments_by_order(Export(spark, data_dir).staged(PAYMENTS)).select(
        "order_id",
        "max_installments",
        payment_segment(col("max_installments")).alias("payment_segment"),
    )


def order_sentiments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean review score and its sentiment label for each reviewed order."""
    return aggregate_reviews_by_order(Export(spark, data_dir).staged(REVIEWS)).select(
        "order_id",
        "avg_review_score",
        sentiment(col("avg_review_score")).alias("sentiment"),
    )


def review_extremes_per_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reviewed order's minimum score and the days from its first review request to its last response."""
    summaries = aggregate_reviews_by_order(Export(spark, data_dir).staged(REVIEWS))
    return summaries.select("order_id", "min_review_score", "review_response_days")


def reviews_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count review rows per creation month."""
    month = format_month("review_creation_date").alias("review_month")
    return (
        Export(spark, data_dir)
        .staged(REVIEWS)
        .groupBy(month)
        .agg(count("*").alias("review_rows"))
    )


def orders_with_payments_and_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join orders to payments and reviews, returning every combination and nulls where either has no match."""
    export = Export(spark, data_dir)
    payments = export.staged(PAYMENTS).select(
        *PAYMENTS.key, "payment_type", "payment_value"
    )
    reviews = export.staged(REVIEWS).select("order_id", "review_id", "review_score")
    orders = export.staged(ORDERS).select("order_id", "customer_id")
    return left_join_children(orders, (payments, "order_id"), (reviews, "order_id"))


def payment_review_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fan-out of each order row when joined to both payments and reviews."""
    export = Export(spark, data_dir)
    orders = export.staged(ORDERS).select("order_id")
    for entity, name in ((PAYMENTS, "payment_rows"), (REVIEWS, "review_rows")):
        orders = skew_join(
            orders,
            export.staged(entity).groupBy("order_id").agg(count("*").alias(name)),
            "order_id",
        )
    return orders.fillna(0).selectExpr(
        "*", "greatest(payment_rows, 1) * greatest(review_rows, 1) AS joined_rows"
    )


def zip_mean_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean latitude and longitude of all points in each zip prefix."""
    return average_coordinates_by_zip(Export(spark, data_dir).staged(GEOLOCATION))
