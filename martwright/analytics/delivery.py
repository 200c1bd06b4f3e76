"""Delivery and seller performance reports. Inputs other than marts must contain current rows only."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_from_unix_date,
    date_sub,
    expr,
    lead,
    lit,
)

from martwright.functions.amounts import item_total, safe_divide, total, sum_or_zero
from martwright.functions.dates import (
    DELIVERED_AT,
    PROMISED_AT,
    PURCHASED_AT,
    delivery_days,
)
from martwright.functions.labels import is_late
from martwright.models.intermediate import aggregate_reviews_by_order
from martwright.operators.joins import skew_join
from martwright.operators.ordered import compute_discrete_percentiles
from martwright.runtime.scratch import materialize_and_measure

LANE_PERCENTILES = (50, 90, 99)
CLOSED_STATUSES = ("canceled", "unavailable")


def build_seller_scorecard(
    items: DataFrame, orders: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Aggregate sales, late deliveries and review scores per seller, counting each of the seller's orders once."""
    sales = (
        items.dropna(subset="seller_id")
        .groupBy("seller_id", "order_id")
        .agg(total(item_total()).alias("gmv"))
    )
    order_outcomes = orders.join(
        aggregate_reviews_by_order(reviews), "order_id", "left"
    ).select("order_id", DELIVERED_AT, is_late().alias("late"), "avg_review_score")
    return (
        skew_join(sales, order_outcomes, "order_id", "inner")
        .groupBy("seller_id")
        .agg(
            sum_or_zero("gmv").alias("total_gmv"),
            count("*").alias("total_orders"),
            count(DELIVERED_AT).alias("delivered_orders"),
            count_if("late").alias("late_orders"),
            safe_divide("count_if(late)", f"count({DELIVERED_AT})").alias("late_rate"),
            avg("avg_review_score").alias("avg_review_score"),
        )
    )


def summarize_sentiment_by_status(delivery_mart: DataFrame) -> DataFrame:
    """Summarize sentiment by month and delivery status, counting unscored orders separately from negative ones."""
    return delivery_mart.groupBy("order_month", "delivery_status").agg(
        count("*").alias("order_rows"),
        expr("count_if(avg_review_score IS NULL) AS unscored_rows"),
        *(
            expr(
                f"count_if(avg_review_score IS NOT NULL AND sentiment = '{sentiment}') AS {sentiment}_rows"
            )
            for sentiment in ("positive", "neutral", "negative")
        ),
        avg("avg_review_score").alias("mean_score"),
        avg("review_response_days").alias("mean_response_days"),
    )


def compute_lane_percentiles(
    orders: DataFrame, items: DataFrame, sellers: DataFrame, customers: DataFrame
) -> DataFrame:
    """Compute exact percentiles of delivery days per shipping lane (seller state to customer state).

    A shipment is one seller's part of an order. Delivery days are integers, so a lane of any size is reduced
    to a small histogram before sorting.
    """
    lane_keys = ["seller_state", "customer_state"]
    deliveries = orders.select(
        "order_id",
        "customer_id",
        delivery_days().alias("days"),
        is_late().alias("late"),
    )
    destinations = skew_join(
        deliveries.dropna(),
        customers.select("customer_id", "customer_state"),
        "customer_id",
        "inner",
    )
    shipments = items.select("order_id", "seller_id").distinct()
    origins = skew_join(
        shipments, sellers.select("seller_id", "seller_state"), "seller_id", "inner"
    )
    histogram = (
        skew_join(origins, destinations, "order_id", "inner")
        .groupBy(*lane_keys, "days")
        .agg(count("*").alias("shipments"), count_if("late").alias("late"))
    )
    late_shipments = F.sum("late").alias("late_shipments")
    return compute_discrete_percentiles(
        histogram, lane_keys, "days", "shipments", LANE_PERCENTILES, late_shipments
    )


def compute_daily_backlog(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Count open and overdue orders per customer state at the end of each day, up to the last purchase date.

    Each order increments a count on one day and decrements it on another. A running sum of these deltas
    avoids exploding to one row per order and day.
    """
    eligible_orders = orders.dropna(subset=PURCHASED_AT).filter(
        f"(order_status IN {CLOSED_STATUSES}) IS NOT TRUE"
    )
    intervals = skew_join(
        eligible_orders,
        customers.select("customer_id", "customer_state"),
        "customer_id",
    ).selectExpr(
        "customer_state",
        f"date({PURCHASED_AT}) AS opened",
        f"nvl2({PROMISED_AT}, greatest(date({PURCHASED_AT}), date({PROMISED_AT}) + 1), NULL) AS overdue_from",
        f"nvl2({DELIVERED_AT}, greatest(date({PURCHASED_AT}), date({DELIVERED_AT})), NULL) AS closed",
    )
    deltas = (
        intervals.withColumn(
            "overdue",
            expr("int(coalesce(overdue_from < closed, overdue_from IS NOT NULL))"),
        )
        .selectExpr(
            "customer_state",
            """stack(3,
                   opened, 1, 0,
                   overdue_from, 0, overdue,
                   closed, -1, -overdue
               ) AS (day, open_step, overdue_step)""",
        )
        .dropna(subset="day")
        .groupBy("customer_state", "day")
        .agg(
            F.sum("open_step").alias("open_step"),
            F.sum("overdue_step").alias("overdue_step"),
            expr("bool_or(open_step = 1) AS has_purchase"),
        )
    )
    deltas, metrics = materialize_and_measure(
        deltas, last_day=expr("max(IF(has_purchase, unix_date(day), NULL))")
    )
    last_day = date_from_unix_date(lit(metrics["last_day"]).cast("int"))
    state_window = Window.partitionBy("customer_state").orderBy("day")
    running_totals = deltas.filter(col("day") <= last_day).withColumns(
        {
            "open_orders": F.sum("open_step").over(state_window),
            "overdue_orders": F.sum("overdue_step").over(state_window),
            "until": coalesce(date_sub(lead("day").over(state_window), 1), last_day),
        }
    )
    return running_totals.filter("open_orders > 0").selectExpr(
        "explode(sequence(day, until)) AS backlog_date",
        "customer_state",
        "open_orders",
        "overdue_orders",
    )
