"""Order timestamp consistency checks and ingestion lag metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, datediff

from martwright.functions.dates import (
    DELIVERED_AT,
    PROMISED_AT,
    PURCHASED_AT,
    format_month,
    order_date,
)
from martwright.functions.parsing import as_time, quoted
from martwright.operators.joins import skew_join
from martwright.operators.ordered import compute_discrete_percentiles
from martwright.schema import LANDED_AT

LAG_PERCENTILES = (50, 90, 99)

# Promised delivery dates and review creation dates have no time component, so they are compared by date.
TIMELINE_CHECKS = {
    "undated": f"{PURCHASED_AT} IS NULL",
    "approved_before_purchase": f"{as_time('order_approved_at')} < {PURCHASED_AT}",
    "delivered_before_purchase": f"{DELIVERED_AT} < {PURCHASED_AT}",
    "promised_before_purchase": f"date({PROMISED_AT}) < date({PURCHASED_AT})",
    "reviewed_before_purchase": f"date(first_review) < date({PURCHASED_AT})",
    "delivered_without_time": f"order_status = 'delivered' AND {DELIVERED_AT} IS NULL",
    "delivered_without_promise": f"{DELIVERED_AT} IS NOT NULL AND {PROMISED_AT} IS NULL",
}


def find_timeline_violations(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return one row per current order and `fault`. Each violation distorts a delivery or date metric in the marts."""
    first_reviews = reviews.groupBy("order_id").agg(
        F.min("review_creation_date").alias("first_review")
    )
    checks_sql = ", ".join(
        f"IF({condition}, '{name}', NULL)"
        for name, condition in TIMELINE_CHECKS.items()
    )
    return orders.join(first_reviews, "order_id", "left").selectExpr(
        "order_id", f"explode(array_compact(array({checks_sql}))) AS fault"
    )


def compute_arrival_lags(arrivals: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute percentiles of the days from the current order's purchase to each row's arrival, per `table_name`."""
    histogram = (
        skew_join(
            arrivals,
            orders.select("order_id", order_date()).dropna(),
            "order_id",
            "inner",
        )
        .groupBy("table_name", datediff(LANDED_AT, "order_date").alias("days"))
        .agg(count("*").alias("lines"))
    )
    max_days = F.max("days").alias("max_days")
    return compute_discrete_percentiles(
        histogram, ["table_name"], "days", "lines", LAG_PERCENTILES, max_days
    )


def count_timestamps_by_month(df: DataFrame) -> DataFrame:
    """Count each timestamp column's values by month. A load with missing dates shows up as a large null bucket."""
    timestamp_columns = [
        quoted(name) for name, data_type in df.dtypes if data_type == "timestamp_ntz"
    ]
    return (
        df.unpivot([], timestamp_columns, "column_name", "time")
        .groupBy("column_name", format_month("time").alias("time_month"))
        .agg(
            count("*").alias("row_count"),
            F.min("time").alias("earliest"),
            F.max("time").alias("latest"),
        )
    )
