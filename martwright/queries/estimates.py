"""Approximate queries that use sketches and sampling to avoid the cost of exact computation."""

from pyspark.sql import DataFrame, SparkSession

from martwright.analytics import sketches
from martwright.operators.cleaning import read_values
from martwright.plans.extracts import sample_orders
from martwright.queries.inputs import current, measure_raw_tables
from martwright.schema import CUSTOMERS, ITEMS, ORDERS, PRODUCTS
from martwright.sources.export import Export
from martwright.sources.tables import Store


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw column's approximate distinct count, with its exact completeness and maximum length."""
    return measure_raw_tables(
        spark, data_dir, lambda df, _: sketches.profile_columns(df)
    )


def approx_buyers_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers by state, by month, by both and overall, from one stored sketch per state and month."""
    buyer_sketches = sketches.build_buyer_sketches(
        *current(spark, data_dir, ORDERS, CUSTOMERS)
    )
    return sketches.roll_up_buyer_sketches(
        Store.scratch(spark).save("buyer_summaries", buyer_sketches)
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile price per category."""
    return sketches.estimate_price_quantiles(*current(spark, data_dir, ITEMS, PRODUCTS))


def approx_dominant_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: order, product and seller IDs that each account for at least 1% of raw item rows."""
    items = read_values(Export(spark, data_dir).raw(ITEMS))
    return sketches.find_heavy_hitters(items, ["order_id", "product_id", "seller_id"])


def sample_orders_with_children(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically sample 5% of orders with all their items, payments and reviews, and return counts per order."""
    return sample_orders(Export(spark, data_dir), Store.scratch(spark))
