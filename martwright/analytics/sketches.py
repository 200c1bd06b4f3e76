"""Approximate aggregations using fixed-size sketches, for tables too large to shuffle by value."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    when,
)

from martwright.functions.dates import order_month
from martwright.functions.parsing import quoted
from martwright.operators.cleaning import missing_to_null, drop_metadata_columns
from martwright.operators.joins import skew_join
from martwright.schema import PERSON_ID

# HyperLogLog with 2^15 registers: a standard error of 0.6% in 32 KiB.
DISTINCT_SKETCH_BITS = 15
# KLL with this many items per level: the rank error is well under 0.1%.
QUANTILE_SKETCH_SIZE = 4000
PRICE_PERCENTILES = (50, 90, 99)
# Each scan task builds a sketch. Pre-merge them in 256 groups so that no single task has to merge them all.
MERGE_GROUP_EXPR = "spark_partition_id() % 256 AS merge_group"


def profile_columns(raw_df: DataFrame) -> DataFrame:
    """Compute each column's non-missing count, maximum length and approximate distinct count in one scan."""
    cleaned_df = drop_metadata_columns(missing_to_null(raw_df))
    columns = [quoted(name) for name in cleaned_df.columns]
    sketch_template = (
        "struct(count({0}) AS filled, max(length({0})) AS longest,"
        f" hll_sketch_agg({{0}}, {DISTINCT_SKETCH_BITS}) AS sketch) AS {{0}}"
    )
    merge_template = (
        "struct(coalesce(sum({0}.filled), 0) AS filled_rows, max({0}.longest) AS max_length,"
        " hll_sketch_estimate(hll_union_agg({0}.sketch)) AS approx_distinct) AS {0}"
    )
    return (
        cleaned_df.selectExpr("*", MERGE_GROUP_EXPR)
        .groupBy("merge_group")
        .agg(*(expr(sketch_template.format(column)) for column in columns))
        .selectExpr(*map(merge_template.format, columns))
        .unpivot([], columns, "column_name", "profile")
        .select("column_name", "profile.*")
    )


def build_buyer_sketches(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute the order count and a mergeable HLL sketch of buyers (`persons`) per customer state and month."""
    purchases = (
        orders.groupBy("customer_id", order_month())
        .agg(count("*").alias("orders"))
        .dropna()
    )
    buyers = customers.select("customer_id", PERSON_ID, "customer_state").dropna(
        subset=PERSON_ID
    )
    return (
        skew_join(purchases, buyers, "customer_id", "inner")
        .groupBy("customer_state", "order_month")
        .agg(
            F.sum("orders").alias("total_orders"),
            hll_sketch_agg(PERSON_ID, DISTINCT_SKETCH_BITS).alias("persons"),
        )
    )


def roll_up_buyer_sketches(sketches: DataFrame) -> DataFrame:
    """Roll up sketches into order counts and approximate distinct buyers by state-month, state, month and overall."""
    return (
        sketches.cube("customer_state", "order_month")
        .agg(
            expr(
                "elt(int(grouping_id()) + 1, 'state_month', 'state', 'month', 'all') AS grain"
            ),
            F.sum("total_orders").alias("total_orders"),
            hll_sketch_estimate(hll_union_agg("persons")).alias("approx_persons"),
        )
        .select(
            "grain", "customer_state", "order_month", "total_orders", "approx_persons"
        )
    )


def estimate_price_quantiles(items: DataFrame, products: DataFrame) -> DataFrame:
    """Estimate the median and upper price percentiles per category, from current rows.

    The sketch stores integer cents, so each percentile is a price that occurs in the data.
    """
    category_col = "product_category_name"
    quantile_exprs = (
        f"CAST(kll_sketch_get_quantile_bigint(cents, {percentile / 100}D) * 0.01 AS DECIMAL(18, 2)) AS p{percentile}_price"
        for percentile in PRICE_PERCENTILES
    )
    return (
        skew_join(
            items.dropna(subset="price"),
            products.select("product_id", category_col),
            "product_id",
        )
        .selectExpr(category_col, "bigint(100 * price) AS cents", MERGE_GROUP_EXPR)
        .groupBy(category_col, "merge_group")
        .agg(kll_sketch_agg_bigint("cents", QUANTILE_SKETCH_SIZE).alias("cents"))
        .groupBy(category_col)
        .agg(kll_merge_agg_bigint("cents", QUANTILE_SKETCH_SIZE).alias("cents"))
        .selectExpr(
            category_col, "kll_sketch_get_n_bigint(cents) AS item_rows", *quantile_exprs
        )
    )


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], inverse_support: int = 100
) -> DataFrame:
    """Return the values of each column that occur in at least `1 / inverse_support` of the rows.

    The first pass keeps `2 * inverse_support` Misra-Gries counters per column, which is guaranteed to capture
    every heavy hitter. The second pass counts only those candidates, so the input is never shuffled by value.
    """
    candidates = df.freqItems(list(columns), support=0.5 / inverse_support).first()
    candidate_cols = [
        when(
            col(name).isin([value for value in values if value is not None]), col(name)
        ).alias(name)
        for name, values in zip(columns, candidates)
    ]
    counts = (
        df.select(*candidate_cols)
        .unpivot([], list(columns), "column_name", "key_value")
        .groupBy("column_name", "key_value")
        .agg(count("*").alias("approx_rows"))
    )
    return (
        counts.withColumn(
            "all_rows", expr("sum(approx_rows) OVER (PARTITION BY column_name)")
        )
        .filter(
            f"key_value IS NOT NULL AND approx_rows * {inverse_support} >= all_rows"
        )
        .drop("all_rows")
    )
