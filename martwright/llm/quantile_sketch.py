"""A mergeable quantile sketch stored as a DataFrame: DDSketch (Masson, Rim and Lee, VLDB 2019).

Values are counted in buckets that grow geometrically, so every quantile has a bounded relative error and
a sketch has under 2,000 rows regardless of input size. Merging sums the counts, which is exact and
order-independent, so sketches from different tasks, sources or days can be combined freely.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, greatest, lit, log, when

RELATIVE_ERROR = 0.01
BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)
# Values below this, zero included, share the lowest bucket.
MIN_INDEXABLE_VALUE = 1e-6


def sketch(df: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """Build a sketch of the non-negative `value_col` per group, as a `weight` per `bucket`. Nulls are skipped."""
    bucket = ceil(
        log(BUCKET_GROWTH_FACTOR, greatest(value_col, lit(MIN_INDEXABLE_VALUE)))
    )
    return (
        df.dropna(subset=value_col)
        .groupBy(*group_cols, bucket.alias("bucket"))
        .agg(count("*").alias("weight"))
    )


def merge(sketches: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Merge sketches that have the same values in `group_cols`."""
    return sketches.groupBy(*group_cols, "bucket").agg(F.sum("weight").alias("weight"))


def estimate_quantiles(
    sketches: DataFrame, group_cols: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Merge sketches per group and return the total `weight` and a quantile column for each named probability."""
    window = Window.partitionBy(*group_cols)
    cdf = F.sum("weight").over(window.orderBy("bucket")) / F.sum("weight").over(window)
    bucket_value = (
        2 * F.pow(lit(BUCKET_GROWTH_FACTOR), "bucket") / (1 + BUCKET_GROWTH_FACTOR)
    )
    quantiles = (
        F.min(when(col("covered") >= probability, bucket_value)).alias(name)
        for name, probability in probabilities.items()
    )
    return (
        merge(sketches, group_cols)
        .withColumn("covered", cdf)
        .groupBy(*group_cols)
        .agg(F.sum("weight").alias("weight"), *quantiles)
    )
