"""Shared DataFrame helpers that use only built-in Spark functions."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    struct,
    transform,
)

from martwright.operators.ordered import RANGE_COLUMN, RangePartitionedWindow

ROW_COLUMN = "row"
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to 4 MB unless the session already has an explicit limit.

    The JVM and Python each hold several copies of a batch, so Spark's 64 MB default uses about 200 MB per task on text.
    """
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, "4m")


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce("text", lit(""))


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once. Inside a lambda, Spark would reevaluate it for every element."""
    return transform(array(value), lambda x: func(x))[0]


def pack_row_struct(df: DataFrame, **extra_columns: Column) -> DataFrame:
    """Pack the input columns into one struct alongside `extra_columns` to avoid name collisions."""
    return df.select(
        struct("*").alias(ROW_COLUMN),
        *(column.alias(name) for name, column in extra_columns.items())
    )


def unpack_row_struct(df: DataFrame, *result_columns: str) -> DataFrame:
    """Restore the columns packed by `pack_row_struct` and append `result_columns`, replacing any of the same name."""
    input_columns = [
        name
        for name in df.schema[ROW_COLUMN].dataType.names
        if name.lower() not in result_columns
    ]
    return df.select(
        *(col(ROW_COLUMN)[name].alias(name) for name in input_columns), *result_columns
    )


def add_row_position(
    df: DataFrame, partition_by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add each row's zero-based `position` in its group. Large groups and skewed sort keys are split across tasks."""
    window = RangePartitionedWindow([*order_by, "tie"], partition_by)
    ranged_df = window.split(df.withColumn("tie", monotonically_increasing_id()))
    return (
        window.with_row_number(ranged_df, "position")
        .withColumn("position", col("position") - 1)
        .drop("tie", RANGE_COLUMN)
    )
