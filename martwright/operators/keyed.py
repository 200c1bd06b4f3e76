"""Deduplicate and filter rows by key. Key comparisons are null-safe.

Deduplication uses aggregates rather than windows, so each task reduces a hot key to one row before the
shuffle. Rows that tie on `order` must be exact duplicates.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, min_by, struct

from martwright.functions.parsing import quoted
from martwright.operators.joins import skew_join
from martwright.schema import LINE_NO


def first_per_key(
    rows: DataFrame, key: Sequence[str], order: str = LINE_NO
) -> DataFrame:
    """Return the row with the lowest `order` per key. Aggregates a single struct, since loads store whole rows."""
    payload = struct(
        *(quoted(name) for name in rows.columns if name not in (*key, order))
    )
    first_rows = rows.groupBy(*key).agg(
        min_by(payload, order).alias("_first"), F.min(order).alias(order)
    )
    return first_rows.select(*key, order, "_first.*").selectExpr(
        *map(quoted, rows.columns)
    )


def first_per_new_key(
    rows: DataFrame, existing: DataFrame, key: Sequence[str], order: str = LINE_NO
) -> DataFrame:
    """Like `first_per_key` for keys not in `existing`, using one shuffle. Reads only the key columns of `existing`."""
    combined = rows.unionByName(
        existing.select(*key, lit(True).alias("_seen")), allowMissingColumns=True
    )
    payload = struct(
        *(quoted(name) for name in rows.columns if name not in (*key, order))
    )
    first_rows = combined.groupBy(*key).agg(
        min_by(payload, order).alias("_first"),
        F.min(order).alias(order),
        F.max("_seen").alias("_seen"),
    )
    return (
        first_rows.filter("_seen IS NULL")
        .select(*key, order, "_first.*")
        .selectExpr(*map(quoted, rows.columns))
    )


def last_per_key(
    rows: DataFrame, key: Sequence[str], order: str = LINE_NO
) -> DataFrame:
    """Return the row with the highest `order` per key. Aggregates each column separately to allow column pruning."""
    value_columns = [quoted(name) for name in rows.columns if name not in key]
    last_rows = rows.groupBy(*key).agg(
        *(
            expr(f"max_by({column}, {quoted(order)}) AS {column}")
            for column in value_columns
        )
    )
    return last_rows.selectExpr(*map(quoted, rows.columns))


def filter_new_keys(
    rows: DataFrame, existing: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Anti-join `rows` to `existing`, which should have few duplicate keys. Reads only the key columns of `existing`."""
    return skew_join(rows, existing.select(*key), key, "anti", nulls_match=True)
