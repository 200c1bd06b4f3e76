"""Snapshot diffs, SCD Type 2 history and as-of joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, struct

from martwright.operators.joins import skew_join
from martwright.operators.ordered import RangePartitionedWindow
from martwright.runtime.scratch import materialize
from martwright.schema import LANDED_AT, LINE_NO


def diff_snapshots(
    old_df: DataFrame, new_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the keys 'inserted', 'updated' or 'deleted' between two snapshots, each unique on `key`.

    `changed_fields` lists the fields that differ in an update; the `old` and `new` structs hold each side's values.
    """
    value_columns = sorted(set(new_df.columns) - set(key))
    changed_fields_sql = ", ".join(
        f"IF(old.{name} <=> new.{name}, NULL, '{name}')" for name in value_columns
    )
    return (
        old_df.select(*key, struct(*value_columns).alias("old"))
        .join(
            new_df.select(*key, struct(*value_columns).alias("new")), list(key), "full"
        )
        .filter("NOT (old <=> new)")
        .selectExpr(
            *key,
            "CASE WHEN old IS NULL THEN 'inserted' WHEN new IS NULL THEN 'deleted' ELSE 'updated' END"
            " AS change_type",
            f"IF(old IS NULL OR new IS NULL, NULL, concat_ws(',', {changed_fields_sql})) AS changed_fields",
            "old",
            "new",
        )
    )


def build_scd2_history(
    df: DataFrame, key: Sequence[str], tracked_columns: Sequence[str]
) -> DataFrame:
    """Build an SCD Type 2 history in arrival order, with a new version whenever a key's `tracked_columns` change.

    A version is valid from the arrival of its first record until the next version. The latest has a null `valid_to`.
    """
    window = RangePartitionedWindow(order_by=[LANDED_AT, LINE_NO], partition_by=key)
    states = (
        df.dropna(subset=list(key))
        .select(*key, *tracked_columns, LANDED_AT, LINE_NO)
        .distinct()
    )
    states = window.split(states).withColumn("state", struct(*tracked_columns))
    version_starts = window.with_previous(states, "state", "before").filter(
        "NOT (state <=> before)"
    )
    versions = window.with_row_number(
        materialize(version_starts.drop("state", "before")), "version_no"
    )
    return window.with_next(versions, LANDED_AT, "valid_to").selectExpr(
        *key,
        "int(version_no) AS version_no",
        *tracked_columns,
        f"{LANDED_AT} AS valid_from",
        "valid_to",
    )


def join_as_of(
    df: DataFrame,
    history: DataFrame,
    key: Sequence[str],
    time_column: str,
    unique_by: Sequence[str],
) -> DataFrame:
    """Left-join each row to the version of its key, from `build_scd2_history`, that was valid at `time_column`.

    A range join would pair every row of a key with all its versions. Instead, rows and version starts are
    sorted together, and a running count of the starts gives each row's version number. The `unique_by`
    columns break ties, so rows with the same key and timestamp can still be spread across partitions.
    """
    version_starts = history.selectExpr(
        *key,
        f"valid_from AS {time_column}",
        "1 AS _starts",
        "-version_no AS _precedence",
    )
    timeline = df.withColumns({"_starts": lit(0), "_precedence": lit(0)})
    timeline = timeline.unionByName(version_starts, allowMissingColumns=True)
    window = RangePartitionedWindow(
        order_by=[time_column, "_precedence", *unique_by], partition_by=key
    )
    running_counts = window.with_running_sum(
        window.split(timeline), "_starts", "_started", "_versions"
    )
    versioned = running_counts.filter("_starts = 0").selectExpr(
        *df.columns, "int(nullif(_started, 0)) AS version_no"
    )
    return skew_join(versioned, history, [*key, "version_no"])
