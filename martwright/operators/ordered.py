"""Ranks, running sums, lag/lead and medians without processing a whole group in one task.

A window function sorts each of its partitions in a single task, and an unpartitioned window sorts the
whole table in one. `RangePartitionedWindow` instead splits the sorted rows into balanced ranges, evaluates
the window within each range, and propagates one summary row between ranges. The results are exact.
"""

import itertools
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    expr,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
)

from martwright.functions.amounts import coalesce_zero
from martwright.operators.joins import skew_join
from martwright.runtime.literals import create_local_dataframe
from martwright.runtime.scratch import materialize

RANGE_COLUMN = "_range"


@dataclass(frozen=True)
class RangePartitionedWindow:
    """An ascending window over range partitions. Call `split` once, then pass its result to any `with_` method.

    `order_by` must be unique within a group, because tied rows cannot be split across ranges.
    """

    order_by: Sequence[str]
    partition_by: Sequence[str] = ()

    def split(self, df: DataFrame) -> DataFrame:
        """Range-partition `df` and add a range id. Boundaries are sampled, so materialize to keep them stable."""
        partitioned = df.repartitionByRange(*self.partition_by, *self.order_by)
        return materialize(partitioned.withColumn(RANGE_COLUMN, spark_partition_id()))

    def with_running_sum(
        self, df: DataFrame, value_column: str, running_column: str, total_column: str
    ) -> DataFrame:
        """Add the inclusive running sum and the group total of `value_column`, which must be non-null."""
        running_window = self._within_range().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        full_window = self._within_range().rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        sums = {
            running_column: coalesce_zero("_earlier")
            + F.sum(value_column).over(running_window),
            total_column: coalesce("_overall", F.sum(value_column).over(full_window)),
        }
        offsets = self._offsets(self._summaries(df, F.sum(value_column)))
        return self._carry(df, offsets).withColumns(sums).drop("_earlier", "_overall")

    def with_row_number(self, df: DataFrame, output_column: str) -> DataFrame:
        """Add a 1-based row number within each group."""
        row_number = coalesce_zero("_earlier") + F.row_number().over(
            self._within_range()
        )
        offsets = self._offsets(self._summaries(df, count("*")))
        return (
            self._carry(df, offsets)
            .withColumn(output_column, row_number)
            .drop("_earlier", "_overall")
        )

    def with_previous(
        self, df: DataFrame, value_column: str, output_column: str
    ) -> DataFrame:
        """Add the previous row's `value_column`, which must be non-null. The first row of a group gets null."""
        return self._with_neighbour(
            df,
            value_column,
            output_column,
            max_by(value_column, struct(*self.order_by)),
            1,
        )

    def with_next(
        self, df: DataFrame, value_column: str, output_column: str
    ) -> DataFrame:
        """Add the next row's `value_column`, which must be non-null. The last row of a group gets null."""
        return self._with_neighbour(
            df,
            value_column,
            output_column,
            min_by(value_column, struct(*self.order_by)),
            -1,
        )

    def _with_neighbour(
        self,
        df: DataFrame,
        value_column: str,
        output_column: str,
        boundary_agg: Column,
        lag: int,
    ) -> DataFrame:
        adjacent_value = F.lag("_summary", lag).over(
            Window.partitionBy(*self.partition_by).orderBy(RANGE_COLUMN)
        )
        boundary_values = (
            self._summaries(df, boundary_agg)
            .withColumn("_summary", adjacent_value)
            .dropna(subset="_summary")
        )
        lagged_value = coalesce(
            F.lag(value_column, lag).over(self._within_range()), "_summary"
        )
        return (
            self._carry(df, boundary_values)
            .withColumn(output_column, lagged_value)
            .drop("_summary")
        )

    def _summaries(self, df: DataFrame, agg_expr: Column) -> DataFrame:
        return df.groupBy(*self.partition_by, RANGE_COLUMN).agg(
            agg_expr.alias("_summary")
        )

    def _offsets(self, range_sums: DataFrame) -> DataFrame:
        """Return the sum of preceding ranges (`_earlier`) and the total (`_overall`) per range of a multi-range group."""
        if self.partition_by:
            group_window = Window.partitionBy(*self.partition_by)
            offsets = {
                "_earlier": F.sum("_summary").over(group_window.orderBy(RANGE_COLUMN))
                - col("_summary"),
                "_overall": when(
                    count("*").over(group_window) > 1,
                    F.sum("_summary").over(group_window),
                ),
            }
            return (
                range_sums.withColumns(offsets)
                .dropna(subset="_overall")
                .drop("_summary")
            )
        # Without groups there is only one sum per range, so collecting to the driver is safe.
        sums_by_range = dict(sorted(range_sums.collect()))
        *prefix_sums, grand_total = itertools.accumulate(
            sums_by_range.values(), initial=0
        )
        sum_type = range_sums.schema["_summary"].dataType.simpleString()
        rows = zip(sums_by_range, prefix_sums, itertools.repeat(grand_total))
        return create_local_dataframe(
            range_sums.sparkSession,
            rows,
            f"{RANGE_COLUMN} int, _earlier {sum_type}, _overall {sum_type}",
        )

    def _carry(self, df: DataFrame, range_summaries: DataFrame) -> DataFrame:
        # Safe to broadcast: only groups that span a range boundary have summaries, so at most two rows per range.
        return skew_join(
            df,
            broadcast(range_summaries),
            [*self.partition_by, RANGE_COLUMN],
            nulls_match=True,
        )

    def _within_range(self) -> WindowSpec:
        return Window.partitionBy(*self.partition_by, RANGE_COLUMN).orderBy(
            *self.order_by
        )


def compute_distribution(
    df: DataFrame, value_column: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Count the rows `below`, `equal` to and `above` each distinct value in a group.

    Null is treated as the lowest value.
    """
    window = RangePartitionedWindow([value_column], partition_by)
    counts = df.groupBy(*partition_by, value_column).agg(count("*").alias("equal"))
    cumulative_counts = window.with_running_sum(
        window.split(counts), "equal", "up_to", "in_all"
    )
    return cumulative_counts.selectExpr(
        *partition_by,
        value_column,
        "up_to - equal AS below",
        "equal",
        "in_all - up_to AS above",
    )


def with_descending_rank(
    df: DataFrame, value_column: str, output_column: str
) -> DataFrame:
    """Add a global rank by `value_column` in descending order. Ties share a rank and nulls come last."""
    df = materialize(df)
    ranks = compute_distribution(df, value_column).select(
        value_column, (col("above") + 1).alias(output_column)
    )
    return skew_join(df, ranks, value_column, nulls_match=True)


def compute_medians(
    df: DataFrame, columns: Sequence[str], partition_by: Sequence[str]
) -> DataFrame:
    """Compute the exact median of each column per group, averaging the two middle values for an even count."""
    values = df.unpivot(list(partition_by), list(columns), "_column", "_value").dropna(
        subset="_value"
    )
    middle_values = compute_distribution(
        values, "_value", [*partition_by, "_column"]
    ).filter("abs(below - above) <= equal")
    return middle_values.groupBy(*partition_by).agg(
        *(
            avg(when(col("_column") == name, col("_value"))).alias(name)
            for name in columns
        )
    )


def compute_discrete_percentiles(
    histogram: DataFrame,
    group_by: Sequence[str],
    value_column: str,
    count_column: str,
    percents: Sequence[int],
    *extra_aggs: Column,
) -> DataFrame:
    """Compute the total count, the discrete percentiles of `value_column` and any `extra_aggs` per group.

    Intended for low-cardinality histograms, such as days, which one task can sort regardless of the source row count.
    """
    group_window = Window.partitionBy(*group_by)
    sums = {
        "_so_far": F.sum(count_column).over(group_window.orderBy(value_column)),
        "_in_all": F.sum(count_column).over(group_window),
    }
    percentile_aggs = (
        expr(
            f"min({value_column}) FILTER (WHERE 100 * _so_far >= {percent} * _in_all) AS p{percent}_{value_column}"
        )
        for percent in percents
    )
    return (
        histogram.withColumns(sums)
        .groupBy(*group_by)
        .agg(F.sum(count_column).alias(count_column), *percentile_aggs, *extra_aggs)
    )
