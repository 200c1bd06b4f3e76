"""Sharding with multi-dimensional clustering, so that readers can skip most files.

Each dimension is quantised into approximately equal-frequency bins. Rows are sorted along a Hilbert curve
over that grid, which preserves locality in every dimension, and the sorted rows are split into shards.
"""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    col,
    expr,
    greatest,
    lit,
    monotonically_increasing_id,
    posexplode,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.types import NumericType

from martwright.functions.parsing import quoted
from martwright.llm.frames import ROW_COLUMN, pack_row_struct, unpack_row_struct
from martwright.operators.ordered import RangePartitionedWindow, compute_distribution
from martwright.runtime.scratch import materialize


def assign_shards(
    df: DataFrame,
    dimensions: Sequence[str],
    num_shards: int,
    size_col: str | None = None,
    bits: int = 8,
) -> DataFrame:
    """Add each row's `curve_index`, zero-based `shard`, and `slot` within the shard (consecutive from 0).

    Shard row counts differ by at most one. If `size_col` is given, shards are balanced by its sum instead,
    to within one row; a null or non-positive size counts as 1. Numeric dimensions sort by value and all
    others as strings, with nulls first. Ties on the curve index are broken by a hash of the row, and
    duplicate rows get distinct slots. Each task sorts only one range partition. Empty input returns no rows.
    Other columns pass through unless their names collide with the three new ones.
    """
    if num_shards < 1 or not 0 < bits * len(dimensions) < 64:
        raise ValueError(
            "There must be a shard, and the curve index must have between 1 and 63 bits."
        )
    weight = (
        greatest(col(quoted(size_col)).cast("bigint"), lit(1))
        if size_col
        else lit(1).cast("bigint")
    )
    points = materialize(
        pack_row_struct(
            df,
            point=array(*(_to_sort_key(df, name) for name in dimensions)),
            weight=weight,
        )
    )
    curve_index_udf = _make_curve_index_udf(
        _compute_level_bounds(points, len(dimensions), bits), bits
    )
    with_sort_keys = points.select(
        ROW_COLUMN,
        "weight",
        curve_index_udf("point").alias("curve_index"),
        xxhash64(to_json(ROW_COLUMN)).alias("lot"),
        monotonically_increasing_id().alias("tie"),
    )

    window = RangePartitionedWindow(["curve_index", "lot", "tie"])
    running_totals = window.with_running_sum(
        window.split(with_sort_keys), "weight", "up_to", "total"
    )
    sharded = running_totals.withColumn(
        "shard",
        expr(f"int(CAST(up_to - weight AS DECIMAL(20)) * {num_shards} DIV total)"),
    )
    if size_col:
        sharded = window.with_row_number(sharded, "position")
        shard_starts = sharded.groupBy("shard").agg(F.min("position").alias("first"))
        sharded = sharded.join(broadcast(shard_starts), "shard").withColumn(
            "slot", expr("position - first")
        )
    else:
        shard_start_sql = (
            f"(CAST(total AS DECIMAL(20)) * shard + {num_shards - 1}) DIV {num_shards}"
        )
        sharded = sharded.withColumn("slot", expr(f"up_to - 1 - {shard_start_sql}"))
    return unpack_row_struct(sharded, "curve_index", "shard", "slot")


def write_shards(sharded: DataFrame, dimensions: Sequence[str], path: str) -> DataFrame:
    """Write Parquet partitioned by shard to a new path, and return a manifest of each shard's min/max per dimension."""
    sharded.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)
    written = sharded.sparkSession.read.schema(sharded.schema).parquet(path)
    bounds = (
        expr(f"struct(min({name}) AS low, max({name}) AS high) AS {name}")
        for name in map(quoted, dimensions)
    )
    return written.groupBy("shard").agg(*bounds)


def prune_shards(manifest: DataFrame, filter_ranges: Mapping[str, tuple]) -> DataFrame:
    """Filter the manifest to shards whose bounds overlap the inclusive `filter_ranges` in every given dimension."""
    for name, (low, high) in filter_ranges.items():
        manifest = manifest.filter(
            (manifest[quoted(name)]["low"] <= high)
            & (manifest[quoted(name)]["high"] >= low)
        )
    return manifest


def hilbert_index(coordinates: np.ndarray, bits: int) -> np.ndarray:
    """Compute the Hilbert index of each column of `coordinates`, which has one row per dimension (Skilling, 2004)."""
    axes = coordinates.astype(np.int64)
    for bit in range(bits - 1, 0, -1):
        low_mask = (1 << bit) - 1
        for axis in axes:
            is_set = (axis >> bit & 1).astype(bool)
            swap_mask = np.where(is_set, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_set, low_mask, swap_mask)
            axis ^= swap_mask
    # The interleaved bits are now the Gray code of the index.
    index = np.zeros(axes.shape[1], np.int64)
    for bit in reversed(range(bits)):
        for axis in axes:
            index = index << 1 | ((index ^ axis >> bit) & 1)
    return index


def _to_sort_key(df: DataFrame, col_name: str) -> Column:
    """Convert a column of any type to a (`number`, `text`) struct, so all dimensions are quantised in one pass."""
    value = col(quoted(col_name))
    is_numeric = isinstance(df.schema[col_name].dataType, NumericType)
    number, text = (value, lit(None)) if is_numeric else (lit(None), value)
    return struct(
        number.cast("double").alias("number"),
        text.cast("string").cast("binary").alias("text"),
    )


def _compute_level_bounds(
    points: DataFrame, num_dimensions: int, bits: int
) -> list[list]:
    """Return each non-empty bin's lower bound from the exact distribution: at most 2 ** bits rows per dimension."""
    values = points.select(posexplode("point").alias("dimension", "value"))
    level = expr(
        f"int({2**bits} * (below + equal / 2) / (below + equal + above))"
    ).alias("level")
    distribution = compute_distribution(values, "value", ["dimension"]).filter(
        "value.number IS NOT NULL OR value.text IS NOT NULL"
    )
    bounds = (
        distribution.groupBy("dimension", level)
        .agg(F.min("value").alias("least"))
        .select("*", "least.*")
        .collect()
    )
    bounds.sort(key=lambda bound: bound.level)
    return [
        [bound for bound in bounds if bound.dimension == dimension]
        for dimension in range(num_dimensions)
    ]


def _make_curve_index_udf(bounds_by_dimension: list[list], bits: int):
    @arrow_udf("bigint")
    def compute_curve_index(points: pa.Array) -> pa.Array:
        coordinates = points.flatten()
        levels = np.zeros((len(bounds_by_dimension), len(points)), np.int64)
        for dimension, bounds in enumerate(bounds_by_dimension):
            field = "text" if bounds and bounds[0].number is None else "number"
            values = coordinates.field(field)[dimension :: len(levels)]
            lower_bounds = pa.array(
                [bound[field] for bound in bounds], values.type
            ).to_numpy(zero_copy_only=False)
            bin_indices = (
                np.searchsorted(
                    lower_bounds,
                    values.drop_null().to_numpy(zero_copy_only=False),
                    "right",
                )
                - 1
            )
            is_valid = values.is_valid().to_numpy(zero_copy_only=False)
            levels[dimension, is_valid] = np.array([bound.level for bound in bounds])[
                bin_indices
            ]
        return pa.array(hilbert_index(levels, bits))

    return compute_curve_index
