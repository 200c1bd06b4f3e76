"""Tiled pairwise comparison of rows within buckets of any size.

A bucket has *probes* and *members*; a row may be both. Each side is partitioned into blocks of bounded load,
and a *tile* pairs one probe block with one member block. Every probe-member pair occurs in exactly one tile.
Tasks receive whole tiles and compare them as matrices, so pairs are never materialized as rows.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from martwright.operators.joins import skew_join
from martwright.runtime.scratch import materialize

type GroupWork = Callable[[pa.RecordBatch, list[slice]], Iterable[Sequence]]


def assign_tiles(
    df: DataFrame, bucket_cols: Sequence[str], id_expr: str, block_load: int
) -> DataFrame:
    """Replicate each row to every `tile` of its bucket that needs it, setting `is_probe` and `is_member` per tile.

    The input must have both flags and a `load` column. Rows are hash-partitioned into blocks by `id_expr`.
    """
    block_counts = df.groupBy(*bucket_cols).agg(
        expr(f"ceil(sum(load) FILTER (WHERE is_probe) / {block_load}) AS probe_blocks"),
        expr(
            f"ceil(sum(load) FILTER (WHERE is_member) / {block_load}) AS member_blocks"
        ),
    )
    block_ids = {
        "probe_block": expr(
            f"IF(is_probe, pmod(xxhash64({id_expr}), probe_blocks), NULL)"
        ),
        "member_block": expr(
            f"IF(is_member, pmod(xxhash64({id_expr}), member_blocks), NULL)"
        ),
    }
    tiles_sql = """array_union(
        IF(is_probe, sequence(probe_block * member_blocks, (probe_block + 1) * member_blocks - 1), array()),
        IF(is_member, sequence(member_block, probe_blocks * member_blocks - 1, member_blocks), array()))"""
    role_flags = {
        "is_probe": expr("probe_block <=> tile DIV member_blocks"),
        "is_member": expr("member_block <=> tile % member_blocks"),
    }
    # Few buckets need multiple tiles, so Spark can usually broadcast them and avoid shuffling the input.
    oversized_buckets = materialize(
        block_counts.where("probe_blocks > 1 OR member_blocks > 1")
    )
    with_blocks = (
        skew_join(df, oversized_buckets, bucket_cols)
        .fillna(1, ["probe_blocks", "member_blocks"])
        .withColumns(block_ids)
    )
    return (
        with_blocks.withColumn("tile", explode(expr(tiles_sql)))
        .withColumns(role_flags)
        .select(*df.columns, "tile")
    )


def map_groups(
    df: DataFrame, key: Sequence[str], func: GroupWork, schema_ddl: str
) -> DataFrame:
    """Apply `func` to groups of bounded size with a non-null key, and return its results with schema `schema_ddl`.

    `func` receives a batch of complete groups and their slices, and yields tuples with one array per column.
    Unlike `applyInArrow`, this avoids a round trip per group, which matters when most groups are tiny.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema_ddl))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, group_slices in _rebatch_by_group(batches, key):
            if results := list(func(batch, group_slices)):
                yield pa.record_batch(
                    [np.concatenate(chunks) for chunks in zip(*results)],
                    schema=arrow_schema,
                )

    return (
        df.repartition(*key)
        .sortWithinPartitions(*key)
        .mapInArrow(process_partition, schema_ddl)
    )


def _rebatch_by_group(
    batches: Iterator[pa.RecordBatch], key: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, list[slice]]]:
    """Rebatch input sorted by `key` so that no group spans two batches."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        key_changes = [
            pc.not_equal(rows[name][1:], rows[name][:-1]).to_numpy(zero_copy_only=False)
            for name in key
        ]
        starts = [0, *(np.flatnonzero(np.any(key_changes, axis=0)) + 1).tolist()]
        if len(starts) > 1:
            yield rows[: starts[-1]], [
                slice(start, end) for start, end in pairwise(starts)
            ]
        pending = [rows[starts[-1] :]]
    for rows in pending:
        yield rows, [slice(0, len(rows))]
