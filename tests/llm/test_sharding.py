from collections import defaultdict
from itertools import pairwise, product

import numpy as np
import pytest

from martwright.llm.sharding import (
    assign_shards,
    hilbert_index,
    prune_shards,
    write_shards,
)
from tests.llm.corpus import make_documents_df, make_edge_case_rows


def validate_and_group_shards(sharded_df) -> list[list]:
    """Return each shard's ordered rows, asserting that slots have no gaps and shards are contiguous Hilbert ranges."""
    rows = sharded_df.orderBy("shard", "slot").collect()
    shards = defaultdict(list)
    for row in rows:
        assert row.slot == len(shards[row.shard])
        shards[row.shard].append(row)
    assert all(
        first.curve_index <= second.curve_index for first, second in pairwise(rows)
    )
    return list(shards.values())


@pytest.mark.parametrize(
    ("dimensions", "bits"), [(1, 4), (2, 1), (2, 4), (3, 3), (4, 2)]
)
def test_hilbert_curve_visits_every_cell_once_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    index = hilbert_index(cells.T, bits)
    assert sorted(index) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(axis=1) == 1).all()


def test_row_counts_are_balanced_with_edge_case_rows_and_many_duplicates(
    spark, many_partitions
):
    rows = (
        [(n, "x" * n, "ab"[n % 2], f"s{n % 5}") for n in range(200)]
        + [(7, "same", "a", "s1")] * 100
        + make_edge_case_rows()
    )
    shards = validate_and_group_shards(
        assign_shards(
            make_documents_df(spark, rows, clashing=True),
            ["lang", "source", "n_chars"],
            24,
        )
    )
    assert (
        len(shards) == 24
        and {len(shard) for shard in shards} == {12, 13}
        and sum(map(len, shards)) == len(rows)
    )


def test_shard_sizes_are_balanced_within_one_row(spark, many_partitions):
    df = spark.range(500).selectExpr(
        "id", "double('nan') AS odd", "string(NULL) AS none", "1 + id % 50 AS size"
    )
    shard_sizes = [
        sum(row.size for row in shard)
        for shard in validate_and_group_shards(assign_shards(df, df.columns, 7, "size"))
    ]
    assert all(abs(size - sum(shard_sizes) / 7) <= 50 for size in shard_sizes)


def test_filter_on_either_dimension_prunes_most_shards(spark, tmp_path):
    df = spark.range(4096).selectExpr(
        "id % 64 AS x", "format_string('%02d', id DIV 64) AS y"
    )
    manifest_df = write_shards(
        assign_shards(df, ["x", "y"], 16), ["x", "y"], str(tmp_path / "shards")
    )
    range_filters = [
        {"x": (3, 9)},
        {"y": ("40", "45")},
        {"x": (3, 9), "y": ("40", "45")},
    ]
    assert [prune_shards(manifest_df, bounds).count() for bounds in range_filters] == [
        4,
        4,
        1,
    ]


def test_fewer_rows_than_shards(spark):
    assert (
        assign_shards(make_documents_df(spark, []), ["lang", "n_chars"], 24).count()
        == 0
    )
    assert list(
        map(
            len,
            validate_and_group_shards(
                assign_shards(
                    make_documents_df(spark, [(1, "a"), (2, "b")]), ["lang"], 24
                )
            ),
        )
    ) == [1, 1]
