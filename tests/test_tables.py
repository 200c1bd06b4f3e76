"""Tests for table storage, load state and scratch space."""

from datetime import datetime
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import count

from martwright.queries import changes
from martwright.runtime.literals import create_local_dataframe
from martwright.runtime.paths import get_size_in_bytes
from martwright.runtime.scratch import (
    CHECKPOINT_DIR_KEY,
    IterationCheckpointer,
    materialize,
    create_scratch_folder,
)
from martwright.sources.load_state import DEFAULT_WATERMARK, LoadRecord, LoadState
from martwright.sources.partitions import Partition
from martwright.sources.tables import MergeRule, Table
from tests.comparison import assert_same_rows, data_files, fetch_sql_rows

VERSION_MERGE_RULE = MergeRule(["id"], "version")


@pytest.fixture
def monthly(spark, store):
    table = store.partitioned("sales", by="month")
    table.replace(
        make_sales_df(
            spark, ("a", "2023-01"), ("b", "2023-02"), ("c", "2023-03"), (None, None)
        )
    )
    return table


def make_sales_df(spark, *rows):
    return create_local_dataframe(spark, rows, "id string, month string")


def versions(spark, *rows):
    return create_local_dataframe(spark, rows, "id string, version bigint")


def with_failing_row(df):
    return df.union(
        df.sparkSession.range(1).selectExpr(
            "string(raise_error('made up'))", "'2023-01'"
        )
    )


def test_replace_overwrites_rows_and_schema(spark, store):
    table = store.table("t")
    assert table.replace(spark.range(5)) == 5
    assert table.replace(versions(spark)) == 0
    assert (table.read().columns, table.read().count()) == (["id", "version"], 0)


def test_append_creates_table_aligns_schema_and_rejects_new_columns(spark, store):
    table = store.table("t")
    table.append(versions(spark, ("a", 1)))
    table.append(create_local_dataframe(spark, [(2, "b")], "version int, id string"))
    table.append(create_local_dataframe(spark, [("c",)], "id string"))
    with pytest.raises(ValueError, match="month"):
        table.append(make_sales_df(spark, ("d", "2023-01")))
    assert_same_rows(table.read(), [("a", 1), ("b", 2), ("c", None)])


def test_exists_ignores_temporary_folders_from_failed_writes(store, tmp_path):
    (tmp_path / "store" / "t" / "_temporary").mkdir(parents=True)
    assert not store.table("t").exists()
    (tmp_path / "store" / "t" / "batch=0" / "_temporary").mkdir(parents=True)
    assert not store.partitioned("t", by="batch").exists()


def test_replace_partitions_overwrites_or_truncates_only_listed_partitions(
    spark, monthly
):
    march_files = data_files(monthly.part("2023-03").location)
    monthly.replace_partitions(
        make_sales_df(spark, ("x", "2023-01"), ("y", "2023-03")),
        ["2023-01", "2023-02", None],
    )
    assert_same_rows(monthly.read(), [("x", "2023-01"), ("c", "2023-03")])
    assert data_files(monthly.part("2023-03").location) == march_files


def test_replace_partitions_rejects_path_traversal(spark, monthly):
    with pytest.raises(ValueError, match="plain partition label"):
        monthly.replace_partitions(make_sales_df(spark), ["2023-01/../.."])


def test_replace_keys_moves_rows_between_partitions(spark, monthly):
    march_files = data_files(monthly.part("2023-03").location)
    keys_df = create_local_dataframe(spark, [("a",), (None,)], "id string")
    monthly.replace_keys(
        keys_df, make_sales_df(spark, ("a", "2023-02"), ("a", "2023-02"))
    )
    assert_same_rows(
        monthly.read(),
        [("a", "2023-02"), ("a", "2023-02"), ("b", "2023-02"), ("c", "2023-03")],
    )
    assert data_files(monthly.part("2023-03").location) == march_files


def test_failed_write_preserves_existing_rows(spark, store, monthly):
    table = store.table("t")
    table.replace(make_sales_df(spark, ("a", "2023-01")))
    for target, write in (
        (table, table.replace),
        (table, table.append),
        (monthly, monthly.replace),
    ):
        rows_before = target.read().collect()
        with pytest.raises(Exception, match="made up"):
            write(with_failing_row(make_sales_df(spark, ("b", "2023-01"))))
        assert_same_rows(target.read(), rows_before)


def test_reads_and_writes_reject_incompatible_folder_layout(spark, store):
    table = store.table("t")
    spark.range(3).write.parquet(table.location)
    for operation in (
        table.read,
        lambda: table.replace(spark.range(1)),
        lambda: table.append(spark.range(1)),
    ):
        with pytest.raises(ValueError, match="another layout"):
            operation()
    assert spark.read.parquet(table.location).count() == 3


@pytest.fixture
def merged(spark, store):
    table = store.table("t")
    for batch in (
        [("a", 5)],
        [("b", 1), (None, 1)],
        [("a", 4), (None, 2)],
        [("a", 4), (None, 2)],
        [],
    ):
        table.merge(versions(spark, *batch), VERSION_MERGE_RULE)
    return table


def test_upsert_appends_one_row_without_rewriting_files(spark, merged):
    merged.compact()
    files_before = data_files(merged.location)
    assert merged.merge(versions(spark, ("b", 2)), VERSION_MERGE_RULE) == 1
    assert files_before < data_files(merged.location) and merged.versions().count() == 4
    assert_same_rows(merged.read(), [("a", 5), ("b", 2), (None, 2)])


def test_compaction_preserves_live_rows_when_interrupted_or_repeated(
    spark, merged, monkeypatch
):
    live_rows = [("a", 5), ("b", 1), (None, 2)]
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Partition, "truncate", Mock(side_effect=OSError))
        merged.compact()
    assert_same_rows(merged.read(), live_rows)
    for cluster_by in ([], ["id"]):
        Table.at(spark, merged.location).compact(cluster_by)
        assert_same_rows(merged.versions(), live_rows)
        assert len(data_files(merged.location)) == 1
    merged.merge(versions(spark, ("a", 3)), VERSION_MERGE_RULE)
    assert_same_rows(merged.read(), live_rows)


@pytest.mark.parametrize("data", ["awkward_tables", "empty_tables"])
def test_merged_items_match_current_items_before_and_after_compaction(
    spark, request, data
):
    folder = request.getfixturevalue(data)
    first_merge, compacted, final_merge = changes.compact_merged_items(
        spark, folder
    ).collect()
    for phase, cutoff in (
        (first_merge, "2023-10-01"),
        (compacted, "2023-10-01"),
        (final_merge, "9999-01-01"),
    ):
        totals_sql = f"SELECT count(*), coalesce(sum(price + freight_value), 0) FROM {{current_order_items@{cutoff}}}"
        assert [(phase.live_rows, phase.revenue)] == fetch_sql_rows(
            folder, totals_sql
        ) and phase.stored_rows >= phase.live_rows
    assert (
        compacted.stored_rows == compacted.live_rows
        and 1 == compacted.data_files <= first_merge.data_files
    )


def test_replace_discards_earlier_merges_and_takes_precedence_over_later_merges(
    spark, merged
):
    merged.replace(versions(spark, ("a", 0), ("a", 0)).drop("version"))
    merged.merge(versions(spark, ("a", 9), ("c", 1)), VERSION_MERGE_RULE)
    assert_same_rows(merged.read(), [("a", None), ("a", None), ("c", 1)])


def test_register_refreshes_catalog_and_rejects_uncompacted_or_managed_tables(
    spark, store, merged
):
    store.save("u", spark.range(2))
    store.register("followed", ["u"])
    store.save("u", versions(spark, ("a", 1)))
    store.register("followed", ["u"])
    assert_same_rows(spark.newSession().table("followed.u"), [("a", 1)])
    with pytest.raises(ValueError, match="Compact"):
        store.register("followed", ["t"])
    merged.compact()
    spark.range(1).write.saveAsTable("followed.t")
    with pytest.raises(ValueError, match="lose its data"):
        store.register("followed", ["t"])


def test_load_state_keeps_one_row_per_table(store):
    state = LoadState(store)
    latest_load = LoadRecord(
        "stg_orders", datetime(2023, 1, 1, 2, 3, 4, 5), 7, "incremental", 2
    )
    assert state.last_load("stg_orders") is None
    state.record(LoadRecord("stg_orders", datetime(2024, 1, 1), 9, "full", 1))
    state.record(latest_load)
    assert LoadState(store).last_load("stg_orders") == latest_load
    assert_same_rows(
        state.look_up(["stg_sellers"]),
        [latest_load, ("stg_sellers", DEFAULT_WATERMARK, None, None, 0)],
    )


def test_materialize_writes_to_checkpoint_dir(spark):
    file, *_ = materialize(spark.range(3)).inputFiles()
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert checkpoint_dir.removeprefix("file:") in file


def test_iteration_checkpointer_keeps_only_latest_checkpoint(spark):
    checkpointer, df, files = (
        IterationCheckpointer(),
        spark.range(1, numPartitions=1),
        [],
    )
    for _ in range(3):
        df, _ = checkpointer.advance(
            df.selectExpr("id + 1 AS id"), row_count=count("*")
        )
        files += df.inputFiles()
    assert df.first().id == 3
    assert [Path(file.removeprefix("file:")).exists() for file in files] == [
        False,
        False,
        True,
    ]


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        create_scratch_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_unique_ids_are_compressed_on_disk(spark, store):
    store.save("ids", spark.range(0, 20_000, 1, 1).selectExpr("sha(string(id)) AS id"))
    assert get_size_in_bytes(spark, store.table("ids").location) < 0.7 * 40 * 20_000
