"""Tests for streaming jobs with out-of-order rows and micro-batch replay after a crash."""

from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from martwright.plans.staging import load_staging
from martwright.queries import streams
from martwright.queries.plain_sql import sql_for
from martwright.queries.timeline import MID_2023
from martwright.runtime.scratch import create_scratch_folder
from martwright.schema import CUSTOMERS, ITEMS, ORDERS, PAYMENTS
from martwright.sources.export import Export
from martwright.sources.inbox import read_inbox_table
from martwright.sources.load_state import LoadState
from martwright.sources.tables import Table
from martwright.streaming import matching, monitors, sales, staging
from martwright.streaming.feeds import (
    BATCH_ID,
    run_available_now,
    read_file_stream,
    replay_history,
)
from tests.comparison import assert_matches_sql, assert_same_rows, fetch_sql_rows
from tests.exports import write_raw

NUM_DELIVERIES = 2


@pytest.fixture
def export(spark, awkward_tables):
    return Export(spark, awkward_tables)


@pytest.fixture
def run_roughly(spark, store, tmp_path):
    """Split rows, including duplicates, randomly across batches, then delete the last commit to force a replay."""

    def run(job, *source_dfs, compacted=()):
        folders = [str(tmp_path / f"feed{index}") for index in range(len(source_dfs))]
        for splits in zip(
            *(df.randomSplit([1.0] * NUM_DELIVERIES, seed=5) for df in source_dfs)
        ):
            for split_df, folder in zip(splits, folders):
                split_df.write.mode("append").parquet(folder)
            run_available_now(
                job(*(read_file_stream(spark, folder) for folder in folders))
            )
        (commit_file,) = Path(store.folder).glob(
            f"_progress/*/commits/{NUM_DELIVERIES - 1}"
        )
        commit_file.unlink()
        commit_file.with_name(f".{commit_file.name}.crc").unlink()
        for name in compacted:
            store.table(name).compact()
        run_available_now(job(*(read_file_stream(spark, folder) for folder in folders)))
        assert commit_file.exists()

    return run


def assert_matches_batch_query(query, actual_df, export):
    assert_matches_sql(actual_df.drop(BATCH_ID), export.folder, sql_for(query))


def test_inbox_ingests_records_and_quarantines_malformed_files(
    spark, run_roughly, export, store
):
    run_roughly(
        partial(staging.ingest_inbox, entity=ITEMS, store=store),
        read_inbox_table(spark, export.folder),
    )
    assert_matches_batch_query(
        streams.stream_inbox_items, staging.inbox_table(store, ITEMS).read(), export
    )
    broken_files_sql = "SELECT file_id FROM {profile_csv_folder} WHERE status = 'broken' AND file_name ^@ 'order_items_'"
    quarantined_df = (
        store.partitioned("broken_order_items_files", by=BATCH_ID)
        .read()
        .select("file_id")
    )
    assert_same_rows(quarantined_df, fetch_sql_rows(export.folder, broken_files_sql))


def test_upserts_payments_and_updates_load_state(run_roughly, export, store):
    raw_df = export.raw(PAYMENTS)
    run_roughly(
        partial(staging.load_by_key_continuously, entity=PAYMENTS, staging=store),
        raw_df,
    )
    assert_matches_batch_query(
        streams.stream_payments_by_key,
        store.table(PAYMENTS.staging_table).read(),
        export,
    )
    last_load = LoadState(store).last_load(PAYMENTS.staging_table)
    assert (last_load.run_number, last_load.last_loaded_at) == (
        NUM_DELIVERIES,
        raw_df.agg(F.max("landed_at")).first()[0],
    )


def test_order_status(run_roughly, export, store):
    run_roughly(partial(monitors.track_order_status, store=store), export.raw(ORDERS))
    assert_matches_batch_query(
        streams.stream_order_status, monitors.order_status_table(store).read(), export
    )


def test_item_quality(run_roughly, export, store):
    run_roughly(partial(monitors.monitor_item_quality, store=store), export.raw(ITEMS))
    assert_matches_batch_query(
        streams.stream_quality_monitor,
        monitors.item_quality_table(store).read(),
        export,
    )


def test_seller_sales(run_roughly, export, store):
    job = partial(sales.track_seller_sales, orders=export.current(ORDERS), store=store)
    run_roughly(job, export.raw(ITEMS), compacted=[sales.LEDGER, sales.TOTALS])
    assert_matches_batch_query(
        streams.stream_seller_daily_sales, sales.read_seller_sales(store), export
    )


def test_order_payment_matches(run_roughly, export, store):
    run_roughly(
        partial(matching.match_payments, store=store),
        export.raw(ORDERS),
        export.raw(PAYMENTS),
    )
    assert_matches_batch_query(
        streams.stream_order_payment_match, matching.read_matches(store), export
    )


def test_stream_resumes_from_initial_load(export, store):
    load_staging(export.at(MID_2023), store, [CUSTOMERS])
    replay_history(
        [export.raw(CUSTOMERS)],
        partial(staging.stage_continuously, entity=CUSTOMERS, staging=store),
        deliveries=2,
    )
    assert_same_rows(
        store.table(CUSTOMERS.staging_table).read(), export.staged(CUSTOMERS)
    )


def test_retry_after_failed_ledger_merge_does_not_double_count(
    spark, export, store, tmp_path, monkeypatch
):
    def run_stream():
        run_available_now(
            sales.track_seller_sales(
                read_file_stream(spark, str(tmp_path / "feed")),
                export.current(ORDERS),
                store,
            )
        )

    def fail_on_ledger_merge(table, rows, rule, original_merge=Table.merge):
        if table.name == sales.LEDGER:
            raise OSError("made up")
        return original_merge(table, rows, rule)

    export.raw(ITEMS).write.parquet(str(tmp_path / "feed"))
    with monkeypatch.context() as patch, pytest.raises(Exception, match="made up"):
        patch.setattr(Table, "merge", fail_on_ledger_merge)
        run_stream()
    run_stream()
    assert_matches_batch_query(
        streams.stream_seller_daily_sales, sales.read_seller_sales(store), export
    )


def test_micro_batches_do_not_leak_scratch_folders(spark, store, tmp_path):
    (feed_dir := tmp_path / "feed").mkdir()
    for line_no in range(10):
        write_raw(
            feed_dir / f"{line_no}.parquet",
            PAYMENTS,
            [("o1", "1", "card", "1", str(line_no), -line_no)],
        )
    scratch_root = Path(create_scratch_folder(spark).removeprefix("file:")).parent
    paths_before = set(scratch_root.iterdir())
    reader = spark.readStream.schema(spark.read.parquet(str(feed_dir)).schema).option(
        "maxFilesPerTrigger", 1
    )
    run_available_now(
        staging.load_by_key_continuously(reader.parquet(str(feed_dir)), PAYMENTS, store)
    )
    assert set(scratch_root.iterdir()) == paths_before
    assert LoadState(store).last_load(PAYMENTS.staging_table).run_number == 10
    assert_same_rows(
        store.table(PAYMENTS.staging_table).read().select("payment_value"), [(9,)]
    )
