"""Tests for full, key-based and timestamp-based staging table loads across multiple runs."""

from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pytest

from martwright.plans.refresh import load_by_key, load_by_timestamp, load_in_full
from martwright.schema import ITEMS, REVIEWS
from martwright.sources.load_state import LoadState
from tests.comparison import assert_same_rows, data_files


class SimulatedOutageError(Exception):
    pass


class FailingLoadState(LoadState):
    def record(self, load):
        raise SimulatedOutageError


def day(day_of_month: int) -> datetime:
    return datetime(2018, 1, day_of_month)


def outcome(load) -> tuple:
    return load.load_type, load.rows_last_loaded, load.run_number


@pytest.fixture
def table(store):
    return store.table("staged")


@pytest.fixture
def items(export_of):
    def make_raw_items(*rows):
        return export_of(
            {
                ITEMS: [
                    (order_id, item_id, "p", "s", None, price, "0")
                    for order_id, item_id, price in rows
                ]
            }
        ).raw(ITEMS)

    return make_raw_items


@pytest.fixture
def by_key(items, table, store):
    return lambda *rows, state_cls=LoadState: load_by_key(
        items(*rows), table, state_cls(store), day(1), ITEMS.key
    )


@pytest.fixture
def by_time(export_of, table, store):
    def run_load(
        run_day: int,
        creation_days: dict[str, int | None],
        state_cls=LoadState,
        **options
    ):
        rows = [
            (review_id, "o", "5", None, creation_day and str(day(creation_day)), None)
            for review_id, creation_day in creation_days.items()
        ]
        raw_reviews = export_of({REVIEWS: rows}).raw(REVIEWS)
        return load_by_timestamp(
            raw_reviews,
            table,
            state_cls(store),
            day(run_day),
            "review_creation_date",
            **options
        )

    return run_load


def test_full_load_overwrites_even_with_empty_source(items, table, store):
    assert outcome(
        load_in_full(items(("o1", "1", "10")), table, LoadState(store), day(1))
    ) == ("full", 1, 1)
    assert outcome(load_in_full(items(), table, LoadState(store), day(2))) == (
        "full",
        0,
        2,
    )
    assert table.read().isEmpty()


def test_load_by_key_inserts_first_row_per_key_and_never_updates(by_key, table):
    assert outcome(by_key(("O1", "1", "10"), ("O1", "1", "99"), (None, "2", "20"))) == (
        "full",
        2,
        1,
    )
    second_export = (" o1 ", "1.0", "77"), ("NA", "2", "21"), ("O2", "1", "30")
    assert outcome(by_key(*second_export)) == ("incremental", 1, 2)
    files_before = data_files(table.location)
    assert outcome(by_key(*second_export)) == ("no_change", 0, 3)
    assert data_files(table.location) == files_before
    expected = [
        ("O1", Decimal("10.00"), 1),
        (None, Decimal("20.00"), 1),
        ("O2", Decimal("30.00"), 2),
    ]
    assert_same_rows(table.read().select("order_id", "price", "run_number"), expected)


def test_first_run_overwrites_table_without_load_state(spark, by_key, table):
    table.replace(spark.range(3))
    by_key(("O1", "1", "10"))
    assert_same_rows(table.read().select("order_id"), [("O1",)])


def test_first_run_with_empty_source_leaves_table_unchanged(spark, by_key, table):
    table.replace(spark.range(3))
    assert outcome(by_key()) == ("no_change", 0, 1)
    assert table.read().count() == 3


def test_refresh_resumes_after_initial_load_overwrites_table(export_of, by_key, table):
    by_key(("O1", "1", "10"))
    table.replace(
        export_of({ITEMS: [("O1", "1", "p", "s", None, "11", "0")]}).staged(ITEMS)
    )
    assert outcome(by_key(("O1", "1", "10"), ("O2", "1", "20"))) == (
        "incremental",
        1,
        2,
    )
    assert (table.read().columns, table.read().count()) == (list(ITEMS.fields), 2)


def test_load_fails_on_corrupt_target(by_key, table, store):
    by_key(("O1", "1", "10"))
    for file in data_files(table.location):
        # Simulate a corrupt Parquet file.
        Path(file).write_bytes(b"not parquet")
    with pytest.raises(Exception, match="(?i)parquet|checksum"):
        by_key(("O1", "1", "10"))
    assert LoadState(store).last_load(table.name).run_number == 1


def test_load_by_key_recovers_from_failure_between_data_and_state_writes(by_key, table):
    rows = [("O1", "1", "10"), ("O2", "1", "20"), ("O3", "1", "30")]
    by_key(*rows[:1])
    with pytest.raises(SimulatedOutageError):
        by_key(*rows[:2], state_cls=FailingLoadState)
    assert outcome(by_key(*rows)) == ("incremental", 1, 2)
    assert_same_rows(table.read().select("order_id"), [("O1",), ("O2",), ("O3",)])


def test_processing_time_watermark_skips_late_and_boundary_rows(by_time, table):
    first_export = {"R1": 5, "R2": None}
    second_export = {**first_export, "late": 8, "on the cut-off": 10, "R5": 15}
    assert outcome(by_time(10, first_export)) == ("full", 2, 1)
    assert outcome(by_time(20, second_export)) == ("incremental", 1, 2)
    last_load = by_time(30, second_export)
    assert (outcome(last_load), last_load.last_loaded_at) == (
        ("no_change", 0, 3),
        day(30),
    )
    assert_same_rows(table.read().select("review_id"), [("R1",), ("R2",), ("R5",)])


def test_event_time_watermark_captures_late_rows_and_ignores_future_dates(
    by_time, table
):
    assert by_time(10, {"R1": 5, "future": 31}, follow_data=True).last_loaded_at == day(
        5
    )
    assert by_time(
        20, {"R1": 5, "late": 8, "R5": 15}, follow_data=True
    ).last_loaded_at == day(15)
    assert_same_rows(
        table.read().select("review_id"), [("R1",), ("future",), ("late",), ("R5",)]
    )


def test_load_by_timestamp_recovers_from_failure_between_data_and_state_writes(
    by_time, table
):
    by_time(10, {"R1": 5})
    with pytest.raises(SimulatedOutageError):
        by_time(20, {"R1": 5, "R2": 15}, state_cls=FailingLoadState)
    assert outcome(by_time(30, {"R1": 5, "R2": 15, "R3": 25})) == ("incremental", 1, 2)
    assert_same_rows(table.read().select("review_id"), [("R1",), ("R2",), ("R3",)])
