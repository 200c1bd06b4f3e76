"""Replay the refresh job over the collected history. Each run sees only the rows that had landed by its run time."""

from collections.abc import Sequence
from contextlib import suppress
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_position, col, expr

from martwright.functions.dates import PURCHASED_AT, moment
from martwright.operators.cleaning import tidy_lines
from martwright.operators.combine import union_with_label
from martwright.operators.joins import left_join_children
from martwright.operators.keyed import first_per_key, filter_new_keys
from martwright.plans import refresh
from martwright.plans.refresh import LOADED_AT, LOAD_STRATEGIES, Strategy
from martwright.quality.reconciliation import find_skipped_rows
from martwright.queries.timeline import (
    AUTUMN_2023,
    DAY_AFTER_HISTORY,
    END_OF_HISTORY,
    MID_2023,
    REFRESH_TIMES,
)
from martwright.runtime.literals import create_local_dataframe
from martwright.runtime.parallel import run_in_parallel
from martwright.runtime.paths import child
from martwright.schema import (
    CUSTOMERS,
    ENTITIES,
    ITEMS,
    LANDED_AT,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    REVIEWS,
    SELLERS,
    Entity,
)
from martwright.sources.export import Export
from martwright.sources.load_state import STATE_COLUMNS, LoadRecord, LoadState
from martwright.sources.tables import Store

STAGING_TABLES = [entity.staging_table for entity in ENTITIES]


def refresh_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh all eight tables three times and return each table's load state and row count after each run."""
    export = Export(spark, data_dir)
    staging = Store.scratch(spark)

    def with_row_count(load: LoadRecord) -> tuple:
        return *load, staging.table(load.table_name).read().count()

    history = []
    for run_time in REFRESH_TIMES:
        history += run_in_parallel(
            spark,
            with_row_count,
            refresh.refresh_staging(export.at(run_time), staging, run_time),
        )
    return create_local_dataframe(
        spark, history, f"{STATE_COLUMNS}, table_rows bigint"
    ).select(
        "table_name",
        "run_number",
        "last_loaded_at",
        "load_type",
        "rows_last_loaded",
        "table_rows",
    )


def refresh_customers_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers after two full reloads; the second completely overwrites the first."""
    return _replay_loads(Export(spark, data_dir), CUSTOMERS, (MID_2023, END_OF_HISTORY))


def refresh_products_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products after two full reloads."""
    return _replay_loads(Export(spark, data_dir), PRODUCTS, (MID_2023, END_OF_HISTORY))


def refresh_items_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the items and their run numbers after three incremental loads keyed on order and item number."""
    return _replay_loads(Export(spark, data_dir), ITEMS)


def refresh_payments_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payments and their run numbers after three incremental loads keyed on order and payment number."""
    return _replay_loads(Export(spark, data_dir), PAYMENTS)


def refresh_sellers_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sellers after three insert-only loads keyed on ID. Later address changes are not applied."""
    return _replay_loads(Export(spark, data_dir), SELLERS)


def refresh_reviews_by_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reviews after three incremental loads, each appending those created since the previous run."""
    return _replay_loads(Export(spark, data_dir), REVIEWS)


def refresh_reviews_by_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reviews after three loads whose watermark is based on stored event times instead of run time."""
    strategy = partial(LOAD_STRATEGIES[REVIEWS], follow_data=True)
    return _replay_loads(Export(spark, data_dir), REVIEWS, strategy=strategy)


def refresh_orders_by_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged orders after loading them incrementally by purchase time instead of by full reload."""
    strategy = partial(refresh.load_by_timestamp, column=PURCHASED_AT)
    return _replay_loads(Export(spark, data_dir), ORDERS, strategy=strategy)


def refresh_payments_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate recovery when the second of three payment loads fails between writing its rows and its state.

    Returns the stored payments with the attempt that wrote each one. No payment is lost or duplicated.
    """
    export = Export(spark, data_dir)
    staging = Store.scratch(spark)
    table = staging.table(PAYMENTS.staging_table)
    attempts = {
        MID_2023: LoadState,
        AUTUMN_2023: _FailingLoadState,
        END_OF_HISTORY: LoadState,
    }
    for run_time, state_class in attempts.items():
        with suppress(_SimulatedStateWriteError):
            LOAD_STRATEGIES[PAYMENTS](
                export.at(run_time).raw(PAYMENTS), table, state_class(staging), run_time
            )
    attempt = array_position(array(*map(moment, attempts)), col(LOADED_AT))
    return table.read().select(*PAYMENTS.fields, attempt.cast("int").alias("attempt"))


def skipped_late_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the late-arriving reviews that three timestamp-based loads permanently skip, ready for backfill."""
    source_df = Export(spark, data_dir).at(REFRESH_TIMES[-1]).tidied(REVIEWS)
    return find_skipped_rows(
        source_df, refresh_reviews_by_timestamp(spark, data_dir), "review_creation_date"
    )


def backfill_late_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reviews after two timestamp-based loads and a backfill. Backfilled rows have no run number."""
    export = Export(spark, data_dir)
    staging = Store.scratch(spark)
    table = staging.table(REVIEWS.staging_table)
    state = LoadState(staging)
    for run_time in (MID_2023, END_OF_HISTORY):
        load = LOAD_STRATEGIES[REVIEWS](
            export.at(run_time).raw(REVIEWS), table, state, run_time
        )
    refresh.backfill_skipped(
        export.raw(REVIEWS), table, DAY_AFTER_HISTORY, "review_creation_date", load
    )
    return table.read().drop(LOADED_AT)


def items_with_new_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned item rows whose keys were not present at the first refresh."""
    export = Export(spark, data_dir)
    existing_keys_df = (
        tidy_lines(export.at(MID_2023).raw(ITEMS)).select(*ITEMS.key).distinct()
    )
    return filter_new_keys(tidy_lines(export.raw(ITEMS)), existing_keys_df, ITEMS.key)


def first_item_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the cleaned items by key, keeping the first row in file order as a key-based load does."""
    return first_per_key(tidy_lines(Export(spark, data_dir).raw(ITEMS)), ITEMS.key)


def load_state_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the load state after all logged writes, with a default row for each table that was never loaded."""
    return recorded_state(spark, data_dir).look_up(STAGING_TABLES)


def pending_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last logged load of each staging table and the number of raw rows that have landed since."""
    export = Export(spark, data_dir)
    arrivals_df = union_with_label(
        {
            entity.staging_table: export.raw(entity).groupBy(LANDED_AT).count()
            for entity in ENTITIES
        }
    )
    loads_df = load_state_upsert(spark, data_dir).filter(
        col("table_name").isin(STAGING_TABLES)
    )
    pending_count = expr(
        f"sum(IF({LANDED_AT} > last_loaded_at, count, 0)) AS pending_rows"
    )
    return (
        left_join_children(loads_df, (arrivals_df, "table_name"))
        .groupBy("table_name", "last_loaded_at", "run_number")
        .agg(pending_count)
    )


def load_state_after_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logged load state after another full reload of products, which updates only that table's row."""
    state = recorded_state(spark, data_dir)
    table = Store.scratch(spark).table(PRODUCTS.staging_table)
    refresh.load_in_full(
        Export(spark, data_dir).raw(PRODUCTS), table, state, END_OF_HISTORY
    )
    return state.read()


def reviews_since_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reviews that the next timestamp-based load would append, given the logged state."""
    return _read_since_logged_load(spark, data_dir, REVIEWS, "review_creation_date")


def orders_since_last_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders purchased after the last logged load of the orders table."""
    return _read_since_logged_load(spark, data_dir, ORDERS, PURCHASED_AT)


def recorded_state(spark: SparkSession, data_dir: str) -> LoadState:
    """Rebuild and store the load state from the collector's log of state writes."""
    state = LoadState(Store.scratch(spark))
    state.apply_log(spark.read.parquet(child(data_dir, "load_log.parquet")))
    return state


def _read_since_logged_load(
    spark: SparkSession, data_dir: str, entity: Entity, column: str
) -> DataFrame:
    last_load = recorded_state(spark, data_dir).last_load(entity.staging_table)
    return refresh.filter_after_watermark(
        Export(spark, data_dir).tidied(entity), column, last_load
    )


def _replay_loads(
    export: Export,
    entity: Entity,
    run_times: Sequence[datetime] = REFRESH_TIMES,
    strategy: Strategy | None = None,
) -> DataFrame:
    staging = Store.scratch(export.spark)
    for run_time in run_times:
        refresh.refresh_staging(
            export.at(run_time),
            staging,
            run_time,
            {entity: strategy or LOAD_STRATEGIES[entity]},
        )
    return staging.table(entity.staging_table).read().drop(LOADED_AT)


class _SimulatedStateWriteError(Exception):
    """Raised to simulate a failed load state write."""


class _FailingLoadState(LoadState):
    def record(self, load: LoadRecord) -> LoadRecord:
        raise _SimulatedStateWriteError(load.table_name)
