"""Replay the collected history through the streaming jobs, stopping and resuming them between input batches."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from martwright.functions.dates import moment
from martwright.plans.refresh import refresh_staging
from martwright.plans.warehouse import build_warehouse
from martwright.quality.reconciliation import compute_control_totals
from martwright.queries.timeline import AUTUMN_2023, END_OF_HISTORY, MID_2023
from martwright.runtime.literals import create_local_dataframe
from martwright.runtime.parallel import run_in_parallel
from martwright.schema import CUSTOMERS, ITEMS, LANDED_AT, ORDERS, PAYMENTS, Entity
from martwright.sources.export import Export
from martwright.sources.inbox import read_inbox_table
from martwright.sources.tables import Store
from martwright.streaming import matching, monitors, sales, staging
from martwright.streaming.feeds import BATCH_ID, replay_history


def stream_inbox_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all item files in the inbox and return their typed records. Malformed files are quarantined."""
    store = Store.scratch(spark)
    replay_history(
        [read_inbox_table(spark, data_dir)],
        partial(staging.ingest_inbox, entity=ITEMS, store=store),
    )
    return staging.inbox_table(store, ITEMS).read().drop(BATCH_ID)


def stream_stage_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the customers into staging, deduplicating rows across micro-batches."""
    store = Store.scratch(spark)
    raw_df = Export(spark, data_dir).raw(CUSTOMERS)
    replay_history(
        [raw_df], partial(staging.stage_continuously, entity=CUSTOMERS, staging=store)
    )
    return store.table(CUSTOMERS.staging_table).read()


def stream_payments_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the payments into staging in micro-batches, keeping the first row for each key."""
    store = Store.scratch(spark)
    raw_df = Export(spark, data_dir).raw(PAYMENTS)
    replay_history(
        [raw_df],
        partial(staging.load_by_key_continuously, entity=PAYMENTS, staging=store),
    )
    return store.table(PAYMENTS.staging_table).read()


def staging_stream_handover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return control totals for the shared data after each phase: refresh, streaming, refresh, warehouse build."""
    export = Export(spark, data_dir)
    store = Store.scratch(spark)
    warehouse = Store.scratch(spark)
    jobs = {
        CUSTOMERS: staging.stage_continuously,
        PAYMENTS: staging.load_by_key_continuously,
    }
    shared_tables = [entity.staging_table for entity in jobs]
    report_rows = []

    def run_stream(entity: Entity) -> None:
        arrivals_df = (
            export.at(AUTUMN_2023).raw(entity).filter(col(LANDED_AT) > moment(MID_2023))
        )
        replay_history(
            [arrivals_df], partial(jobs[entity], entity=entity, staging=store)
        )

    def record_control_totals(
        phase: int, table_store: Store, table_names: list[str]
    ) -> None:
        report_rows.extend(
            (phase, name, *compute_control_totals(name, table_store.table(name).read()))
            for name in table_names
        )

    refresh_staging(export.at(MID_2023), store, MID_2023)
    record_control_totals(1, store, shared_tables)
    run_in_parallel(spark, run_stream, jobs)
    record_control_totals(2, store, shared_tables)
    refresh_staging(export.at(END_OF_HISTORY), store, END_OF_HISTORY)
    record_control_totals(3, store, shared_tables)
    build_warehouse(store, warehouse)
    record_control_totals(4, warehouse, ["mart_customer", "mart_payments"])
    return create_local_dataframe(
        spark,
        report_rows,
        "phase int, table_name string, row_count bigint, amount decimal(28,2)",
    )


def stream_order_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest status and delivery outcome of each order."""
    store = Store.scratch(spark)
    replay_history(
        [Export(spark, data_dir).raw(ORDERS)],
        partial(monitors.track_order_status, store=store),
    )
    return monitors.order_status_table(store).read().drop(BATCH_ID)


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing keys, missing values and unparseable amounts in the item feed for each day."""
    store = Store.scratch(spark)
    replay_history(
        [Export(spark, data_dir).raw(ITEMS)],
        partial(monitors.monitor_item_quality, store=store),
    )
    return monitors.item_quality_table(store).read().drop(BATCH_ID)


def stream_seller_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units and revenue per seller and day, with all corrections applied."""
    store = Store.scratch(spark)
    export = Export(spark, data_dir)
    orders_df = store.save("current_orders", export.current(ORDERS))
    replay_history(
        [export.raw(ITEMS)],
        partial(sales.track_seller_sales, orders=orders_df, store=store),
    )
    return sales.read_seller_sales(store)


def stream_order_payment_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each order row to the payment rows that landed within the allowed time window."""
    store = Store.scratch(spark)
    export = Export(spark, data_dir)
    replay_history(
        [export.raw(ORDERS), export.raw(PAYMENTS)],
        partial(matching.match_payments, store=store),
    )
    return matching.read_matches(store)
