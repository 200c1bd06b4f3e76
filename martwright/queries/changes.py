"""Queries for corrections, late-arriving data and change history that insert-only loads or full reloads miss."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from martwright.functions.amounts import item_total, sum_or_zero
from martwright.functions.dates import PURCHASED_AT, moment
from martwright.models.catalog import WarehouseView
from martwright.operators.changes import join_as_of, diff_snapshots, build_scd2_history
from martwright.operators.cleaning import read_values
from martwright.operators.joins import skew_join
from martwright.plans import corrections
from martwright.quality.reconciliation import find_amount_corrections, find_stale_months
from martwright.queries.timeline import AUTUMN_2023, MID_2023, START_OF_2023
from martwright.runtime.literals import create_local_dataframe
from martwright.schema import ITEMS, LANDED_AT, LINE_NO, ORDERS, SELLERS
from martwright.sources.export import Export
from martwright.sources.tables import Store, Table

# The months that were still receiving rows when the fact table was built in mid-2023.
BACKFILL_MONTHS = ("2023-05", "2023-06", "2023-07")


def upsert_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert items in three batches so that corrections replace earlier rows, and return the resulting table."""
    store = Store.scratch(spark)
    for batch_id, batch in enumerate(
        _split_item_batches(spark, data_dir, [START_OF_2023, MID_2023])
    ):
        table = corrections.upsert_batch(batch, ITEMS, batch_id, store)
    return table.read().select(*ITEMS.fields, LINE_NO)


def compact_merged_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report item table row and file counts after four monthly upserts, after compaction, and after one more upsert."""
    store = Store.scratch(spark)
    *monthly_batches, final_batch = _split_item_batches(
        spark, data_dir, [datetime(2023, month, 1) for month in range(7, 11)]
    )

    def collect_stats(phase: str) -> tuple:
        live_totals = table.read().agg(count("*"), sum_or_zero(item_total())).first()
        return (
            phase,
            *live_totals,
            table.versions().count(),
            len(table.versions().inputFiles()),
        )

    for batch_id, batch in enumerate(monthly_batches):
        table = corrections.upsert_batch(batch, ITEMS, batch_id, store)
    phase_stats = [collect_stats("merged")]
    Table.at(spark, table.location).compact()
    phase_stats.append(collect_stats("compacted"))
    corrections.upsert_batch(final_batch, ITEMS, len(monthly_batches), store)
    phase_stats.append(collect_stats("continued"))
    schema = "phase string, live_rows bigint, revenue decimal(28,2), stored_rows bigint, data_files bigint"
    return create_local_dataframe(spark, phase_stats, schema)


def ignored_item_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price and freight corrections that an insert-only load misses, with their revenue impact."""
    return find_amount_corrections(read_values(Export(spark, data_dir).raw(ITEMS)))


def order_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders inserted or updated since mid-2023, with the changed fields and the old and new status."""
    export = Export(spark, data_dir)
    return diff_snapshots(
        export.at(MID_2023).current(ORDERS), export.current(ORDERS), ORDERS.key
    ).selectExpr(
        "order_id",
        "change_type",
        "changed_fields",
        "old.order_status AS old_status",
        "new.order_status AS new_status",
    )


def seller_address_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of seller addresses, with a validity period for each version."""
    history = build_scd2_history(
        read_values(Export(spark, data_dir).raw(SELLERS)),
        SELLERS.key,
        SELLERS.attributes,
    )
    return Store.scratch(spark).save("seller_address_history", history)


def items_with_seller_at_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join current items to their seller's address as of purchase time, excluding items with no purchase time."""
    export = Export(spark, data_dir)
    purchases = export.current(ORDERS).select("order_id", PURCHASED_AT).dropna()
    sales = skew_join(
        export.current(ITEMS).select(*ITEMS.key, "seller_id"),
        purchases,
        "order_id",
        "inner",
    )
    joined = join_as_of(
        sales,
        seller_address_history(spark, data_dir),
        SELLERS.key,
        PURCHASED_AT,
        unique_by=ITEMS.key,
    )
    return joined.drop("valid_from", "valid_to")


def mart_orders_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh the autumn 2023 order mart; `recomputed` flags the affected orders."""
    export = Export(spark, data_dir)
    mart = corrections.store_order_mart(export.at(AUTUMN_2023), Store.scratch(spark))
    corrections.update_order_mart(export, mart, since=AUTUMN_2023)
    recomputed = col("updated_after").isNotNull()
    return (
        mart.read()
        .withColumn("recomputed", recomputed)
        .drop("updated_after", "order_month")
    )


def stale_fact_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stale months in the mid-2023 fact table to identify backfill candidates."""
    export = Export(spark, data_dir)
    previous_view = WarehouseView.of(export.at(MID_2023))
    current_view = WarehouseView.of(export)
    return find_stale_months(
        previous_view["fact_order_items"], current_view["fact_order_items"]
    )


def fact_month_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mid-2023 fact table after backfilling its three incomplete months from the full export."""
    export = Export(spark, data_dir)
    fact = corrections.store_fact_by_month(export.at(MID_2023), Store.scratch(spark))
    corrections.backfill_fact(export, fact, BACKFILL_MONTHS)
    return fact.read().selectExpr("* EXCEPT (order_year)", "order_year")


def _split_item_batches(
    spark: SparkSession, data_dir: str, cuts: Sequence[datetime]
) -> list[DataFrame]:
    """Split raw items by arrival time into one batch per inclusive cutoff, plus a final batch of later rows."""
    raw_items = Export(spark, data_dir).raw(ITEMS)
    batch_id_expr = sum(
        (col(LANDED_AT) > moment(cutoff)).cast("int") for cutoff in cuts
    )
    return [
        raw_items.filter(batch_id_expr == batch_id) for batch_id in range(len(cuts) + 1)
    ]
