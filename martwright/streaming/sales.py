"""Incrementally maintain daily sales per seller from a stream of order items and corrections.

A correction must retract the contribution of the item's previous version, which a streaming aggregation cannot
do. Instead, each micro-batch looks up its items in a ledger, applies the deltas to the totals, and then upserts
the items into the ledger. Reads of both tables are limited to the purchase dates in the batch. Batches are
idempotent because each total stores the ID of the last batch that updated it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter

from martwright.functions.amounts import item_total, coalesce_zero, total
from martwright.functions.dates import order_date
from martwright.operators.cleaning import get_latest_records
from martwright.operators.joins import skew_join
from martwright.operators.keyed import last_per_key
from martwright.runtime.scratch import cached
from martwright.schema import ITEMS, LINE_NO
from martwright.sources.tables import MergeRule, Store, Table
from martwright.streaming.feeds import (
    BATCH_ID,
    create_checkpointed_writer,
    read_stored_versions,
)

TOTALS = "seller_daily_sales"
LEDGER = "seller_sales_ledger"
TOTALS_MERGE_RULE = MergeRule(("seller_id", "order_date"), BATCH_ID)
ITEMS_MERGE_RULE = MergeRule(ITEMS.key, LINE_NO)


def read_seller_sales(store: Store) -> DataFrame:
    """Read the daily seller totals, excluding those whose items were all retracted by corrections."""
    return store.table(TOTALS).read().filter("units > 0").drop(BATCH_ID)


def track_seller_sales(
    raw_items: DataFrame, orders: DataFrame, store: Store
) -> DataStreamWriter:
    """Maintain units and revenue per seller and purchase date. `orders` is a static DataFrame of current orders."""
    ledger_table = store.table(LEDGER)
    totals_table = store.table(TOTALS)
    order_dates_df = orders.select("order_id", order_date())

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(_join_order_dates(batch_df, order_dates_df)) as incoming_df:
            date_filter = _build_order_date_filter(incoming_df)
            with cached(
                _get_new_or_updated_items(
                    incoming_df,
                    _read_existing_rows(
                        ledger_table, ITEMS_MERGE_RULE, incoming_df, date_filter
                    ),
                )
            ) as changes_df:
                deltas_df = _compute_sales_deltas(changes_df).withColumn(
                    BATCH_ID, lit(-1).cast("bigint")
                )
                existing_totals_df = _read_existing_rows(
                    totals_table, TOTALS_MERGE_RULE, deltas_df, date_filter
                )
                updated_totals_df = _compute_updated_totals(
                    existing_totals_df.unionByName(deltas_df), batch_id
                )
                totals_table.merge(
                    updated_totals_df.sortWithinPartitions("order_date"),
                    TOTALS_MERGE_RULE,
                )
                ledger_table.merge(
                    changes_df.select(*incoming_df.columns).sortWithinPartitions(
                        "order_date"
                    ),
                    ITEMS_MERGE_RULE,
                )

    return create_checkpointed_writer(raw_items, store, TOTALS).foreachBatch(
        process_batch
    )


def _join_order_dates(batch_df: DataFrame, order_dates_df: DataFrame) -> DataFrame:
    amount = coalesce_zero(item_total()).alias("amount")
    items_df = get_latest_records(batch_df, ITEMS.key).select(
        *ITEMS.key, LINE_NO, "seller_id", amount
    )
    # Semi-join first to avoid shuffling the orders when the batch is small.
    batch_dates_df = skew_join(
        order_dates_df, items_df.select("order_id").distinct(), "order_id", "semi"
    )
    return skew_join(items_df, batch_dates_df, "order_id")


def _build_order_date_filter(items_df: DataFrame) -> Column:
    """Build an order date predicate for file skipping. Its size is bounded by the number of calendar dates."""
    dates = [date for (date,) in items_df.select("order_date").distinct().collect()]
    date_col = col("order_date")
    date_filter = date_col.isin([date for date in dates if date])
    return date_filter | date_col.isNull() if None in dates else date_filter


def _read_existing_rows(
    table: Table, rule: MergeRule, incoming_df: DataFrame, date_filter: Column
) -> DataFrame:
    """Read the latest stored row for each incoming key."""
    versions_df = read_stored_versions(table, like=incoming_df).filter(date_filter)
    versions_df = skew_join(
        versions_df, incoming_df.select(*rule.key), rule.key, "semi", nulls_match=True
    )
    return last_per_key(versions_df, rule.key, rule.order)


def _get_new_or_updated_items(
    incoming_df: DataFrame, existing_df: DataFrame
) -> DataFrame:
    """Return incoming items that are new or supersede the stored version, with that version's seller and amount."""
    previous_df = existing_df.selectExpr(
        *ITEMS.key,
        f"{LINE_NO} AS old_line_no",
        "seller_id AS old_seller_id",
        "amount AS old_amount",
    )
    return incoming_df.join(previous_df, list(ITEMS.key), "left").filter(
        f"old_line_no IS NULL OR {LINE_NO} > old_line_no"
    )


def _compute_sales_deltas(changes_df: DataFrame) -> DataFrame:
    deltas_expr = """stack(2,
        seller_id, 1, amount,
        old_seller_id, IF(old_line_no IS NULL, 0, -1), -old_amount
    ) AS (seller_id, units, revenue)"""
    return (
        changes_df.selectExpr("order_date", deltas_expr)
        .filter("units <> 0")
        .groupBy(*TOTALS_MERGE_RULE.key)
        .agg(*_build_sales_aggregations())
    )


def _compute_updated_totals(
    totals_and_deltas_df: DataFrame, batch_id: int
) -> DataFrame:
    """Compute the new totals, skipping any already written by a previous attempt at this batch."""
    totals_df = totals_and_deltas_df.groupBy(*TOTALS_MERGE_RULE.key).agg(
        *_build_sales_aggregations(), F.max(BATCH_ID).alias(BATCH_ID)
    )
    return totals_df.filter(col(BATCH_ID) < batch_id).withColumn(
        BATCH_ID, lit(batch_id).cast("bigint")
    )


def _build_sales_aggregations() -> list[Column]:
    return [F.sum("units").alias("units"), total("revenue").alias("revenue")]
