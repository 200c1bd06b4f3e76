"""Incremental updates and backfills that apply corrections and late-arriving rows without a full rebuild."""

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

from martwright.functions import parsing
from martwright.functions.dates import moment, format_month, order_month
from martwright.models.catalog import WarehouseView
from martwright.models.marts import mart_orders
from martwright.operators.cleaning import get_latest_records, read_values, stage
from martwright.operators.joins import skew_join, split_by_bloom_filter
from martwright.runtime.scratch import materialize
from martwright.schema import (
    ITEMS,
    LANDED_AT,
    LINE_NO,
    ORDERS,
    Entity,
    infer_field_kind,
)
from martwright.sources.export import Export
from martwright.sources.partitions import PartitionedTable
from martwright.sources.tables import MergeRule, Store, Table


def upsert_batch(
    raw_df: DataFrame, entity: Entity, batch_id: int, store: Store
) -> Table:
    """Upsert raw rows into the entity's current-state table and return that table.

    A stored row is only overwritten by one with a higher line number, so batches can be replayed or arrive
    out of order. Rows with an incomplete key are written unchanged to a quarantine table.
    """
    has_null_key = " OR ".join(
        f"{parsing.parse_field(infer_field_kind(name), name)} IS NULL"
        for name in entity.key
    )
    store.partitioned(f"quarantined_{entity.name}", by="batch_id").part(
        batch_id
    ).replace(raw_df.filter(has_null_key))
    table = store.table(f"current_{entity.name}")
    table.merge(get_latest_records(raw_df, entity.key), MergeRule(entity.key, LINE_NO))
    return table


def store_order_mart(export: Export, warehouse: Store) -> PartitionedTable:
    """Write the order mart partitioned by month, for use with `update_order_mart`."""
    mart = warehouse.partitioned("mart_orders_by_month", by="order_month")
    null_timestamp = lit(None).cast("timestamp_ntz")
    mart.replace(
        _build_order_mart_rows(export.raw(ORDERS), export.raw(ITEMS), null_timestamp)
    )
    return mart


def update_order_mart(export: Export, mart: PartitionedTable, since: datetime) -> None:
    """Recompute the orders that have an order or item row that landed after `since`.

    Other orders are filtered out before staging, and only month partitions containing a changed order are
    rewritten. The recomputed rows have `updated_after` set to `since`.
    """
    orders = export.raw(ORDERS)
    items = export.raw(ITEMS)
    arrivals = orders.select("order_id", LANDED_AT).union(
        items.select("order_id", LANDED_AT)
    )
    new_arrivals = read_values(arrivals.filter(col(LANDED_AT) > moment(since)))
    changed_ids = materialize(new_arrivals.select("order_id").distinct())
    updates = _build_order_mart_rows(
        _filter_by_order_ids(orders, changed_ids),
        _filter_by_order_ids(items, changed_ids),
        moment(since),
    )
    mart.replace_keys(changed_ids, materialize(updates))


def store_fact_by_month(export: Export, warehouse: Store) -> PartitionedTable:
    """Write the fact table partitioned by month, for use with `backfill_fact`."""
    fact = warehouse.partitioned("fact_order_items_by_month", by="order_month")
    fact.replace(WarehouseView.of(export)["fact_order_items"])
    return fact


def backfill_fact(
    export: Export, fact: PartitionedTable, months: Collection[str]
) -> None:
    """Rebuild the given month partitions (YYYY-MM) from the export, leaving other partitions' files untouched."""
    order_months = (
        read_values(export.raw(ORDERS)).select("order_id", order_month()).dropna()
    )
    order_ids = materialize(
        order_months.filter(col("order_month").isin(*months))
        .select("order_id")
        .distinct()
    )

    def stage_entity(entity: Entity) -> DataFrame:
        raw_df = export.raw(entity)
        return stage(
            _filter_by_order_ids(raw_df, order_ids)
            if "order_id" in entity.fields
            else raw_df
        )

    fact.replace_partitions(
        WarehouseView(export.spark, stage_entity)["fact_order_items"], months
    )


def _build_order_mart_rows(
    raw_orders: DataFrame, raw_items: DataFrame, updated_after: Column
) -> DataFrame:
    mart_df = mart_orders(stage(raw_orders), stage(raw_items))
    return mart_df.withColumns(
        {"updated_after": updated_after, "order_month": format_month("order_date")}
    )


def _filter_by_order_ids(raw_df: DataFrame, order_ids: DataFrame) -> DataFrame:
    """Return the unmodified raw rows whose parsed order id is in `order_ids`."""
    join_keys = order_ids.toDF("_order")
    candidates, _ = split_by_bloom_filter(
        raw_df.withColumn("_order", expr(parsing.as_id("order_id"))), join_keys
    )
    return skew_join(candidates, join_keys, "_order", "semi", nulls_match=True).drop(
        "_order"
    )
