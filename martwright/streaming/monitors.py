"""Streaming aggregations that upsert running feed summaries into tables.

Neither query sets a watermark, so late data is never dropped. Their state therefore grows without bound, and
`get_session` configures the RocksDB state store to hold it.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, count, expr, lit, max_by, size, to_date
from pyspark.sql.streaming import DataStreamWriter

from martwright.functions import parsing
from martwright.functions.amounts import percentage
from martwright.functions.labels import delivery_status
from martwright.operators.cleaning import get_source_columns, read_values
from martwright.quality.raw import missing_cells
from martwright.schema import LANDED_AT, LINE_NO, Kind
from martwright.sources.tables import MergeRule, Store, Table
from martwright.streaming.feeds import BATCH_ID, create_checkpointed_writer


def order_status_table(store: Store) -> Table:
    """Return the table maintained by `track_order_status`, with one row per order."""
    return store.table("order_status")


def track_order_status(raw_orders: DataFrame, store: Store) -> DataStreamWriter:
    """Build a writer that tracks each order's status and delivery outcome from its last line in file order."""
    order_status_df = (
        read_values(raw_orders)
        .dropna(subset="order_id")
        .groupBy("order_id")
        .agg(
            max_by("order_status", LINE_NO).alias("order_status"),
            max_by(delivery_status(), LINE_NO).alias("delivery_status"),
            # Streaming does not support exact distinct counts. The set holds only a few statuses and their spellings.
            size(collect_set("order_status")).alias("statuses_seen"),
            F.min(LANDED_AT).alias("first_landed_at"),
            F.max(LANDED_AT).alias("last_landed_at"),
        )
    )
    return _build_upsert_writer(
        order_status_df, ["order_id"], order_status_table(store), store
    )


def item_quality_table(store: Store) -> Table:
    """Return the table maintained by `monitor_item_quality`, with one row per arrival date."""
    return store.table("item_feed_quality")


def monitor_item_quality(raw_items: DataFrame, store: Store) -> DataStreamWriter:
    """Build a writer for daily metrics on missing keys, missing values and unparseable amounts.

    A day with any missing key gets the status 'FAIL'.
    """
    has_unparseable_amount = " OR ".join(
        f"{parsing.get_unparseable_text(Kind.MONEY, column)} IS NOT NULL"
        for column in ("price", "freight_value")
    )
    total_cells = f"count(*) * {len(get_source_columns(raw_items))}"
    daily_metrics_df = (
        raw_items.groupBy(to_date(LANDED_AT).alias("landed_date"))
        .agg(
            count("*").alias("total_rows"),
            expr(f"count_if({parsing.is_missing('order_id')}) AS null_keys"),
            expr(f"count_if({has_unparseable_amount}) AS unreadable_amounts"),
            percentage(f"sum({missing_cells(raw_items)})", total_cells, places=2).alias(
                "null_pct"
            ),
        )
        .withColumn("status", expr("IF(null_keys > 0, 'FAIL', 'PASS')"))
    )
    return _build_upsert_writer(
        daily_metrics_df, ["landed_date"], item_quality_table(store), store
    )


def _build_upsert_writer(
    agg_df: DataFrame, key: Sequence[str], table: Table, store: Store
) -> DataStreamWriter:
    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.merge(
            batch_df.withColumn(BATCH_ID, lit(batch_id).cast("bigint")),
            MergeRule(key, BATCH_ID),
        )

    return (
        create_checkpointed_writer(agg_df, store, table.name)
        .outputMode("update")
        .foreachBatch(upsert_batch)
    )
