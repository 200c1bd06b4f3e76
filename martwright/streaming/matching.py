"""Incremental matching of streaming order lines to payment lines.

A stream-stream outer join would drop lines older than its watermark, delay the last unmatched orders
until more data arrived, and process all lines of a skewed order in one task. Instead, both feeds are appended
to a log table, and each micro-batch is joined to the other feed's logged lines within the match window. An
unmatched order is flagged as unpaid immediately, and the flag is withdrawn when a payment matches.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter

from martwright.functions.dates import moment
from martwright.operators.cleaning import read_values
from martwright.operators.joins import skew_join
from martwright.operators.keyed import filter_new_keys
from martwright.runtime.scratch import cached
from martwright.schema import LANDED_AT, LINE_NO
from martwright.sources.tables import MergeRule, Store
from martwright.streaming.feeds import create_checkpointed_writer, read_stored_versions

# Match window: how long before and after an order line its payment may arrive.
PAID_BEFORE = timedelta(days=60)
PAID_AFTER = timedelta(days=7)
MATCHES = "order_payment_matches"
LINES = "order_payment_lines"
PAIR_KEY = ["order_line_no", "payment_line_no"]


def read_matches(store: Store) -> DataFrame:
    """Return one row per matched pair of lines, plus one with a null payment per unmatched order line."""
    return store.table(MATCHES).read().filter("NOT withdrawn").drop("withdrawn")


def match_payments(
    raw_orders: DataFrame, raw_payments: DataFrame, store: Store
) -> DataStreamWriter:
    """Return a stream writer that maintains the match table from both feeds, deduplicating redelivered lines.

    Lines are logged only after their matches are stored, so an interrupted batch reprocesses them on retry.
    """
    log_table = store.table(LINES)
    matches_table = store.table(MATCHES)
    columns = ["order_id", LINE_NO, LANDED_AT]
    orders = raw_orders.selectExpr(
        "true AS is_order", *columns, "string(NULL) AS payment_value"
    )
    payments = raw_payments.selectExpr("false AS is_order", *columns, "payment_value")
    lines = read_values(orders.union(payments)).dropna(subset="order_id")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        logged_lines = _filter_to_match_window(
            read_stored_versions(log_table, like=batch), batch
        )
        with cached(
            filter_new_keys(batch.distinct(), logged_lines, ["is_order", LINE_NO])
        ) as new_lines:
            matches_table.merge(
                _build_match_updates(new_lines, logged_lines),
                MergeRule(PAIR_KEY, "withdrawn"),
            )
            log_table.append(new_lines)

    return create_checkpointed_writer(lines, store, matches_table.name).foreachBatch(
        process_batch
    )


def _filter_to_match_window(logged_lines: DataFrame, batch: DataFrame) -> DataFrame:
    """Filter logged lines to the batch's match window, so files outside that time range are skipped."""
    min_landed_at, max_landed_at = batch.agg(F.min(LANDED_AT), F.max(LANDED_AT)).first()
    if min_landed_at is None:
        return logged_lines.limit(0)
    margin = lit(max(PAID_BEFORE, PAID_AFTER))
    return logged_lines.filter(
        col(LANDED_AT).between(
            moment(min_landed_at) - margin, moment(max_landed_at) + margin
        )
    )


def _build_match_updates(new_lines: DataFrame, logged_lines: DataFrame) -> DataFrame:
    """Build the rows to upsert into the match table.

    These are matched pairs involving a new line, unpaid flags for unmatched new orders, and flag withdrawals
    for previously logged orders that match a new payment.
    """
    new_order_matches = _join_orders_to_payments(
        new_lines, logged_lines.unionByName(new_lines)
    )
    paid = new_order_matches.select("order_line_no").distinct()
    unpaid = (
        _select_order_lines(new_lines)
        .join(paid, "order_line_no", "anti")
        .drop("ordered_at")
    )
    active_rows = new_order_matches.unionByName(
        unpaid, allowMissingColumns=True
    ).withColumn("withdrawn", lit(False))
    match_and_withdrawal_expr = """stack(2, payment_line_no, payment_value, false, NULL, NULL, true)
        AS (payment_line_no, payment_value, withdrawn)"""
    return active_rows.unionByName(
        _join_orders_to_payments(logged_lines, new_lines).selectExpr(
            "order_line_no", "order_id", match_and_withdrawal_expr
        )
    )


def _join_orders_to_payments(orders: DataFrame, payments: DataFrame) -> DataFrame:
    payments = payments.filter("NOT is_order").withColumnRenamed(
        LINE_NO, "payment_line_no"
    )
    ordered_at = col("ordered_at")
    return (
        skew_join(payments, _select_order_lines(orders), "order_id", "inner")
        .filter(
            col(LANDED_AT).between(
                ordered_at - lit(PAID_BEFORE), ordered_at + lit(PAID_AFTER)
            )
        )
        .select(*PAIR_KEY, "order_id", "payment_value")
    )


def _select_order_lines(lines: DataFrame) -> DataFrame:
    return lines.filter("is_order").selectExpr(
        f"{LINE_NO} AS order_line_no", "order_id", f"{LANDED_AT} AS ordered_at"
    )
