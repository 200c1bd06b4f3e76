"""Reconciliation checks: compare totals across tables and find the rows and updates that insert-only loads miss."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    when,
)

from martwright.functions.amounts import (
    TOTAL_TYPE,
    coalesce_zero,
    safe_divide,
    total,
    sum_or_zero,
)
from martwright.functions.dates import format_month, order_month
from martwright.models.catalog import AMOUNT_COLUMNS
from martwright.models.intermediate import aggregate_payments_by_order
from martwright.models.marts import aggregate_revenue_by_order
from martwright.operators.cleaning import with_row_digest
from martwright.operators.combine import union_with_label
from martwright.operators.keyed import filter_new_keys
from martwright.schema import ITEMS, LINE_NO, ROW_DIGEST


def compute_control_totals(
    table_name: str, df: DataFrame
) -> tuple[int, Decimal | None]:
    """Return a table's row count and the sum of its amount column, if it has one."""
    return tuple(
        df.agg(count("*"), total(AMOUNT_COLUMNS.get(table_name, lit(None)))).first()
    )


def reconcile_monthly_revenue(
    orders: DataFrame, fact: DataFrame, products: DataFrame, sellers: DataFrame
) -> DataFrame:
    """Compare monthly revenue across the order mart, the fact table, the product mart and the seller mart.

    The totals diverge when items have no matching order, or when duplicate keys cause join fan-out.
    """
    amounts = {
        "orders_revenue": orders.select(format_month("order_date"), "total_revenue"),
        "fact_revenue": fact.select("order_month", "item_total"),
        "product_revenue": products.select("order_month", "total_revenue"),
        "seller_revenue": sellers.select("order_month", "total_gmv"),
    }
    return (
        union_with_label(
            {name: df.toDF("order_month", "amount") for name, df in amounts.items()},
            "source",
        )
        .groupBy("order_month")
        .agg(
            *(
                sum_or_zero(expr(f"IF(source = '{name}', amount, NULL)")).alias(name)
                for name in amounts
            )
        )
        .withColumn("agrees", least(*amounts) == greatest(*amounts))
    )


def find_payment_mismatches(
    orders: DataFrame, items: DataFrame, payments: DataFrame
) -> DataFrame:
    """Return the current orders whose payment total differs from their item total, with the type of mismatch."""
    paid_totals = payments.groupBy("order_id").agg(
        count("*").alias("payment_rows"), total("payment_value").alias("paid")
    )
    return (
        orders.select("order_id")
        .join(aggregate_revenue_by_order(items), "order_id", "left")
        .join(paid_totals, "order_id", "left")
        .withColumns(
            {"billed": coalesce_zero("revenue"), "paid": coalesce_zero("paid")}
        )
        .filter("paid <> billed")
        .selectExpr(
            "order_id",
            "billed",
            "paid",
            f"CAST(paid - billed AS {TOTAL_TYPE}) AS difference",
            """CASE WHEN payment_rows IS NULL THEN 'no_payment'
                    WHEN item_rows IS NULL THEN 'no_items'
                    WHEN paid > billed THEN 'overpaid'
                    ELSE 'underpaid' END AS finding""",
        )
    )


def find_skipped_rows(
    cleaned_df: DataFrame, existing_df: DataFrame, time_column: str
) -> DataFrame:
    """Return the distinct export rows that a timestamp-based load skipped, labeled 'undated' or 'late'."""
    skipped_df = filter_new_keys(cleaned_df, existing_df, cleaned_df.columns).distinct()
    return skipped_df.withColumn(
        "reason", when(col(time_column).isNull(), "undated").otherwise("late")
    )


def find_amount_corrections(item_lines: DataFrame) -> DataFrame:
    """Return the items whose last line differs in price or freight from the first, which a key-based load keeps."""
    return (
        item_lines.dropna(subset=list(ITEMS.key))
        .groupBy(*ITEMS.key)
        .agg(
            min_by("price", LINE_NO).alias("first_price"),
            max_by("price", LINE_NO).alias("last_price"),
            min_by("freight_value", LINE_NO).alias("first_freight"),
            max_by("freight_value", LINE_NO).alias("last_freight"),
        )
        .filter("NOT (first_price <=> last_price AND first_freight <=> last_freight)")
        .withColumn(
            "revenue_change",
            expr(
                "coalesce(last_price + last_freight, 0) - coalesce(first_price + first_freight, 0)"
            ).cast(TOTAL_TYPE),
        )
    )


def find_stale_months(existing_fact: DataFrame, rebuilt_fact: DataFrame) -> DataFrame:
    """Return the months in which two fact table builds differ, with the row and revenue changes a backfill would make.

    Rows are compared by a digest of all their columns to avoid shuffling the ids.
    """
    combined_df = existing_fact.withColumn("surplus", lit(-1)).unionByName(
        rebuilt_fact.withColumn("surplus", lit(1))
    )
    return (
        with_row_digest(combined_df, rebuilt_fact.columns)
        .groupBy("order_month", "item_total", ROW_DIGEST)
        .agg(F.sum("surplus").alias("surplus"))
        .filter("surplus <> 0")
        .groupBy("order_month")
        .agg(
            expr("sum(greatest(surplus, 0)) AS rows_to_add"),
            expr("sum(greatest(-surplus, 0)) AS rows_to_remove"),
            sum_or_zero(expr("surplus * item_total")).alias("revenue_change"),
        )
    )


def compute_payment_overcount(
    payment_mart: DataFrame, orders: DataFrame, payments: DataFrame
) -> DataFrame:
    """Compare the payment mart's monthly paid total with the sum of current payments for current orders."""
    actual_payments = (
        aggregate_payments_by_order(payments)
        .join(orders, "order_id")
        .select(order_month(), "paid")
    )
    return (
        payment_mart.select("order_month", "total_paid")
        .unionByName(actual_payments, allowMissingColumns=True)
        .groupBy("order_month")
        .agg(
            sum_or_zero("total_paid").alias("reported_paid"),
            sum_or_zero("paid").alias("actually_paid"),
        )
        .withColumn(
            "overcount", safe_divide("reported_paid - actually_paid", "actually_paid")
        )
    )
