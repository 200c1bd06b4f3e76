"""Extract jobs: quarantine an export's invalid order items, and sample its orders for development."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if

from martwright.operators.cleaning import read_values
from martwright.operators.combine import union_with_label
from martwright.operators.joins import skew_join
from martwright.quality.integrity import with_rejection_reasons
from martwright.runtime.parallel import run_in_parallel
from martwright.schema import (
    ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    REVIEWS,
    SELLERS,
    Entity,
)
from martwright.sources.export import Export
from martwright.sources.tables import Store

# Maps each sampled entity to its row count column in the report.
SAMPLE_COUNT_COLUMNS = {
    ORDERS: "order_rows",
    ITEMS: "item_rows",
    PAYMENTS: "payment_rows",
    REVIEWS: "review_rows",
}
SAMPLE_BUCKETS = 1_000_000


def quarantine_items(export: Export, store: Store) -> DataFrame:
    """Save accepted items as typed rows and rejected items as raw rows with reasons; return the rejected rows."""
    parents = (
        read_values(export.raw(entity)) for entity in (ORDERS, PRODUCTS, SELLERS)
    )
    items = with_rejection_reasons(export.raw(ITEMS), *parents)
    store.save(
        "accepted_order_items",
        read_values(items.filter("reasons = ''").drop("reasons").distinct()),
    )
    return store.save("rejected_order_items", items.filter("reasons <> ''").distinct())


def sample_orders(export: Export, staging: Store, fraction: float = 0.05) -> DataFrame:
    """Stage a deterministic sample of orders with all their child rows, and return row counts per order.

    Sampling depends only on the hash of the order id, so each table is filtered at the scan, before any shuffle.
    Only the sampled child rows are joined to the sampled orders, to drop orphans.
    """
    in_sample = f"order_id IS NOT NULL AND pmod(xxhash64(order_id), {SAMPLE_BUCKETS}) < {round(fraction * SAMPLE_BUCKETS)}"
    orders = staging.save(ORDERS.staging_table, export.staged(ORDERS).filter(in_sample))

    def sample_entity(entity: Entity) -> DataFrame:
        if entity == ORDERS:
            return orders
        child_df = skew_join(
            export.staged(entity).filter(in_sample),
            orders.select("order_id").distinct(),
            "order_id",
            "semi",
        )
        return staging.save(entity.staging_table, child_df)

    samples = zip(
        SAMPLE_COUNT_COLUMNS.values(),
        run_in_parallel(export.spark, sample_entity, SAMPLE_COUNT_COLUMNS),
    )
    labeled_df = union_with_label(
        {measure: df.select("order_id") for measure, df in samples}, "measure"
    )
    return labeled_df.groupBy("order_id").agg(
        *(
            count_if(col("measure") == measure).alias(measure)
            for measure in SAMPLE_COUNT_COLUMNS.values()
        )
    )
