"""Partitioning strategies for order-level joins and aggregations. The choice does not affect results."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from martwright.operators.joins import FANOUT_THRESHOLD, has_hot_key, skew_join
from martwright.runtime.parallel import run_in_parallel
from martwright.schema import CUSTOMERS, ITEMS, ORDERS, PRODUCTS, SELLERS, Entity

# A single task can comfortably process this many rows for one key.
MAX_ROWS_PER_TASK = 250_000
# Duplicate products and sellers are checked too, because they fan out an order's items.
_HOT_KEY_THRESHOLDS = (
    (ORDERS, "order_id", MAX_ROWS_PER_TASK),
    (ITEMS, "order_id", MAX_ROWS_PER_TASK),
    (CUSTOMERS, "customer_id", MAX_ROWS_PER_TASK),
    (PRODUCTS, "product_id", FANOUT_THRESHOLD),
    (SELLERS, "seller_id", FANOUT_THRESHOLD),
)


@dataclass(frozen=True)
class Layout:
    """Shuffle strategy for aggregations and joins.

    With `hot_keys`, each aggregation and join has its own shuffle, which partially aggregates or splits skewed keys.
    Otherwise, each table is repartitioned once, and later aggregations and joins reuse that partitioning.
    """

    hot_keys: bool

    @classmethod
    def of(
        cls, spark: SparkSession, read_entity: Callable[[Entity], DataFrame | None]
    ) -> "Layout":
        """Choose a layout by checking for hot keys. `read_entity` returns typed rows, or None for a missing table."""

        def is_skewed(entity: Entity, key: str, threshold: int) -> bool:
            df = read_entity(entity)
            return (
                df is not None and key in df.columns and has_hot_key(df, key, threshold)
            )

        return cls(
            any(
                run_in_parallel(
                    spark, lambda check: is_skewed(*check), _HOT_KEY_THRESHOLDS
                )
            )
        )

    def gather(self, df: DataFrame, key: str) -> DataFrame:
        """Repartition by `key` for downstream aggregations and joins, unless there are hot keys."""
        return df if self.hot_keys else df.repartition(key)

    def join(
        self, left: DataFrame, right: DataFrame, key: str, how: str = "left"
    ) -> DataFrame:
        """Equi-join on `key`. Null keys never match, and the output column order is unspecified."""
        return (
            skew_join(left, right, key, how)
            if self.hot_keys
            else left.join(right, key, how)
        )


SKEW_SAFE_LAYOUT = Layout(hot_keys=True)
