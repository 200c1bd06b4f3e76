"""Catalog of warehouse tables, their dependencies and their expected row counts."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import cache
from inspect import signature

from pyspark.sql import DataFrame, SparkSession

from martwright.models import intermediate, marts
from martwright.models.layout import SKEW_SAFE_LAYOUT, Layout
from martwright.operators.cleaning import read_values
from martwright.runtime.parallel import run_in_parallel
from martwright.runtime.scratch import materialize
from martwright.schema import ENTITIES, Entity
from martwright.sources.export import Export
from martwright.sources.partitions import COMPRESSION


@dataclass(frozen=True)
class Model:
    """A warehouse table, defined by applying `build` to the tables named in `inputs`."""

    build: Callable[..., DataFrame]
    inputs: tuple[str, ...]

    def apply(
        self, tables: Iterable[DataFrame], layout: Callable[[], Layout]
    ) -> DataFrame:
        """Build the model from its input `tables`. The layout is computed only if `build` accepts one."""
        if "layout" in signature(self.build).parameters:
            return self.build(*tables, layout=layout())
        return self.build(*tables)


MODELS = {
    "int_customers_geo": Model(
        intermediate.int_customers_geo, ("stg_customers", "stg_geolocation")
    ),
    "int_orders_enriched": Model(intermediate.int_orders_enriched, ("stg_orders",)),
    "int_order_items_enriched": Model(
        intermediate.int_order_items_enriched,
        ("stg_order_items", "stg_products", "stg_sellers"),
    ),
    "int_payments_reviews": Model(
        intermediate.int_payments_reviews,
        ("stg_orders", "stg_order_payments", "stg_order_reviews"),
    ),
    "fact_order_items": Model(
        marts.fact_order_items,
        ("int_order_items_enriched", "int_orders_enriched", "int_payments_reviews"),
    ),
    "mart_orders": Model(marts.mart_orders, ("stg_orders", "stg_order_items")),
    "mart_customer": Model(
        marts.mart_customer,
        ("int_customers_geo", "int_orders_enriched", "int_order_items_enriched"),
    ),
    "mart_delivery_reviews": Model(
        marts.mart_delivery_reviews, ("int_orders_enriched", "int_payments_reviews")
    ),
    "mart_payments": Model(
        marts.mart_payments, ("int_payments_reviews", "int_orders_enriched")
    ),
    "mart_product": Model(
        marts.mart_product, ("int_order_items_enriched", "int_orders_enriched")
    ),
    "mart_seller": Model(
        marts.mart_seller, ("int_order_items_enriched", "int_orders_enriched")
    ),
}

# Minimum row count expected from a healthy build for each table used by dashboards.
MIN_ROW_COUNTS = {
    "mart_orders": 90_000,
    "fact_order_items": 100_000,
    "mart_customer": 90_000,
    "mart_delivery_reviews": 10_000,
    "mart_payments": 100_000,
    "mart_product": 30_000,
    "mart_seller": 3_000,
}

# The column whose sum serves as a table's control total.
AMOUNT_COLUMNS = {
    "stg_order_payments": "payment_value",
    "int_order_items_enriched": "item_total",
    "int_payments_reviews": "total_paid",
    "mart_orders": "total_revenue",
    "fact_order_items": "item_total",
    "mart_customer": "lifetime_value",
    "mart_payments": "total_paid",
    "mart_product": "total_revenue",
    "mart_seller": "total_gmv",
}

_STAGING_ENTITIES = {entity.staging_table: entity for entity in ENTITIES}
# When built on their own, tables that use only the review columns of int_payments_reviews can skip payments.
_ALL_MODELS = MODELS | {
    "review_summaries": Model(
        intermediate.review_summaries, ("stg_orders", "stg_order_reviews")
    ),
    "fact_order_items": Model(
        marts.fact_order_items,
        ("int_order_items_enriched", "int_orders_enriched", "review_summaries"),
    ),
    "mart_delivery_reviews": Model(
        marts.mart_delivery_reviews, ("int_orders_enriched", "review_summaries")
    ),
}


class WarehouseView(dict[str, DataFrame]):
    """Staging and warehouse tables keyed by name, built lazily from each entity's `staged` DataFrame."""

    def __init__(
        self,
        spark: SparkSession,
        staged: Callable[[Entity], DataFrame],
        layout: Callable[[], Layout] = lambda: SKEW_SAFE_LAYOUT,
    ):
        super().__init__()
        self._spark = spark
        self._staged = staged
        self._layout = cache(layout)

    @classmethod
    def of(cls, export: Export) -> "WarehouseView":
        """Create a view over an export, choosing the layout based on its key skew."""

        def read_entity(entity: Entity) -> DataFrame | None:
            return read_values(export.raw(entity)) if export.has(entity) else None

        return cls(
            export.spark, export.staged, lambda: Layout.of(export.spark, read_entity)
        )

    def __missing__(self, name: str) -> DataFrame:
        if model := _ALL_MODELS.get(name):
            self[name] = model.apply(
                run_in_parallel(self._spark, self.__getitem__, model.inputs),
                self._layout,
            )
        else:
            self[name] = self._staged(_STAGING_ENTITIES[name])
        return self[name]

    def share_inputs(self, *names: str) -> None:
        """Materialize the dependencies shared by the named tables so that each is computed only once."""
        ref_counts: dict[str, int] = {}

        def count_references(name: str) -> None:
            if name in self:
                return
            if name not in ref_counts and name in _ALL_MODELS:
                for table in _ALL_MODELS[name].inputs:
                    count_references(table)
            ref_counts[name] = ref_counts.get(name, 0) + 1

        for name in names:
            count_references(name)
        for name, count in ref_counts.items():
            # Single-input models have no joins and are cheaper to recompute.
            if count > 1 and (
                name not in _ALL_MODELS or len(_ALL_MODELS[name].inputs) > 1
            ):
                self[name] = materialize(self[name], COMPRESSION)

    def product_months(self) -> DataFrame:
        """Return `mart_product` without `revenue_rank`, avoiding the cost of ranking for reports that do not use it."""
        if "mart_product" in self:
            return self["mart_product"].drop("revenue_rank")
        return marts.product_months(
            *map(self.__getitem__, MODELS["mart_product"].inputs), self._layout()
        )
