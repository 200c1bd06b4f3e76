"""Build the warehouse from stored staging tables and validate the resulting tables."""

import logging
from collections.abc import Mapping
from contextlib import ExitStack
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from martwright.models.catalog import MODELS, MIN_ROW_COUNTS, Model
from martwright.models.layout import SKEW_SAFE_LAYOUT, Layout
from martwright.operators.joins import can_broadcast
from martwright.runtime.literals import create_local_dataframe
from martwright.runtime.parallel import run_in_parallel, started_together
from martwright.runtime.scratch import cached
from martwright.schema import ORDERS
from martwright.sources.tables import Store

log = logging.getLogger(__name__)

# The tables in each stage are planned concurrently, then written in the order listed.
BUILD_STAGES = (
    (
        "int_customers_geo",
        "int_orders_enriched",
        "int_order_items_enriched",
        "int_payments_reviews",
    ),
    (
        "fact_order_items",
        "mart_orders",
        "mart_customer",
        "mart_delivery_reviews",
        "mart_payments",
        "mart_product",
        "mart_seller",
    ),
)
# The fact table and the marts all group and join these tables on order_id.
ORDER_PARTITIONED_TABLES = (
    "int_orders_enriched",
    "int_order_items_enriched",
    "int_payments_reviews",
)

OUTCOME_COLUMNS = "table_name string, outcome string, error string"
CHECK_COLUMNS = "table_name string, row_count bigint, min_rows bigint, status string"


class TableOutcome(NamedTuple):
    """Whether a table was 'built', 'failed' with an error, or was 'skipped' after another one failed."""

    table_name: str
    outcome: str
    error: str | None = None


class RowCountCheck(NamedTuple):
    """The result of a row count check: 'PASS', 'WARN' if below the minimum, or 'ERROR' if the table cannot be read."""

    table_name: str
    row_count: int | None
    min_rows: int
    status: str


@dataclass(frozen=True)
class Build:
    """The result of a build. `validation` holds the row count checks, each with the overall verdict."""

    outcomes: list[TableOutcome]
    validation: DataFrame
    verdict: str


def build_warehouse(
    staging: Store,
    warehouse: Store,
    models: Mapping[str, Model] = MODELS,
    floors: Mapping[str, int] = MIN_ROW_COUNTS,
) -> Build:
    """Overwrite all warehouse tables, then check their row counts, even after a failure.

    A failed table and all later tables keep their existing rows, and a rerun completes the warehouse. The
    outcomes and checks are saved to the build_outcomes and build_validation tables.
    """
    with ExitStack() as cache_stack:
        outcomes = _build_tables(staging, warehouse, models, cache_stack)
    checks = check_min_row_counts(warehouse, floors)
    if any(table.outcome == "failed" for table in outcomes):
        verdict = "FAILED"
    elif all(check.status == "PASS" for check in checks):
        verdict = "ALL PASSED"
    else:
        verdict = "COMPLETED WITH WARNINGS"
    log.info("Warehouse build: %s", verdict)

    _, validation = warehouse.save_reports(
        build_outcomes=create_local_dataframe(
            warehouse.spark, outcomes, OUTCOME_COLUMNS
        ),
        build_validation=create_local_dataframe(
            warehouse.spark, checks, CHECK_COLUMNS
        ).withColumn("verdict", lit(verdict)),
    )
    return Build(outcomes, validation, verdict)


def check_min_row_counts(
    store: Store, floors: Mapping[str, int]
) -> list[RowCountCheck]:
    """Check each table named in `floors` against its minimum row count."""

    def check_table(name: str) -> RowCountCheck:
        table = store.table(name)
        try:
            if table.exists():
                row_count = table.read().count()
                return RowCountCheck(
                    name,
                    row_count,
                    floors[name],
                    "PASS" if row_count >= floors[name] else "WARN",
                )
        except Exception:
            log.exception("%s cannot be read", name)
        return RowCountCheck(name, None, floors[name], "ERROR")

    return run_in_parallel(store.spark, check_table, floors)


def _build_tables(
    staging: Store,
    warehouse: Store,
    models: Mapping[str, Model],
    cache_stack: ExitStack,
) -> list[TableOutcome]:
    """Build all tables. Large tables without hot keys are repartitioned by order_id once and cached for reuse."""
    repartitioned: dict[str, DataFrame] = {}

    @cache
    def read_table(name: str) -> DataFrame:
        return (warehouse if name in models else staging).table(name).read()

    def repartition_and_cache(df: DataFrame) -> DataFrame:
        return cache_stack.enter_context(cached(layout.gather(df, "order_id")))

    def plan_table(name: str) -> DataFrame:
        inputs = [
            repartitioned[table] if table in repartitioned else read_table(table)
            for table in models[name].inputs
        ]
        df = models[name].apply(inputs, lambda: layout)
        if repartitioned and name in ORDER_PARTITIONED_TABLES:
            # A single-input model has no joins, so it preserves the partitioning of its input.
            df = repartitioned[name] = (
                repartition_and_cache(df) if len(inputs) > 1 else df
            )
        return df

    try:
        layout = Layout.of(
            staging.spark, lambda entity: read_table(entity.staging_table)
        )
        if not layout.hot_keys and not can_broadcast(read_table(ORDERS.staging_table)):
            repartitioned[ORDERS.staging_table] = repartition_and_cache(
                read_table(ORDERS.staging_table)
            )
    except Exception as error:
        # The failure is reported later, when a model that depends on the unreadable table is built.
        log.warning("The keys in staging cannot be counted: %s", error)
        layout = SKEW_SAFE_LAYOUT

    outcomes = {
        name: TableOutcome(name, "skipped")
        for build_stage in BUILD_STAGES
        for name in build_stage
    }
    for build_stage in BUILD_STAGES:
        with started_together(warehouse.spark, plan_table, build_stage) as futures:
            for name, future in zip(build_stage, futures):
                try:
                    row_count = warehouse.table(name).replace(future.result())
                except Exception as error:
                    log.error("Building %s failed: %s", name, error)
                    return list(
                        (
                            outcomes | {name: TableOutcome(name, "failed", str(error))}
                        ).values()
                    )
                log.info("Built %s with %d rows", name, row_count)
                outcomes[name] = TableOutcome(name, "built")
    return list(outcomes.values())
