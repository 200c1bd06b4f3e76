"""Data quality reports for the raw, staging and warehouse layers."""

from pyspark.sql import DataFrame, SparkSession

from martwright.operators.cleaning import missing_to_null, read_values
from martwright.operators.combine import union_with_label
from martwright.plans.extracts import quarantine_items
from martwright.plans.grading import grade_export
from martwright.plans.staging import load_staging
from martwright.plans.warehouse import CHECK_COLUMNS, check_min_row_counts
from martwright.quality import integrity, places, raw, reconciliation, timing
from martwright.queries.inputs import (
    current,
    measure_raw_tables,
    measure_staged_tables,
    get_warehouse_view,
)
from martwright.queries.refresh import STAGING_TABLES, recorded_state
from martwright.runtime.literals import create_local_dataframe
from martwright.runtime.parallel import run_in_parallel
from martwright.schema import (
    CUSTOMERS,
    ENTITIES,
    GEOLOCATION,
    ITEMS,
    LANDED_AT,
    LINE_NO,
    ORDERS,
    PAYMENTS,
    REVIEWS,
    SELLERS,
)
from martwright.sources.export import Export
from martwright.sources.tables import Store


def raw_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each raw table for null keys, duplicate keys and missing values, and report an overall status."""
    return grade_export(Export(spark, data_dir), Store.scratch(spark)).tables


def raw_quality_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the failures and warnings that determine the export's overall status."""
    return grade_export(Export(spark, data_dir), Store.scratch(spark)).issues


def raw_table_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the shape (rows and columns) of each raw table."""
    return measure_raw_tables(spark, data_dir, lambda df, _: raw.table_shape(df))


def raw_missing_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows with a null key in each raw table; a nonzero count is a failure."""
    return _grade_raw_tables(spark, data_dir).select(
        "table_name", "null_keys", "null_key_status"
    )


def raw_repeated_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows that duplicate an earlier key in each raw table; a nonzero count is a warning."""
    return _grade_raw_tables(spark, data_dir).select(
        "table_name", "duplicate_keys", "duplicate_status"
    )


def raw_missing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of missing values in each raw table."""
    return measure_raw_tables(spark, data_dir, lambda df, _: raw.missing_rate(df))


def raw_column_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per raw column, omitting columns that have none."""
    return measure_raw_tables(
        spark, data_dir, lambda df, _: raw.column_nulls(missing_to_null(df))
    )


def raw_key_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the uniqueness of each raw table's first column as a candidate key."""
    return measure_raw_tables(
        spark,
        data_dir,
        lambda df, entity: raw.key_uniqueness(df, raw.CHECKED_KEYS[entity]),
    )


def customer_key_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether `customer_id` is a unique key of the raw customer table."""
    return raw.key_uniqueness(Export(spark, data_dir).raw(CUSTOMERS), "customer_id")


def cleaning_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the unparsable timestamp and numeric values in each raw column that staging would convert to null."""
    return measure_raw_tables(spark, data_dir, lambda df, _: raw.parsing_losses(df))


def quarantine_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split item rows into accepted and rejected, and return the rejected rows with all their rejection reasons."""
    rejected = quarantine_items(Export(spark, data_dir), Store.scratch(spark))
    return read_values(rejected.select(LINE_NO, "order_id", "reasons"))


def staged_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each table after staging."""
    return measure_staged_tables(
        spark, data_dir, lambda df, _: df.selectExpr("count(*) AS row_count")
    )


def staged_column_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report staged columns that contain nulls, whether from missing or unparsable values."""
    return measure_staged_tables(spark, data_dir, lambda df, _: raw.column_nulls(df))


def staging_row_floors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each newly staged table has at least as many rows as its last logged load wrote."""
    staging = Store.scratch(spark)
    load_staging(Export(spark, data_dir), staging)
    state = recorded_state(spark, data_dir)
    last_loads = {name: state.last_load(name) for name in STAGING_TABLES}
    min_row_counts = {
        name: load.rows_last_loaded if load else 0 for name, load in last_loads.items()
    }
    return create_local_dataframe(
        spark, check_min_row_counts(staging, min_row_counts), CHECK_COLUMNS
    )


def orphan_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphaned staged rows, whose warehouse join key has no matching parent row."""
    staged = run_in_parallel(spark, Export(spark, data_dir).staged, ENTITIES)
    return integrity.build_orphan_report(dict(zip(ENTITIES, staged)))


def grain_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate keys that remain after staging and cause join fan-out in the marts."""
    keyed_entities = [entity for entity in ENTITIES if entity.key]
    return measure_staged_tables(
        spark, data_dir, integrity.grain_violations, keyed_entities
    )


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile monthly revenue across the fact table and three marts to detect rows dropped or duplicated by joins."""
    tables = get_warehouse_view(spark, data_dir)
    tables.share_inputs(
        "mart_orders", "fact_order_items", "mart_product", "mart_seller"
    )
    return reconciliation.reconcile_monthly_revenue(
        tables["mart_orders"],
        tables["fact_order_items"],
        tables.product_months(),
        tables["mart_seller"],
    )


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose deduplicated payment total differs from their item total."""
    return reconciliation.find_payment_mismatches(
        *current(spark, data_dir, ORDERS, ITEMS, PAYMENTS)
    )


def payment_mart_overcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly overcount in the payment mart caused by duplicate rows and multiple reviews per order."""
    mart = get_warehouse_view(spark, data_dir)["mart_payments"]
    return reconciliation.compute_payment_overcount(
        mart, *current(spark, data_dir, ORDERS, PAYMENTS)
    )


def order_timeline_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find current orders whose timestamps and status are inconsistent with each other or with their reviews."""
    return timing.find_timeline_violations(*current(spark, data_dir, ORDERS, REVIEWS))


def arrival_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the days from purchase to row arrival for each table, to size the refresh lookback window."""
    export = Export(spark, data_dir)
    tables = {
        entity.raw_table: export.raw(entity)
        for entity in ENTITIES
        if "order_id" in entity.fields
    }
    arrivals = union_with_label(
        {
            name: read_values(df.select("order_id", LANDED_AT))
            for name, df in tables.items()
        }
    )
    return timing.compute_arrival_lags(arrivals, export.current(ORDERS))


def geolocation_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find points that have invalid coordinates or lie over 50 km from the median point of their zip prefix."""
    return places.find_location_outliers(Export(spark, data_dir).staged(GEOLOCATION))


def city_name_consolidation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map city spellings that differ only in case, accents or surrounding whitespace to one canonical name."""
    return places.canonicalize_cities(
        *map(Export(spark, data_dir).staged, (CUSTOMERS, SELLERS))
    )


def _grade_raw_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return measure_raw_tables(
        spark,
        data_dir,
        lambda df, entity: raw.grade_table(df, raw.CHECKED_KEYS[entity]),
    )
