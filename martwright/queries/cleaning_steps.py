"""Queries that run each cleaning step in isolation to show its effect. `line_no` identifies the raw source row."""

from pyspark.sql import DataFrame, SparkSession

from martwright.operators import cleaning
from martwright.schema import (
    CUSTOMERS,
    ITEMS,
    LANDED_AT,
    ORDERS,
    PAYMENTS,
    REVIEWS,
    Entity,
)
from martwright.sources.export import Export


def non_empty_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order rows with at least one non-null field."""
    return cleaning.drop_empty_rows(_read_raw_lines(spark, data_dir, ORDERS))


def distinct_payment_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate payment rows, comparing numbers by value and IDs as raw strings."""
    return cleaning.drop_duplicate_rows(_read_raw_lines(spark, data_dir, PAYMENTS))


def items_with_normalized_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return item rows with their three ID columns trimmed and uppercased."""
    return cleaning.normalize_keys(_read_raw_lines(spark, data_dir, ITEMS))


def customers_without_empty_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace empty strings in customer rows with null, preserving whitespace-only strings and missing-value tokens."""
    return cleaning.empty_to_null(
        Export(spark, data_dir).raw(CUSTOMERS).drop(LANDED_AT)
    )


def orders_with_parsed_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the timestamp columns of order rows, identifying them by column name."""
    return cleaning.coerce_timestamps(_read_raw_lines(spark, data_dir, ORDERS))


def payments_with_parsed_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the count and amount columns of payment rows."""
    return cleaning.coerce_numerics(_read_raw_lines(spark, data_dir, PAYMENTS))


def reviews_with_fitted_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return review rows with all strings trimmed and truncated to the refresh job's maximum length."""
    return cleaning.trim_and_truncate(_read_raw_lines(spark, data_dir, REVIEWS))


def customers_cleaned_for_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all of the initial load's cleaning steps to customers; blank IDs become null."""
    return Export(spark, data_dir).staged(CUSTOMERS)


def orders_cleaned_for_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all of the refresh job's cleaning steps to orders; blank IDs become empty strings."""
    return Export(spark, data_dir).tidied(ORDERS)


def _read_raw_lines(spark: SparkSession, data_dir: str, entity: Entity) -> DataFrame:
    return cleaning.missing_to_null(Export(spark, data_dir).raw(entity).drop(LANDED_AT))
