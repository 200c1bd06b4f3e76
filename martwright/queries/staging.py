"""Queries that load exports into staging tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from martwright.functions.dates import moment
from martwright.operators.cleaning import (
    missing_to_null,
    drop_metadata_columns,
    read_values,
)
from martwright.plans import staging
from martwright.plans.publish import publish_as_csv
from martwright.queries.timeline import MID_2023
from martwright.runtime.scratch import create_scratch_folder
from martwright.schema import (
    ENTITIES,
    GEOLOCATION,
    ITEMS,
    LANDED_AT,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    REVIEWS,
    SELLERS,
    Entity,
)
from martwright.sources.export import Export
from martwright.sources.tables import Store


def load_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all eight tables from CSV into staging, and report the shape of each before and after."""
    return staging.load_staging(
        _export_as_csv(spark, data_dir, *ENTITIES), Store.scratch(spark)
    )


def stage_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the orders staging table, which every order model reads."""
    return _stage_entity(Export(spark, data_dir), ORDERS)


def stage_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the order items, with monetary amounts as exact decimals."""
    return _stage_entity(Export(spark, data_dir), ITEMS)


def stage_order_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the payments. `payment_type` stays a string although its name suggests a monetary amount."""
    return _stage_entity(Export(spark, data_dir), PAYMENTS)


def stage_order_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the reviews from CSV, preserving every character of their comments."""
    return _stage_entity(_export_as_csv(spark, data_dir, REVIEWS), REVIEWS)


def stage_geolocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the geolocation points, with numeric zip prefixes."""
    return _stage_entity(Export(spark, data_dir), GEOLOCATION)


def reviews_read_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all raw reviews from CSV as strings, converting missing-value tokens to null."""
    return drop_metadata_columns(
        missing_to_null(_export_as_csv(spark, data_dir, REVIEWS).raw(REVIEWS))
    )


def stored_item_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys of the stored items without scanning the other columns."""
    return stage_order_items(spark, data_dir).select(*ITEMS.key)


def restage_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products staging table after overwriting an earlier snapshot with the full export."""
    export = Export(spark, data_dir)
    table = Store.scratch(spark).table(PRODUCTS.staging_table)
    for source in (export.at(MID_2023), export):
        table.replace(source.staged(PRODUCTS))
    return table.read()


def append_seller_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a typed log of all seller rows in two batches: the first creates the table and the second appends."""
    sellers_df = read_values(Export(spark, data_dir).raw(SELLERS))
    table = Store.scratch(spark).table("seller_lines")
    in_first_batch = col(LANDED_AT) <= moment(MID_2023)
    for batch_filter in (in_first_batch, ~in_first_batch):
        table.append(sellers_df.filter(batch_filter))
    return table.read()


def _stage_entity(export: Export, entity: Entity) -> DataFrame:
    return Store.scratch(export.spark).save(entity.staging_table, export.staged(entity))


def _export_as_csv(spark: SparkSession, data_dir: str, *entities: Entity) -> Export:
    return publish_as_csv(
        Export(spark, data_dir), create_scratch_folder(spark), entities
    )
