"""Queries over CSV files sent by shops. Each file is parsed with its own header; malformed files don't fail a query."""

from pyspark.sql import DataFrame, SparkSession

from martwright.operators.cleaning import missing_to_null
from martwright.plans.intake import ingest_files
from martwright.quality import files
from martwright.schema import ITEMS, REVIEWS
from martwright.sources.inbox import parse_files, read_inbox_table
from martwright.sources.tables import Store


def profile_csv_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the shape and column names of each CSV file, or flag it as malformed."""
    return files.profile_files(parse_files(read_inbox_table(spark, data_dir)))


def inbox_column_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each raw header name alongside the trimmed, lowercased name used for matching."""
    return files.explode_headers(parse_files(read_inbox_table(spark, data_dir)))


def csv_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift in item and review file headers relative to the staging schema."""
    return files.detect_header_drift(
        parse_files(read_inbox_table(spark, data_dir)), [ITEMS, REVIEWS]
    )


def type_columns_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each column's type from its name and count the values that parse as that type."""
    return files.count_parsable_values(parse_files(read_inbox_table(spark, data_dir)))


def scan_csv_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all review files into one table and return it. Malformed files are listed in a quarantine table."""
    store = Store.scratch(spark)
    reviews = store.table("inbox_order_reviews")
    quarantine = store.table("broken_order_reviews_files")
    ingest_files(
        read_inbox_table(spark, data_dir), REVIEWS, missing_to_null, reviews, quarantine
    )
    return reviews.read()
