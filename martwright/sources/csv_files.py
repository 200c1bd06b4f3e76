"""Lossless reading and writing of CSV exports: a single file, or a folder of files that share a header."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    assert_true,
    col,
    expr,
    get,
    length,
    lit,
    monotonically_increasing_id,
    nullif,
    spark_partition_id,
    struct,
    transform,
)
from pyspark.sql.types import StringType, StructField, StructType

from martwright.functions import csv_text
from martwright.operators.cleaning import normalize_column_names, drop_metadata_columns
from martwright.schema import LINE_NO
from martwright.sources.csv_records import read_lines, parse_records

# RFC 4180: quotes inside a quoted value are escaped by doubling; there is no other escape character.
QUOTE_OPTIONS = {"escape": '"', "charToEscapeQuoteEscaping": '"'}
LOSSLESS_WRITE_OPTIONS = {
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    **QUOTE_OPTIONS,
}


class MalformedCsvError(ValueError):
    """Raised when a CSV table has a missing header, mismatched headers or invalid quoting."""


def read_csv(spark: SparkSession, location: str) -> DataFrame:
    """Read CSV as string columns with trimmed, lowercase names, plus a `line_no` that sorts in file order.

    Files are ordered by path length, then path, so part-10 follows part-9. Outside quotes, any mix of LF, CR and
    CRLF terminates records. Short records are padded with nulls. Invalid quoting, records longer than the header
    and mismatched headers raise an error, either here or when the DataFrame is evaluated.

    An initial scan checks for the common case of one record per line. Otherwise, lines are first merged into
    records, which requires a shuffle. Both paths read large files in parallel.
    """
    header = _get_simple_csv_header(read_lines(spark, location))
    return (
        _read_simple_csv(spark, location, header)
        if header
        else _read_records(spark, location)
    )


def write_csv(raw_df: DataFrame, location: str) -> None:
    """Write the source columns unchanged to a new folder of CSV files, ordered by `line_no`."""
    # Break ties by input partition ID so that a heavily duplicated line does not skew the sort.
    sorted_df = (
        raw_df.withColumn("_task", spark_partition_id())
        .orderBy(LINE_NO, "_task")
        .drop("_task")
    )
    drop_metadata_columns(sorted_df).write.csv(
        location, header=True, **LOSSLESS_WRITE_OPTIONS
    )


def _get_simple_csv_header(lines_df: DataFrame) -> list[str] | None:
    """Return the header, or None if Spark's CSV reader would misparse lines, rename columns or skip blank lines."""
    text = col("text")
    non_empty_df = lines_df.select(text).filter(text != "")
    (header,) = non_empty_df.select(get(csv_text.split_records(text), 0)).first() or [
        None
    ]
    if not header or len({name.lower() for name in header if name}) < len(header):
        return None
    is_simple = csv_text.is_single_record(text, len(header)) & text.rlike(
        r"[^\x00-\x20]"
    )
    return header if non_empty_df.filter(~is_simple).isEmpty() else None


def _read_simple_csv(
    spark: SparkSession, location: str, header: list[str]
) -> DataFrame:
    schema = StructType([StructField(name, StringType()) for name in header])
    df = spark.read.csv(
        location, schema, header=True, enforceSchema=False, **QUOTE_OPTIONS
    )
    metadata = df.metadataColumn("_metadata")
    line_no = _build_line_no(
        metadata["file_path"],
        metadata["file_block_start"],
        monotonically_increasing_id(),
    )
    return normalize_column_names(df.withColumn(LINE_NO, line_no))


def _read_records(spark: SparkSession, location: str) -> DataFrame:
    # Split on LF only to preserve carriage returns inside quoted values.
    records_df = parse_records(read_lines(spark, location, lineSep="\n"))
    column_names = transform("values", csv_text.column_name)
    headers = (
        records_df.filter("is_header").groupBy(column_names).agg(F.min("file")).take(2)
    )
    if not headers:
        raise MalformedCsvError(f"No header in {location}")
    for header, file in headers:
        if header is None:
            raise MalformedCsvError(f"Bad quoting in {file}")
    if len(headers) > 1:
        raise MalformedCsvError(
            f"Different headers in {' and '.join(file for _, file in headers)}"
        )

    error_message = expr(
        "IF(values IS NULL, 'Bad quoting in ', 'More values than the header has names in ') || file"
    )
    is_valid = assert_true(array_size("values") <= len(header), error_message).isNull()
    column_indexes = {name: header.index(name) for name in header if name != LINE_NO}
    fields = (
        nullif(get("values", index), lit("")).alias(name)
        for name, index in column_indexes.items()
    )
    line_no = _build_line_no(*map(col, ("file", "block", "line", "position"))).alias(
        LINE_NO
    )
    return records_df.filter("NOT is_header").filter(is_valid).select(*fields, line_no)


def _build_line_no(file_path: Column, *position_cols: Column) -> Column:
    return struct(length(file_path), file_path, *position_cols)
