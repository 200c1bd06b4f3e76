"""Splittable parsing of CSV files whose quoted values may contain line breaks.

Spark's multiline reader uses one task per file and tolerates invalid quoting, so this module reads lines instead. A
line with an odd number of quotes *flips* the state between unquoted and quoted, so the number of preceding flips
identifies a line's record. Flips are counted per split, then accumulated using one summary row per split.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)

from martwright.functions import csv_text
from martwright.runtime.scratch import materialize

# A file block can hold millions of short lines, too many to sort in one task, so it is split into chunks.
LINES_PER_CHUNK = 4096
SPLIT_KEY = ["file", "block", "stretch"]
LINE_KEY = ["file", "block", "line"]


def read_lines(spark: SparkSession, location: str, **options: str) -> DataFrame:
    """Read each line's `text`, `file`, `block` offset and a `line` number that increases within the block."""
    return spark.read.text(location, **options).selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS block",
        "monotonically_increasing_id() AS line",
        "value AS text",
    )


def parse_records(lines_df: DataFrame) -> DataFrame:
    """Return one row per record with its first line, `position` in that line, `is_header` and unquoted `values`.

    Records with invalid quoting have null `values`. If a quote makes record boundaries ambiguous, the file
    yields only a header row with null `values`.
    """
    quote_parity = expr(
        """(octet_length(text) - octet_length(replace(text, '"'))) % 2"""
    )
    lines_df = lines_df.withColumn("stretch", expr(f"line DIV {LINES_PER_CHUNK}"))
    window = (
        Window.partitionBy(*SPLIT_KEY)
        .orderBy("line")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    counts_df = lines_df.withColumn("flips", quote_parity).withColumn(
        "flips_before", F.sum("flips").over(window) - col("flips")
    )
    lines_df = materialize(counts_df)
    splits_df = materialize(_compute_split_context(lines_df))

    joined_df = lines_df.join(
        splits_df.filter("NOT badly_quoted"), SPLIT_KEY
    ).selectExpr(
        *LINE_KEY,
        "text",
        "flips",
        "flips_before + flips_in_earlier_splits AS flips_before",
        "struct(block, line) = header_place AS starts_file",
    )
    is_single_line = expr("flips = 0 AND flips_before % 2 = 0")
    single_line_df = joined_df.filter(is_single_line).select(
        *LINE_KEY, "starts_file", "text"
    )
    record_text_df = single_line_df.union(
        _merge_multiline_records(joined_df.filter(~is_single_line))
    )

    records = coalesce(csv_text.split_records(col("text")), array(lit(None)))
    parsed_df = record_text_df.select(
        *LINE_KEY, "starts_file", posexplode(records).alias("position", "values")
    )
    malformed_df = (
        splits_df.filter("badly_quoted")
        .selectExpr("file", "true AS is_header")
        .distinct()
    )
    return parsed_df.selectExpr(
        *LINE_KEY, "position", "starts_file AND position = 0 AS is_header", "values"
    ).unionByName(malformed_df, allowMissingColumns=True)


def _compute_split_context(lines_df: DataFrame) -> DataFrame:
    """Compute each split's preceding flip count, plus its file's header position and `badly_quoted` flag.

    Lines that flip the quote state are validated before merging, so a stray quote cannot combine unrelated lines.
    """
    text = col("text")
    quote = lit('"')
    is_even = expr("flips_before % 2 = 0")
    valid_open, valid_close = (
        csv_text.has_valid_quoting(concat(*parts))
        for parts in ((text, quote), (quote, text))
    )
    when_balanced = when(col("flips") == 0, True)
    summary_df = lines_df.groupBy(*SPLIT_KEY).agg(
        F.sum("flips").alias("flips"),
        expr(r"min(line) FILTER (WHERE btrim(text, '\r') <> '') AS line"),
        bool_and(when_balanced.when(is_even, valid_open).otherwise(valid_close)).alias(
            "sound_from_outside"
        ),
        bool_and(when_balanced.when(is_even, valid_close).otherwise(valid_open)).alias(
            "sound_from_inside"
        ),
    )
    preceding_flips = "sum(flips) OVER (PARTITION BY file ORDER BY block, stretch) - flips AS flips_in_earlier_splits"
    is_valid = (
        "IF(flips_in_earlier_splits % 2 = 0, sound_from_outside, sound_from_inside)"
    )
    file_window = "OVER (PARTITION BY file)"
    return summary_df.selectExpr("*", preceding_flips).selectExpr(
        *SPLIT_KEY,
        "flips_in_earlier_splits",
        f"min(IF(line IS NULL, NULL, struct(block, line))) {file_window} AS header_place",
        f"sum(flips) {file_window} % 2 = 1 OR NOT bool_and({is_valid}) {file_window} AS badly_quoted",
    )


def _merge_multiline_records(lines_df: DataFrame) -> DataFrame:
    """Concatenate the lines of each multiline record into one row, keyed by its first line."""
    parts = sort_array(
        collect_list(struct("block", "line", "starts_file", "text"))
    ).alias("parts")
    records_df = lines_df.groupBy("file", expr("flips_before DIV 2")).agg(parts)
    first_line_fields = (
        f"parts[0].{name}" for name in ("block", "line", "starts_file")
    )
    return records_df.selectExpr(
        "file", *first_line_fields, r"array_join(parts.text, '\n')"
    )
