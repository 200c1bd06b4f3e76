"""Pre-load CSV profiling. All public functions except `profile_csv_folder` take the output of `parse_files`."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, when

from martwright.functions import csv_text, parsing
from martwright.runtime.literals import create_local_dataframe
from martwright.runtime.paths import child, has_data, list_visible_names
from martwright.schema import (
    ID_FIELDS,
    MONEY_KEYWORDS,
    TEXT_OVERRIDE_FIELDS,
    TIME_KEYWORDS,
    Entity,
    Kind,
)
from martwright.sources.csv_records import read_lines, parse_records
from martwright.sources.inbox import is_entity_file

# Field kinds that can be inferred from a column name alone.
KINDS_BY_NAME = {
    "id": Kind.ID,
    "time": Kind.TIME,
    "number": Kind.MONEY,
    "text": Kind.TEXT,
}


def profile_csv_folder(
    spark: SparkSession, folder: str, with_parts: bool = False
) -> DataFrame:
    """Return the record count and header of each *.csv file in a folder; both are null for malformed files.

    Files can be any size, as large ones are split across tasks. As in Spark, names that start with a dot or an
    underscore are ignored. A line break inside a column name is reported as a line feed.

    If `with_parts` is set, a *.csv directory of part files, as written by Spark, also counts as one file. It is
    malformed if any part is malformed or if the parts' headers differ.
    """
    files = [
        name
        for name in list_visible_names(spark, folder, files_only=True)
        if name.endswith(".csv")
    ]
    other_names = (
        sorted(set(list_visible_names(spark, folder)).difference(files))
        if with_parts
        else []
    )
    part_dirs = [
        name
        for name in other_names
        if name.endswith(".csv") and has_data(spark, child(folder, name))
    ]
    profiles = _profile_valid_files(
        read_lines(spark, folder, pathGlobFilter="*.csv"), name_place=-1
    )
    if part_dirs:
        profiles = profiles.union(
            _profile_valid_files(
                read_lines(spark, child(folder, "*.csv/*")), name_place=-2
            )
        )
    listing_df = create_local_dataframe(
        spark, [(name,) for name in files + part_dirs], "file_name string"
    )
    return listing_df.join(profiles, "file_name", "left").selectExpr(
        "file_name",
        "IF(is_sound, 'ok', 'broken') AS status",
        "row_count",
        "array_size(header) AS column_count",
        "array_join(header, '|') AS column_names",
    )


def profile_files(parsed_files: DataFrame) -> DataFrame:
    """Return the record count and header of each file; both are null for malformed files."""
    return parsed_files.selectExpr(
        "file_id",
        "file_name",
        "IF(defect IS NULL, 'ok', 'broken') AS status",
        "bigint(array_size(records)) AS row_count",
        "array_size(header) AS column_count",
        "array_join(header, '|') AS column_names",
    )


def explode_headers(parsed_files: DataFrame) -> DataFrame:
    """Return one row per header column with its 1-based position, original name and normalized name."""
    return parsed_files.selectExpr(
        "file_id", "posexplode(arrays_zip(header, names)) AS (place, entry)"
    ).selectExpr(
        "file_id",
        "place + 1 AS position",
        "entry.header AS written_name",
        "entry.names AS column_name",
    )


def detect_header_drift(
    parsed_files: DataFrame, entities: Sequence[Entity]
) -> DataFrame:
    """Return the 'absent', 'unexpected', 'repeated' and 'respelled' columns in each file of the given entities."""
    expected_columns = coalesce(
        *(when(is_entity_file(entity), lit(list(entity.fields))) for entity in entities)
    )
    findings_expr = """map(
        'absent', array_except(expected, names),
        'unexpected', array_except(names, expected),
        'repeated', array_distinct(filter(names, (name, place) -> array_position(names, name) <= place)),
        'respelled', array_intersect(expected, filter(names, (name, place) -> name <> header[place])))"""
    return (
        parsed_files.withColumn("expected", expected_columns)
        .filter("expected IS NOT NULL")
        .selectExpr("file_id", f"explode({findings_expr}) AS (finding, column_names)")
        .selectExpr("file_id", "explode(column_names) AS column_name", "finding")
    )


def count_parsable_values(parsed_files: DataFrame) -> DataFrame:
    """Infer each column's kind from its name, and count the values across all files that parse as that kind."""
    first_positions = expr(
        "transform(array_distinct(names), name -> int(array_position(names, name) - 1))"
    )
    columns_expr = """transform(places, place -> struct(
        names[place] AS column_name, transform(records, record -> get(record, place)) AS cells))"""
    when_clauses = " ".join(
        f"WHEN '{label}' THEN {parsing.parse_field(kind, 'cell')} IS NOT NULL"
        for label, kind in KINDS_BY_NAME.items()
    )
    return (
        parsed_files.withColumn("places", first_positions)
        .selectExpr(f"inline({columns_expr})")
        .withColumn("kind", _infer_kind_from_name(col("column_name")))
        .selectExpr("column_name", "kind", "posexplode_outer(cells) AS (record, cell)")
        .groupBy("column_name", "kind")
        .agg(
            expr("count_if(record IS NULL OR record = 0) AS files"),
            expr("count(record) AS records"),
            expr(f"count_if(CASE kind {when_clauses} END) AS kept"),
        )
    )


def _profile_valid_files(lines: DataFrame, name_place: int) -> DataFrame:
    """Return `row_count` and `header` for each valid `file_name`, the path segment at index `name_place`."""
    # After the split containing the header only the CSV structure matters, so collapse the text to shrink the shuffle.
    compact_text = when(col("block") == 0, col("text")).otherwise(
        csv_text.collapse_text_runs(col("text"))
    )
    records = parse_records(lines.withColumn("text", compact_text))
    widths = records.selectExpr(
        "file", "IF(is_header, values, NULL) AS header", "array_size(values) AS width"
    )
    grouped_by_file = widths.groupBy(*widths.columns).count().groupBy("file")
    part_profiles = grouped_by_file.agg(
        expr("sum(count) - 1 AS row_count"),
        F.max("header").alias("header"),
        expr(
            "bool_and(width IS NOT NULL) AND max(width) = array_size(max(header)) AS is_sound"
        ),
    )
    file_name = expr(
        f"url_decode(replace(split_part(file, '/', {name_place}), '+', '%2B')) AS file_name"
    )
    profiles = part_profiles.groupBy(file_name).agg(
        F.sum("row_count").alias("row_count"),
        F.max("header").alias("header"),
        expr("bool_and(is_sound IS TRUE) AND min(header) = max(header) AS is_sound"),
    )
    return profiles.filter("is_sound")


def _infer_kind_from_name(name: Column) -> Column:
    return (
        when(name.isin(*ID_FIELDS), "id")
        .when(name.rlike("|".join(TIME_KEYWORDS)), "time")
        .when(
            name.rlike("|".join(MONEY_KEYWORDS)) & ~name.isin(*TEXT_OVERRIDE_FIELDS),
            "number",
        )
        .otherwise("text")
    )
