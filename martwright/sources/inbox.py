"""Read and parse the inbox: small CSV files sent by shops, one row per file, each with its own header."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, expr, transform

from martwright.functions import csv_text
from martwright.runtime.paths import child
from martwright.schema import Entity


def read_inbox_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the collector's inbox table, with columns `file_id`, `file_name`, `landed_at` and `file_text`."""
    return spark.read.parquet(child(data_dir, "inbox_files.parquet"))


def read_inbox_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of small UTF-8 files as an inbox table. `file_id` is a hash of the file path."""
    return (
        spark.read.format("binaryFile")
        .load(folder)
        .selectExpr(
            "xxhash64(path) AS file_id",
            "substring_index(path, '/', -1) AS file_name",
            "CAST(modificationTime AS TIMESTAMP_NTZ) AS landed_at",
            "make_valid_utf8(CAST(content AS STRING)) AS file_text",
        )
    )


def is_entity_file(entity: Entity) -> Column:
    """Return whether the file name has the entity's prefix."""
    return col("file_name").startswith(f"{entity.name}_")


def parse_files(files_df: DataFrame) -> DataFrame:
    """Parse each .csv file into its raw `header`, normalized column `names` and `records`.

    Malformed files get a `defect` code instead: 'bad_quoting', 'no_header' or 'record_too_long'.
    """
    lines = csv_text.split_records(csv_text.strip_bom(col("file_text")))
    defect = expr(
        """CASE WHEN lines IS NULL THEN 'bad_quoting'
                WHEN size(lines) = 0 THEN 'no_header'
                WHEN exists(lines, line -> size(line) > size(lines[0])) THEN 'record_too_long' END"""
    )
    return (
        files_df.filter(col("file_name").endswith(".csv"))
        # The explode blocks predicate pushdown, which would reparse the text for each downstream filter.
        .select("*", explode(array(lines)).alias("lines"))
        .withColumn("defect", defect)
        .selectExpr(
            "* EXCEPT (lines)",
            "IF(defect IS NULL, lines[0], NULL) AS header",
            "IF(defect IS NULL, slice(lines, 2, size(lines)), NULL) AS records",
        )
        .withColumn("names", transform("header", csv_text.column_name))
    )


def get_malformed_files(parsed_df: DataFrame) -> DataFrame:
    """Return the files that failed to parse, with their text and defect code."""
    return parsed_df.filter("defect IS NOT NULL").drop("header", "names", "records")


def extract_entity_records(parsed_df: DataFrame, entity: Entity) -> DataFrame:
    """Return one row per record with the entity's raw field values, matched by name. Missing fields are null."""
    field_indexes = ", ".join(
        f"array_position(names, '{field}') - 1" for field in entity.fields
    )
    field_exprs = [
        f"get(record, int(places[{index}])) AS {field}"
        for index, field in enumerate(entity.fields)
    ]
    return (
        parsed_df.selectExpr("file_id", f"array({field_indexes}) AS places", "records")
        .selectExpr("file_id", "places", "posexplode(records) AS (position, record)")
        .selectExpr("file_id", "bigint(position + 1) AS record_no", *field_exprs)
    )
