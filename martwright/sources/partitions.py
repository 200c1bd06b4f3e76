"""Parquet datasets with partition-level overwrites.

Spark's dynamic partition overwrite stages new files and swaps them in when the job commits. A failed write
therefore leaves the existing data intact, and a job can read the partitions it overwrites.
"""

import re
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, collect_set, count, lit, struct

from martwright.operators.joins import skew_join
from martwright.operators.keyed import filter_new_keys
from martwright.runtime.paths import child, has_data, list_visible_names

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Tables consist mostly of high-cardinality IDs, which Snappy compresses poorly because it relies on repetition.
COMPRESSION = "zstd"
WRITE_OPTIONS = {
    "partitionOverwriteMode": "dynamic",
    # A _SUCCESS marker at the table root would say nothing about individual partitions.
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
    "compression": COMPRESSION,
}


@dataclass(frozen=True)
class Partition:
    """A single `column=label` partition under `root`, read and written without the partition column."""

    spark: SparkSession
    root: str
    column: str
    label: str | None

    @property
    def folder_name(self) -> str:
        label = NULL_PARTITION if self.label is None else self.label
        if not re.fullmatch(r"[\w-]+", label, re.ASCII):
            raise ValueError(f"{label!r} is not a plain partition label.")
        return f"{self.column}={label}"

    @property
    def location(self) -> str:
        return child(self.root, self.folder_name)

    def exists(self) -> bool:
        return has_data(self.spark, self.location)

    def read(self) -> DataFrame:
        return self.spark.read.parquet(self.location)

    def replace(self, df: DataFrame, unless_empty: bool = False) -> int:
        """Overwrite the data and schema, and return the number of rows written."""
        row_count = self._write(df, "overwrite")
        if not row_count and not unless_empty:
            self.keep_only_schema(df)
        return row_count

    def append(self, df: DataFrame) -> int:
        """Append `df` and return the number of rows written. Empty input writes no files."""
        return self._write(df, "append")

    def keep_only_schema(self, template_df: DataFrame) -> None:
        """Overwrite the partition with an empty Parquet file so that readers can still infer the schema."""
        template_df.limit(0).write.mode("overwrite").parquet(self.location)

    def truncate(self) -> None:
        """Delete all rows using an empty partitioned write, which creates no data files."""
        empty_df = self.spark.range(0).withColumn(self.column, lit(""))
        empty_df.write.option("partitionOverwriteMode", "static").parquet(
            self.location, "overwrite", self.column
        )

    def _write(self, df: DataFrame, mode: str) -> int:
        observation = Observation()
        partition_col = lit(self.label).cast("string").alias(self.column)
        writer = (
            df.observe(observation, count("*").alias("rows"))
            .select("*", partition_col)
            .write
        )
        writer.options(**WRITE_OPTIONS).parquet(self.root, mode, self.column)
        return observation.get["rows"]


@dataclass(frozen=True)
class PartitionedTable:
    """A table whose updates rewrite only the affected partitions.

    Values of the `partition` column are simple labels, such as months or batch numbers, and are read as strings.
    """

    spark: SparkSession
    name: str
    location: str
    partition: str

    def exists(self) -> bool:
        """Return whether any partition has been committed."""
        return any(self.part(label).exists() for label in self._stored_labels())

    def read(self) -> DataFrame:
        df = self.spark.read.parquet(self.location)
        return df.withColumn(self.partition, col(self.partition).cast("string"))

    def part(self, label: str | int | None) -> Partition:
        return Partition(
            self.spark,
            self.location,
            self.partition,
            None if label is None else str(label),
        )

    def replace(self, df: DataFrame) -> None:
        """Overwrite the whole table."""
        self._write(df, also_replacing=self._stored_labels())

    def overwrite_partitions(self, df: DataFrame) -> None:
        """Overwrite the partitions present in `df`."""
        self._write(df)

    def replace_partitions(self, df: DataFrame, labels: Collection[str | None]) -> None:
        """Overwrite only the given partitions with their rows from `df`, emptying any that have none."""
        partition_col = col(self.partition)
        is_target = partition_col.isin([label for label in labels if label is not None])
        self._write(
            df.filter(
                is_target | partition_col.isNull() if None in labels else is_target
            ),
            also_replacing=labels,
        )

    def replace_keys(self, keys_df: DataFrame, df: DataFrame) -> None:
        """Delete existing rows that match `keys_df` on all of its columns, and insert `df`."""
        if not self.exists():
            self.replace(df)
            return
        existing_df = self.read()
        matched_df = skew_join(
            existing_df, keys_df, keys_df.columns, "semi", nulls_match=True
        )
        (affected_labels,) = (
            matched_df.select(self.partition)
            .union(df.select(self.partition))
            .agg(self._labels())
            .first()
        )
        if affected_labels:
            retained_df = filter_new_keys(existing_df, keys_df, keys_df.columns)
            self.replace_partitions(
                retained_df.unionByName(df), [label for (label,) in affected_labels]
            )

    def _write(
        self, df: DataFrame, also_replacing: Collection[str | None] = ()
    ) -> None:
        observation = Observation()
        # Rebalance so that small partitions get one file each and large ones are split across tasks.
        writer = (
            df.hint("rebalance", self.partition)
            .observe(observation, self._labels().alias("labels"))
            .write
        )
        writer.options(**WRITE_OPTIONS).parquet(
            self.location, "overwrite", self.partition
        )
        written_labels = {label for (label,) in observation.get["labels"]}
        for label in set(also_replacing) - written_labels:
            self.part(label).keep_only_schema(df.drop(self.partition))
        if not written_labels and not self.exists():
            self.part(None).keep_only_schema(df.drop(self.partition))

    def _labels(self) -> Column:
        """Return an aggregate of the distinct partition values, each wrapped in a struct to preserve nulls."""
        return collect_set(struct(self.partition))

    def _stored_labels(self) -> list[str | None]:
        folders = (
            name.partition("=")
            for name in list_visible_names(self.spark, self.location)
        )
        return [
            None if label == NULL_PARTITION else label
            for column, _, label in folders
            if column == self.partition
        ]
