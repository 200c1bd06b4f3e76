"""Merge-on-read Parquet tables shared by batch and streaming jobs. Each table supports one writer at a time.

A table has up to two partitions. `stored_as=rows` holds the base data from loads, appends and compactions.
`stored_as=changes` holds the row versions merged since the last compaction. A merge therefore writes only
its own batch, and each key's version is resolved at read time.
"""

import math
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from martwright.functions.parsing import quoted
from martwright.operators.keyed import first_per_key, last_per_key, filter_new_keys
from martwright.runtime.parallel import run_in_parallel
from martwright.runtime.paths import child, get_size_in_bytes, list_visible_names
from martwright.runtime.scratch import create_scratch_folder
from martwright.schema import ROW_DIGEST
from martwright.sources.partitions import Partition, PartitionedTable

LAYOUT_COLUMN = "stored_as"
COMPACTED_FILE_BYTES = 128 << 20
# Column metadata key under which the changes partition stores its merge rule.
MERGE_RULE_KEY = "merge_rule"


@dataclass(frozen=True)
class MergeRule:
    """A rule that keeps the version with the highest `order` per `key`, or the lowest if `first_wins` is set.

    Versions that tie on `order` must be identical. Rows with a null `order` come from a load and take precedence.
    """

    key: Sequence[str]
    order: str
    first_wins: bool = False

    def resolve(self, versions_df: DataFrame) -> DataFrame:
        loaded_df = versions_df.filter(col(self.order).isNull())
        deduplicate = first_per_key if self.first_wins else last_per_key
        merged_df = deduplicate(
            versions_df.filter(col(self.order).isNotNull()), self.key, self.order
        )
        return loaded_df.unionByName(
            filter_new_keys(merged_df, loaded_df.select(*self.key).distinct(), self.key)
        )


@dataclass(frozen=True)
class Table:
    """A table that supports overwrite, append and merge. A failed write leaves it unchanged."""

    spark: SparkSession
    name: str
    location: str

    @classmethod
    def at(cls, spark: SparkSession, location: str) -> "Table":
        return cls(spark, location.rstrip("/").rpartition("/")[2], location)

    @property
    def settled(self) -> Partition:
        return Partition(self.spark, self.location, LAYOUT_COLUMN, "rows")

    @property
    def changes(self) -> Partition:
        return Partition(self.spark, self.location, LAYOUT_COLUMN, "changes")

    def exists(self) -> bool:
        return bool(self._filled_parts())

    def read(self) -> DataFrame:
        """Read the table with all merges applied."""
        return self._resolved().drop(ROW_DIGEST)

    def versions(self) -> DataFrame:
        """Read all stored data, including superseded versions and row digests."""
        return _union_by_name(self._read_parts())

    def replace(self, df: DataFrame, unless_empty: bool = False) -> int:
        """Overwrite the data and schema, and return the number of rows written."""
        has_changes = self.changes in self._filled_parts()
        row_count = self.settled.replace(df, unless_empty)
        if has_changes and (row_count or not unless_empty):
            self.changes.truncate()
        return row_count

    def append(self, df: DataFrame) -> int:
        """Append `df`, creating the table if needed, and return the number of rows written."""
        return self._add(df, self.settled)

    def merge(self, df: DataFrame, rule: MergeRule) -> int:
        """Append row versions without reading or rewriting existing rows, and return the number written.

        Batches may be replayed or arrive out of order. All merges between compactions must use the same rule.
        """
        return self._add(
            df.withMetadata(rule.order, {MERGE_RULE_KEY: asdict(rule)}), self.changes
        )

    def rewrite(self, transform: Callable[[DataFrame], DataFrame]) -> int:
        """Overwrite the table with the result of `transform`, which should pass through unrecognized columns."""
        return self.replace(transform(self._resolved()))

    def compact(self, cluster_by: Sequence[str] = ()) -> int:
        """Drop superseded versions and combine small files. Read results are unchanged, even if interrupted.

        Clustering enables data skipping on the `cluster_by` columns.
        """
        target_num_files = math.ceil(
            get_size_in_bytes(self.spark, self.location) / COMPACTED_FILE_BYTES
        )
        num_files = min(target_num_files, len(self.versions().inputFiles()))
        if cluster_by:
            return self.rewrite(
                lambda df: df.repartitionByRange(num_files, *cluster_by)
            )
        return self.rewrite(lambda df: df.coalesce(num_files))

    def _add(self, df: DataFrame, partition: Partition) -> int:
        existing_partitions = self._filled_parts()
        if not existing_partitions:
            return partition.replace(df)
        if partition in existing_partitions:
            schema = partition.read().schema
            if extra_columns := sorted(set(df.columns) - set(schema.names)):
                raise ValueError(
                    f"{self.name} has no column for {', '.join(extra_columns)}; reload it in full."
                )
            df = df.to(schema)
        return partition.append(df)

    def _resolved(self) -> DataFrame:
        partition_dfs = self._read_parts()
        if self.changes not in partition_dfs:
            return partition_dfs[self.settled]
        (rule,) = (
            field.metadata[MERGE_RULE_KEY]
            for field in partition_dfs[self.changes].schema
            if MERGE_RULE_KEY in field.metadata
        )
        return (
            MergeRule(**rule)
            .resolve(_union_by_name(partition_dfs))
            .withMetadata(rule["order"], {})
        )

    def _read_parts(self) -> dict[Partition, DataFrame]:
        if not (existing_partitions := self._filled_parts()):
            raise FileNotFoundError(f"There is no table at {self.location}.")
        return {partition: partition.read() for partition in existing_partitions}

    def _filled_parts(self) -> list[Partition]:
        partitions = {
            partition.folder_name: partition
            for partition in (self.settled, self.changes)
        }
        entries = set(list_visible_names(self.spark, self.location))
        if unexpected := entries - partitions.keys():
            raise ValueError(
                f"{self.location} has another layout: {min(unexpected)} is none of {', '.join(partitions)}."
            )
        return [
            partition
            for name, partition in partitions.items()
            if name in entries and partition.exists()
        ]


@dataclass(frozen=True)
class Store:
    """A folder with one subfolder per table, such as the staging area or the warehouse."""

    spark: SparkSession
    folder: str

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Store":
        """Create an empty temporary store that lasts until the application ends."""
        return cls(spark, create_scratch_folder(spark))

    def table(self, name: str) -> Table:
        return Table(self.spark, name, child(self.folder, name))

    def partitioned(self, name: str, by: str) -> PartitionedTable:
        return PartitionedTable(self.spark, name, child(self.folder, name), by)

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite table `name` with `df`, and return a DataFrame backed by the written files."""
        table = self.table(name)
        table.replace(df)
        return self.spark.read.schema(df.schema).parquet(table.settled.location)

    def save_reports(self, **reports: DataFrame) -> list[DataFrame]:
        """Call `save` on several small tables in parallel, writing each as a single file."""
        return run_in_parallel(
            self.spark, lambda name: self.save(name, reports[name].coalesce(1)), reports
        )

    def create_views(self) -> None:
        """Register each table as a temporary view of the same name in this session."""
        for name in list_visible_names(self.spark, self.folder):
            column, is_partition, _ = next(
                list_visible_names(self.spark, child(self.folder, name)), ""
            ).partition("=")
            table = (
                self.table(name)
                if column == LAYOUT_COLUMN
                else self.partitioned(name, column)
            )
            if is_partition and table.exists():
                table.read().createOrReplaceTempView(quoted(name))

    def register(self, namespace: str, table_names: Iterable[str]) -> None:
        """Register tables as `namespace.name` in the Spark catalog, visible to every session that shares it.

        They are external tables, so dropping one keeps its files. Merged tables must be compacted first.
        """
        database_location = child(self.folder, "_catalog").replace("'", r"\'")
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quoted(namespace)} LOCATION '{database_location}'"
        )
        for name in table_names:
            _register_table(self.table(name), f"{quoted(namespace)}.{quoted(name)}")


def _register_table(table: Table, qualified_name: str) -> None:
    """Register an external table, recreating an existing entry only if its schema or location has changed."""
    if table.changes.exists():
        raise ValueError(
            f"Compact {table.name} first: the catalog would not show its merges."
        )
    spark, stored_df = table.spark, table.read()
    if spark.catalog.tableExists(qualified_name):
        if spark.catalog.getTable(qualified_name).tableType != "EXTERNAL":
            raise ValueError(
                f"{qualified_name} belongs to the catalog, and replacing it would lose its data."
            )
        spark.catalog.refreshTable(qualified_name)
        catalog_df = spark.table(qualified_name)
        if catalog_df.dtypes == stored_df.dtypes and set(
            catalog_df.inputFiles()
        ) == set(stored_df.inputFiles()):
            return
        spark.sql(f"DROP TABLE {qualified_name}")
    spark.catalog.createTable(
        qualified_name, table.settled.location, "parquet", stored_df.schema
    )


def _union_by_name(partition_dfs: dict[Partition, DataFrame]) -> DataFrame:
    first_df, *other_dfs = partition_dfs.values()
    return (
        first_df.unionByName(*other_dfs, allowMissingColumns=True)
        if other_dfs
        else first_df
    )
