"""Reader for an export, the folder containing the marketplace's raw tables."""

from dataclasses import dataclass, field, replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from martwright.functions.dates import moment
from martwright.operators import cleaning
from martwright.runtime.paths import child, has_data
from martwright.runtime.scratch import materialize
from martwright.schema import LANDED_AT, Entity
from martwright.sources.csv_files import read_csv
from martwright.sources.partitions import COMPRESSION

PARQUET_NAME_TEMPLATE = "raw_{}.parquet"
CSV_NAME_TEMPLATE = "raw_{}.csv"


@dataclass(frozen=True)
class Export:
    """The raw tables in `folder`, located by formatting `file_pattern` with the entity name.

    Parquet tables come from the collector and include `line_no` and `landed_at`. Any other extension is read
    as CSV. Timestamps are parsed as ISO, falling back to the `time_format` pattern.
    """

    spark: SparkSession
    folder: str
    file_pattern: str = PARQUET_NAME_TEMPLATE
    time_format: str | None = None
    landed_by: datetime | None = None
    _parsed: dict[Entity, DataFrame] | None = field(
        default=None, compare=False, repr=False
    )

    def at(self, as_of: datetime) -> "Export":
        """Return a point-in-time view containing only rows that landed at or before `as_of`."""
        return replace(self, landed_by=as_of)

    def parsed_once(self) -> "Export":
        """Return a copy that materializes each CSV table in scratch space on first read, to avoid reparsing."""
        return replace(self, _parsed={})

    def location(self, entity: Entity) -> str:
        return child(self.folder, self.file_pattern.format(entity.name))

    def has(self, entity: Entity) -> bool:
        return has_data(self.spark, self.location(entity))

    def raw(self, entity: Entity) -> DataFrame:
        """Return the raw rows, with all source columns as strings."""
        if self.file_pattern.endswith(".parquet"):
            df = self.spark.read.parquet(self.location(entity))
        else:
            df = self._csv_rows(entity)
        return (
            df
            if self.landed_by is None
            else df.filter(col(LANDED_AT) <= moment(self.landed_by))
        )

    def staged(self, entity: Entity) -> DataFrame:
        """Return typed, deduplicated rows, excluding empty ones."""
        return cleaning.stage(self.raw(entity), self.time_format)

    def tidied(self, entity: Entity) -> DataFrame:
        """Return the staged rows with strings trimmed and truncated."""
        return cleaning.tidy(self.raw(entity), self.time_format)

    def current(self, entity: Entity) -> DataFrame:
        """Return the latest typed record for each key."""
        return cleaning.drop_metadata_columns(
            cleaning.get_latest_records(self.raw(entity), entity.key, self.time_format)
        )

    def _csv_rows(self, entity: Entity) -> DataFrame:
        if self._parsed is None:
            return read_csv(self.spark, self.location(entity))
        if entity not in self._parsed:
            self._parsed[entity] = materialize(
                read_csv(self.spark, self.location(entity)), COMPRESSION
            )
        return self._parsed[entity]
