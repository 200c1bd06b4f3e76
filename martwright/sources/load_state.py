"""Load state tracking: one row per staging table, describing its latest load."""

import hashlib
from collections.abc import Iterable
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, sha2

from martwright.functions.amounts import coalesce_zero
from martwright.functions.dates import moment
from martwright.operators.keyed import last_per_key
from martwright.runtime.literals import create_local_dataframe
from martwright.sources.partitions import Partition
from martwright.sources.tables import Store

# The load time reported for a table that has never been loaded.
DEFAULT_WATERMARK = datetime(2000, 1, 1)

STATE_COLUMNS = (
    "table_name string, last_loaded_at timestamp_ntz, rows_last_loaded bigint, load_type string,"
    " run_number bigint"
)
_STORED_COLUMNS = f"{STATE_COLUMNS}, batch_id bigint"


class LoadRecord(NamedTuple):
    """The result of a single table load. `load_type` is 'full', 'incremental' or 'no_change'."""

    table_name: str
    last_loaded_at: datetime
    rows_last_loaded: int
    load_type: str
    run_number: int


def next_run_number(previous: LoadRecord | None) -> int:
    """Return the next run number, starting at 1."""
    return previous.run_number + 1 if previous else 1


def build_incremental_record(
    table_name: str, loaded_at: datetime, row_count: int, previous: LoadRecord | None
) -> LoadRecord:
    """Build the load record for a run that added `row_count` rows."""
    load_type = (
        "no_change" if row_count == 0 else "full" if previous is None else "incremental"
    )
    return LoadRecord(
        table_name, loaded_at, row_count, load_type, next_run_number(previous)
    )


class LoadState:
    """The load state table of a staging store.

    Each row has its own partition, so upserts need no read and concurrent loads of different tables
    never conflict. Batch and streaming jobs share the table; each micro-batch counts as a run.
    """

    def __init__(self, staging: Store):
        self._spark = staging.spark
        self._table = staging.partitioned("load_state", by="name_hash")

    def read(self) -> DataFrame:
        """Read the state table, or return an empty DataFrame if it does not exist."""
        if not self._table.exists():
            return create_local_dataframe(self._spark, [], STATE_COLUMNS)
        return self._read(self._table.location).select(*LoadRecord._fields)

    def last_load(self, table_name: str) -> LoadRecord | None:
        """Return a table's latest load record, or None if it has never been loaded."""
        return self._entry(table_name)[0]

    def look_up(self, table_names: Iterable[str]) -> DataFrame:
        """Return all state rows, plus a default with run number 0 for each given table that was never loaded."""
        names_df = create_local_dataframe(
            self._spark, [(name,) for name in table_names], "table_name string"
        )
        defaults = {
            "last_loaded_at": coalesce("last_loaded_at", moment(DEFAULT_WATERMARK)),
            "run_number": coalesce_zero("run_number"),
        }
        return self.read().join(names_df, "table_name", "full").withColumns(defaults)

    def record(self, load: LoadRecord) -> LoadRecord:
        """Upsert the state row for one table."""
        return self._write(load, batch_id=None)

    def record_batch(
        self,
        table_name: str,
        batch_id: int,
        row_count: int,
        max_landed_at: datetime | None,
    ) -> LoadRecord:
        """Record a micro-batch as the next run, timestamped with the latest arrival so far. Retries are idempotent."""
        previous, previous_batch_id = self._entry(table_name)
        if previous_batch_id == batch_id:
            return previous
        loaded_at = max(
            filter(None, (max_landed_at, previous and previous.last_loaded_at)),
            default=DEFAULT_WATERMARK,
        )
        return self._write(
            build_incremental_record(table_name, loaded_at, row_count, previous),
            batch_id,
        )

    def apply_log(self, log_df: DataFrame) -> None:
        """Upsert from a log of state writes, using the entry with the highest `write_no` for each table."""
        latest_df = last_per_key(log_df, ["table_name"], order="write_no")
        self._table.overwrite_partitions(
            latest_df.select(
                *LoadRecord._fields, sha2("table_name", 256).alias("name_hash")
            )
        )

    def _entry(self, table_name: str) -> tuple[LoadRecord | None, int | None]:
        """Return the latest load record and, for streaming loads, its batch ID."""
        partition = self._part(table_name)
        if not partition.exists():
            return None, None
        ((*values, batch_id),) = self._read(partition.location).collect()
        return LoadRecord(*values), batch_id

    def _write(self, load: LoadRecord, batch_id: int | None) -> LoadRecord:
        self._part(load.table_name).replace(
            create_local_dataframe(self._spark, [(*load, batch_id)], _STORED_COLUMNS)
        )
        return load

    def _part(self, table_name: str) -> Partition:
        return self._table.part(hashlib.sha256(table_name.encode()).hexdigest())

    def _read(self, location: str) -> DataFrame:
        return self._spark.read.schema(_STORED_COLUMNS).parquet(location)
