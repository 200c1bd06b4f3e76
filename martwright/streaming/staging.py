"""Streaming loads into staging. Each loader returns a writer; the caller sets its trigger and starts it."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from martwright.functions.parsing import is_missing
from martwright.operators.cleaning import read_values, stage, tidy_lines
from martwright.operators.joins import skew_join
from martwright.operators.keyed import first_per_key, filter_new_keys
from martwright.plans.intake import ingest_files
from martwright.runtime.scratch import cached
from martwright.schema import LANDED_AT, LINE_NO, ROW_DIGEST, Entity
from martwright.sources.load_state import LoadState
from martwright.sources.partitions import PartitionedTable
from martwright.sources.tables import MergeRule, Store, Table
from martwright.streaming.feeds import (
    BATCH_ID,
    create_checkpointed_writer,
    read_stored_versions,
)


def inbox_table(store: Store, entity: Entity) -> PartitionedTable:
    """Return the table of typed records written by `ingest_inbox`."""
    return store.partitioned(f"inbox_{entity.name}", by=BATCH_ID)


def ingest_inbox(files: DataFrame, entity: Entity, store: Store) -> DataStreamWriter:
    """Load typed records from the entity's inbox files into a table and quarantine malformed files.

    Both tables are partitioned by batch ID, so a retried batch overwrites its own output.
    """
    table = inbox_table(store, entity)
    quarantine = store.partitioned(f"broken_{entity.name}_files", by=BATCH_ID)

    def parse_records(records_df: DataFrame) -> DataFrame:
        all_missing = " AND ".join(map(is_missing, entity.fields))
        return read_values(records_df.filter(f"NOT ({all_missing})"))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        ingest_files(
            batch_df,
            entity,
            parse_records,
            table.part(batch_id),
            quarantine.part(batch_id),
        )

    return create_checkpointed_writer(files, store, table.name).foreachBatch(
        process_batch
    )


def stage_continuously(
    raw: DataFrame, entity: Entity, staging: Store
) -> DataStreamWriter:
    """Append new rows to the staging table, deduplicating against all previous loads and batches.

    Duplicates are detected using the table's own row digests, so no streaming state is needed and batches are idempotent.
    """
    table = staging.table(entity.staging_table)

    def append_new_rows(batch_df: DataFrame) -> int:
        if table.exists() and ROW_DIGEST not in table.versions().columns:
            raise ValueError(
                f"{table.name} was loaded without digests; reload it in full with them."
            )
        with cached(stage(batch_df, digests=True)) as staged_df:
            digests_df = staged_df.select(ROW_DIGEST)
            # Semi-join first to avoid shuffling the stored digests when the batch is small.
            existing_digests_df = skew_join(
                read_stored_versions(table, like=digests_df),
                digests_df,
                ROW_DIGEST,
                "semi",
            )
            return table.append(
                filter_new_keys(staged_df, existing_digests_df, [ROW_DIGEST])
            )

    return _build_load_writer(raw, append_new_rows, table, staging)


def load_by_key_continuously(
    raw: DataFrame, entity: Entity, staging: Store
) -> DataStreamWriter:
    """Keep the first cleaned row per key in file order, regardless of arrival order.

    Rows written by a batch load are never overwritten.
    """
    table = staging.table(entity.staging_table)
    rule = MergeRule(entity.key, LINE_NO, first_wins=True)
    return _build_load_writer(
        raw,
        lambda batch_df: table.merge(
            first_per_key(tidy_lines(batch_df), entity.key), rule
        ),
        table,
        staging,
    )


def _build_load_writer(
    raw: DataFrame,
    write_batch: Callable[[DataFrame], int],
    table: Table,
    staging: Store,
) -> DataStreamWriter:
    """Build a writer that writes each micro-batch, then records it in the load state shared with batch loads."""
    load_state = LoadState(staging)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        row_count = write_batch(batch_df)
        (max_landed_at,) = batch_df.agg(F.max(LANDED_AT)).first()
        load_state.record_batch(table.name, batch_id, row_count, max_landed_at)

    return create_checkpointed_writer(raw, staging, table.name).foreachBatch(
        process_batch
    )
