"""Initial load: overwrite every staging table with the staged rows of an export."""

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import expr

from martwright.functions.parsing import quoted
from martwright.operators.cleaning import get_source_columns, stage
from martwright.runtime.literals import create_local_dataframe
from martwright.runtime.parallel import run_in_parallel
from martwright.schema import ENTITIES, Entity
from martwright.sources.export import Export
from martwright.sources.tables import Store, Table

log = logging.getLogger(__name__)

REPORT_COLUMNS = "table_name string, status string, raw_rows bigint, staged_rows bigint, column_count int, null_cells bigint"


class TableLoadStats(NamedTuple):
    """A row of the load report. The counts are None unless `status` is 'loaded'."""

    table_name: str
    status: str
    raw_rows: int | None = None
    staged_rows: int | None = None
    column_count: int | None = None
    null_cells: int | None = None


def load_staging(
    export: Export, staging: Store, entities: Sequence[Entity] = ENTITIES
) -> DataFrame:
    """Load each staging table and report its raw and staged row counts, column count and null count.

    A 'missing' or 'failed' table keeps its existing rows and does not block the other tables.
    """

    def load_entity(entity: Entity) -> TableLoadStats:
        try:
            if not export.has(entity):
                log.error(
                    "No source for %s at %s",
                    entity.staging_table,
                    export.location(entity),
                )
                return TableLoadStats(entity.staging_table, "missing")
            return _load_table(export, entity, staging.table(entity.staging_table))
        except Exception:
            log.exception("Loading %s failed", entity.staging_table)
            return TableLoadStats(entity.staging_table, "failed")

    return create_local_dataframe(
        export.spark,
        run_in_parallel(export.spark, load_entity, entities),
        REPORT_COLUMNS,
    )


def _load_table(export: Export, entity: Entity, table: Table) -> TableLoadStats:
    """Overwrite one staging table, collecting all metrics during the write."""
    read_metrics = Observation()
    write_metrics = Observation()
    staged_df = stage(
        export.raw(entity), export.time_format, entity.keeps_digests, read_metrics
    )
    columns = get_source_columns(staged_df)
    null_count_expr = " + ".join(
        f"count_if({quoted(name)} IS NULL)" for name in columns
    )
    row_count = table.replace(
        staged_df.observe(write_metrics, expr(f"{null_count_expr} AS null_cells"))
    )
    return TableLoadStats(
        table.name,
        "loaded",
        read_metrics.get["raw_rows"],
        row_count,
        len(columns),
        write_metrics.get["null_cells"],
    )
