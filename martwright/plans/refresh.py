"""Load strategies that refresh staging from recurring exports: full, or incremental by key or by timestamp.

Both incremental loads are insert-only. Every load writes its rows before its state, so if it is interrupted
between the two, the next run completes it without losing or duplicating rows.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from martwright.functions.dates import moment
from martwright.operators.cleaning import drop_metadata_columns, tidy, tidy_lines
from martwright.operators.keyed import first_per_key, first_per_new_key
from martwright.quality.reconciliation import find_skipped_rows
from martwright.runtime.parallel import run_in_parallel
from martwright.schema import (
    CUSTOMERS,
    GEOLOCATION,
    ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    REVIEWS,
    SELLERS,
    Entity,
)
from martwright.sources.export import Export
from martwright.sources.load_state import (
    DEFAULT_WATERMARK,
    LoadRecord,
    LoadState,
    build_incremental_record,
    next_run_number,
)
from martwright.sources.tables import Store, Table

# Audit columns that an incremental load adds to each row it writes.
RUN_NUMBER, LOADED_AT = "run_number", "loaded_at"

# Takes the raw rows, the table, the load state, the run timestamp, and the keyword argument `time_format`.
type Strategy = Callable[..., LoadRecord]


def load_in_full(
    raw: DataFrame,
    table: Table,
    state: LoadState,
    now: datetime,
    digests: bool = False,
    time_format: str | None = None,
) -> LoadRecord:
    """Overwrite the table with the cleaned export, even if the export is empty."""
    run_number = next_run_number(state.last_load(table.name))
    return state.record(
        LoadRecord(
            table.name,
            now,
            table.replace(tidy(raw, time_format, digests)),
            "full",
            run_number,
        )
    )


def load_by_key(
    raw: DataFrame,
    table: Table,
    state: LoadState,
    now: datetime,
    key: Sequence[str],
    time_format: str | None = None,
) -> LoadRecord:
    """Insert the first row, in file order, for each key that is not already in the table."""
    last_load = state.last_load(table.name)
    existing_df = _read_if_exists(table)
    cleaned_df = tidy_lines(raw, time_format)
    if last_load and existing_df is not None:
        new_df = first_per_new_key(cleaned_df, existing_df, key)
    else:
        new_df = first_per_key(cleaned_df, key)
    return state.record(
        _write_increment(
            drop_metadata_columns(new_df), table, existing_df, last_load, now
        )
    )


def load_by_timestamp(
    raw: DataFrame,
    table: Table,
    state: LoadState,
    now: datetime,
    column: str,
    follow_data: bool = False,
    time_format: str | None = None,
) -> LoadRecord:
    """Load all rows on the first run, then only the rows whose `column` is after the stored watermark.

    By default the watermark is the time of the last run, so late-arriving rows are permanently skipped and
    future-dated rows are inserted on every run. With `follow_data` it is the latest stored timestamp that is
    not in the future. Only `load_by_key` is safe against both problems.
    """
    last_load = state.last_load(table.name)
    existing_df = _read_if_exists(table)
    new_df = filter_after_watermark(tidy(raw, time_format), column, last_load)
    if last_load and existing_df is not None and RUN_NUMBER in existing_df.columns:
        interrupted_run_df = existing_df.filter(col(RUN_NUMBER) > last_load.run_number)
        # File statistics make this check cheap, whereas exceptAll would shuffle every row again.
        if not interrupted_run_df.isEmpty():
            new_df = new_df.exceptAll(interrupted_run_df.to(new_df.schema))
    load_record = _write_increment(new_df, table, existing_df, last_load, now)
    if follow_data:
        (max_timestamp,) = (
            table.read().filter(col(column) <= moment(now)).agg(F.max(column)).first()
        )
        load_record = load_record._replace(
            last_loaded_at=max_timestamp or DEFAULT_WATERMARK
        )
    return state.record(load_record)


def filter_after_watermark(
    df: DataFrame, column: str, last_load: LoadRecord | None
) -> DataFrame:
    """Return the rows strictly after the last load's watermark, or all rows if there was no previous load."""
    return (
        df
        if last_load is None
        else df.filter(col(column) > moment(last_load.last_loaded_at))
    )


def backfill_skipped(
    raw: DataFrame,
    table: Table,
    now: datetime,
    column: str,
    last_load: LoadRecord,
    time_format: str | None = None,
) -> int:
    """Append the late-arriving and undated rows that `load_by_timestamp` skipped, and return the row count.

    Backfilled rows have no run number. Rows after the watermark are excluded, as the next load would duplicate them.
    """
    not_after_watermark = ~coalesce(
        col(column) > moment(last_load.last_loaded_at), lit(False)
    )
    existing_df = table.read()
    skipped_df = find_skipped_rows(
        tidy(raw, time_format).filter(not_after_watermark), existing_df, column
    )
    return table.append(
        skipped_df.withColumn(LOADED_AT, moment(now)).to(existing_df.schema)
    )


LOAD_STRATEGIES: Mapping[Entity, Strategy] = {
    ORDERS: load_in_full,
    ITEMS: partial(load_by_key, key=ITEMS.key),
    PAYMENTS: partial(load_by_key, key=PAYMENTS.key),
    REVIEWS: partial(load_by_timestamp, column="review_creation_date"),
    CUSTOMERS: partial(load_in_full, digests=CUSTOMERS.keeps_digests),
    PRODUCTS: load_in_full,
    SELLERS: partial(load_by_key, key=SELLERS.key),
    GEOLOCATION: load_in_full,
}


def refresh_staging(
    export: Export,
    staging: Store,
    now: datetime,
    strategies: Mapping[Entity, Strategy] = LOAD_STRATEGIES,
) -> list[LoadRecord]:
    """Refresh each staging table using its load strategy, and return the records written to the load state."""
    state = LoadState(staging)

    def refresh_entity(entity: Entity) -> LoadRecord:
        table = staging.table(entity.staging_table)
        return strategies[entity](
            export.raw(entity), table, state, now, time_format=export.time_format
        )

    return run_in_parallel(export.spark, refresh_entity, strategies)


def _read_if_exists(table: Table) -> DataFrame | None:
    """Read the table, or return None if it does not exist. Read errors propagate and fail the load."""
    return table.versions() if table.exists() else None


def _write_increment(
    df: DataFrame,
    table: Table,
    existing_df: DataFrame | None,
    last_load: LoadRecord | None,
    now: datetime,
) -> LoadRecord:
    """Write an increment. The first run overwrites the table; an empty increment leaves an existing table unchanged."""
    audited_df = df.withColumns(
        {
            RUN_NUMBER: lit(next_run_number(last_load)).cast("bigint"),
            LOADED_AT: moment(now),
        }
    )
    if existing_df is None or last_load is None:
        row_count = table.replace(audited_df, unless_empty=existing_df is not None)
    else:
        # Tables created by the initial load or by a stream have no audit columns.
        row_count = table.append(
            audited_df if RUN_NUMBER in existing_df.columns else df
        )
    return build_incremental_record(table.name, now, row_count, last_load)
