"""Clean raw string columns and parse them into typed columns.

The individual steps come first, followed by the four views of a raw table that the rest of the library uses:

- `read_values`: every raw row, parsed;
- `stage`: parsed, with empty and duplicate rows removed; the input to the warehouse;
- `tidy`: staged, with all strings trimmed and truncated; stored by the refresh job;
- `get_latest_records`: the latest record per key; used by most reports.

All four parse ISO timestamps, as well as the datetime pattern `time_format` if one is given.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import count, expr

from martwright.functions import parsing
from martwright.functions.parsing import quoted
from martwright.operators.keyed import last_per_key
from martwright.schema import (
    LANDED_AT,
    LINE_NO,
    NUMERIC_KINDS,
    ROW_DIGEST,
    TEXT_OVERRIDE_FIELDS,
    Kind,
    infer_field_kind,
)

MAX_TEXT_LENGTH = 255


def get_source_columns(rows: DataFrame) -> list[str]:
    """Return the export's column names, excluding metadata added by the collector or a load."""
    return [
        name for name in rows.columns if name not in (LINE_NO, LANDED_AT, ROW_DIGEST)
    ]


def drop_metadata_columns(rows: DataFrame) -> DataFrame:
    """Drop the metadata columns added by the collector."""
    return rows.drop(LINE_NO, LANDED_AT)


def normalize_column_names(rows: DataFrame) -> DataFrame:
    """Trim and lowercase the column names. If names collide, keep the first column."""
    positions: dict[str, int] = {}
    for position, name in enumerate(rows.columns):
        positions.setdefault(name.strip(parsing.WHITESPACE).lower(), position)
    positional_df = rows.toDF(
        *(f"_{position}" for position in range(len(rows.columns)))
    )
    return positional_df.selectExpr(
        *(f"_{position} AS {quoted(name)}" for name, position in positions.items())
    )


def missing_to_null(rows: DataFrame) -> DataFrame:
    """Replace empty strings and missing-value tokens with null."""
    return _apply_column_exprs(
        rows,
        {name: parsing.as_text(quoted(name)) for name in _get_string_columns(rows)},
    )


def empty_to_null(rows: DataFrame) -> DataFrame:
    """Replace empty strings with null, preserving whitespace-only strings."""
    return _apply_column_exprs(
        rows,
        {name: f"nullif({quoted(name)}, '')" for name in _get_string_columns(rows)},
    )


def drop_empty_rows(rows: DataFrame) -> DataFrame:
    """Drop rows in which every source column is null."""
    return rows.filter(
        " OR ".join(f"{quoted(name)} IS NOT NULL" for name in get_source_columns(rows))
    )


def drop_duplicate_rows(
    rows: DataFrame,
    digests: bool = False,
    distinct_fn: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Drop the metadata columns, parse the numeric columns and deduplicate the rows.

    Parseable numbers are compared by value, so '3.0' is a duplicate of '3'. Everything else, including
    unparseable numbers, is compared verbatim. With `digests`, add a 128-bit hash of the compared values.
    """
    unparseable_exprs = {
        f"_unreadable_{index}": parsing.get_unparseable_text(
            infer_field_kind(name), quoted(name)
        )
        for index, name in enumerate(sorted(_get_string_columns(rows, NUMERIC_KINDS)))
    }
    comparable = drop_metadata_columns(rows).selectExpr(
        "*", *(f"{sql} AS {name}" for name, sql in unparseable_exprs.items())
    )
    comparable = coerce_numerics(comparable)
    deduplicated = distinct_fn(comparable) if distinct_fn else comparable.distinct()
    if digests:
        deduplicated = with_row_digest(deduplicated, deduplicated.columns)
    return deduplicated.drop(*unparseable_exprs)


def with_row_digest(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add a 128-bit hash of `columns`, so rows can be compared without reading their values."""
    # xxhash64 skips nulls, so include a null indicator for each column.
    hash_inputs = ", ".join(
        f"{name} IS NULL, {name}" for name in map(quoted, sorted(columns))
    )
    return rows.selectExpr(
        "*",
        f"struct(xxhash64(1, {hash_inputs}), xxhash64(2, {hash_inputs})) AS {ROW_DIGEST}",
    )


def normalize_keys(rows: DataFrame) -> DataFrame:
    """Trim and uppercase the join keys. A blank key becomes the empty string."""
    return _apply_column_exprs(
        rows,
        {
            name: parsing.normalize_join_key(name)
            for name in _get_string_columns(rows, [Kind.ID])
        },
    )


def coerce_timestamps(rows: DataFrame, time_format: str | None = None) -> DataFrame:
    """Parse the timestamp columns. Unparseable values become null."""
    return _apply_column_exprs(rows, _parsed(rows, [Kind.TIME], time_format))


def coerce_numerics(
    rows: DataFrame, keep_text: tuple[str, ...] = TEXT_OVERRIDE_FIELDS
) -> DataFrame:
    """Parse amounts, integers and coordinates, except columns in `keep_text`. Unparseable values become null."""
    kinds = {
        name: infer_field_kind(name, keep_text) for name in _get_string_columns(rows)
    }
    numeric_fields = {
        name: kind for name, kind in kinds.items() if kind in NUMERIC_KINDS
    }
    return _apply_column_exprs(
        rows,
        {
            name: parsing.parse_field(kind, quoted(name))
            for name, kind in numeric_fields.items()
        },
    )


def trim_and_truncate(rows: DataFrame, max_length: int = MAX_TEXT_LENGTH) -> DataFrame:
    """Trim all strings and truncate them to `max_length` code points to fit the columns of a serving database."""
    return _apply_column_exprs(rows, _build_truncate_exprs(rows, max_length))


def read_values(raw: DataFrame, time_format: str | None = None) -> DataFrame:
    """Parse every field of every row. Missing values, unparseable values and blank ids become null."""
    return _apply_column_exprs(raw, _parsed(raw, tuple(Kind), time_format))


def stage(
    raw: DataFrame,
    time_format: str | None = None,
    digests: bool = False,
    observation: Observation | None = None,
) -> DataFrame:
    """Drop empty and duplicate rows and parse the rest, using a single shuffle.

    Deduplication runs before ids and timestamps are normalized, so rows that differ only in their
    formatting are all kept and become identical. Keys are not guaranteed to be unique in the result.

    If given, `observation` records the `raw_rows` count without a second scan. The count is observed after the
    shuffle, because a retried scan task would be counted twice.
    """

    def deduplicate_and_count(rows: DataFrame) -> DataFrame:
        row_counts = rows.groupBy(*map(quoted, rows.columns)).agg(
            count("*").alias("_copies")
        )
        observed = row_counts.observe(
            observation, expr("coalesce(sum(_copies), 0) AS raw_rows")
        )
        return drop_empty_rows(observed.drop("_copies"))

    if observation is None:
        rows = drop_duplicate_rows(drop_empty_rows(missing_to_null(raw)), digests)
    else:
        rows = drop_duplicate_rows(missing_to_null(raw), digests, deduplicate_and_count)
    return _apply_column_exprs(rows, _parsed(rows, [Kind.ID, Kind.TIME], time_format))


def tidy(
    raw: DataFrame, time_format: str | None = None, digests: bool = False
) -> DataFrame:
    """Like `stage`, but also trim and truncate all strings. Whitespace-only strings, including ids, become ''."""
    return _normalize_values(
        drop_duplicate_rows(drop_empty_rows(missing_to_null(raw)), digests), time_format
    )


def tidy_lines(raw: DataFrame, time_format: str | None = None) -> DataFrame:
    """Like `tidy`, but keep duplicates and `line_no`. Avoids a shuffle for callers that deduplicate by key anyway."""
    return _normalize_values(
        coerce_numerics(drop_empty_rows(missing_to_null(raw.drop(LANDED_AT)))),
        time_format,
    )


def get_latest_records(
    raw: DataFrame, key: Sequence[str], time_format: str | None = None
) -> DataFrame:
    """Return the parsed record with the highest `line_no` per key, excluding rows with a null key column."""
    return last_per_key(
        read_values(raw.drop(LANDED_AT), time_format).dropna(subset=list(key)), key
    )


def _normalize_values(rows: DataFrame, time_format: str | None) -> DataFrame:
    key_exprs = {
        name: f"left({parsing.normalize_join_key(name)}, {MAX_TEXT_LENGTH})"
        for name in _get_string_columns(rows, [Kind.ID])
    }
    return _apply_column_exprs(
        rows,
        _build_truncate_exprs(rows, MAX_TEXT_LENGTH)
        | key_exprs
        | _parsed(rows, [Kind.TIME], time_format),
    )


def _parsed(
    rows: DataFrame, kinds: Sequence[Kind], time_format: str | None
) -> dict[str, str]:
    return {
        name: parsing.parse_field(infer_field_kind(name), quoted(name), time_format)
        for name in _get_string_columns(rows, kinds)
    }


def _build_truncate_exprs(rows: DataFrame, max_length: int) -> dict[str, str]:
    return {
        name: f"left({parsing.trim_whitespace(quoted(name))}, {max_length})"
        for name in _get_string_columns(rows)
    }


def _get_string_columns(
    rows: DataFrame, kinds: Sequence[Kind] = tuple(Kind)
) -> list[str]:
    return [
        name
        for name, data_type in rows.dtypes
        if data_type == "string" and infer_field_kind(name) in kinds
    ]


def _apply_column_exprs(rows: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    if not expressions:
        return rows
    return rows.selectExpr(
        *(
            f"{expressions.get(name, quoted(name))} AS {quoted(name)}"
            for name in rows.columns
        )
    )
