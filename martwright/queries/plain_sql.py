"""Reference implementations of the queries in DuckDB SQL, used to validate their results independently.

The statements in the `sql` directory follow the definitions literally and are not optimized: they compute
every join and pairwise combination that the Spark code avoids. They use three kinds of placeholder:

- `{mart_orders}` expands to another statement in the directory, and `{staged_orders}` to a view over a raw
  table, unless the outermost statement defines a CTE with that name;
- `{mart_orders@2023-07-01}` does the same over the raw rows that had landed by that date, ignoring CTE overrides;
- `{money(price)}` expands to one of the expressions in `_MACROS`.
"""

import re
from collections.abc import Callable, Collection
from functools import partial
from pathlib import Path

from martwright.functions.parsing import MISSING_TOKENS
from martwright.schema import ENTITIES, NUMERIC_KINDS, Entity, Kind, infer_field_kind

_SQL_FILES = {
    file.stem: file for file in Path(__file__).with_name("sql").glob("*/*.sql")
}
_RELATION_PATTERN = re.compile(r"\{([a-z][a-z_]+)(?:@([0-9-]+))?\}")
_MACRO_PATTERN = re.compile(r"\{([a-z_]+)\((.+?)\)\}")

_MISSING_TOKENS_SQL = ", ".join(f"'{token}'" for token in MISSING_TOKENS)
_NUMBER_PATTERN = r"[+-]?\d{1,15}(\.\d+)?"
_PATTERNS_AND_TYPES = {
    Kind.TIME: (r"\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?", "TIMESTAMP"),
    Kind.MONEY: (_NUMBER_PATTERN, "DECIMAL(18, 2)"),
    Kind.WHOLE: (r"[+-]?\d{1,15}(\.0+)?", "BIGINT"),
    Kind.REAL: (_NUMBER_PATTERN, "DOUBLE"),
}


def sql_for(query: Callable) -> str | None:
    """Return a self-contained SQL equivalent of `query` over the raw tables, or None if there is none."""
    return (
        expand_placeholders(_get_relation_sql(query.__name__, None))
        if query.__name__ in _SQL_FILES
        else None
    )


def expand_placeholders(statement: str) -> str:
    """Expand all relation and macro placeholders in `statement`."""
    expanded_sql = _substitute_placeholders(
        statement, None, own=re.findall(r"(staged_\w+) AS \(", statement)
    )
    return _MACRO_PATTERN.sub(
        lambda match: _MACROS[match[1]](*match[2].split(", ")), expanded_sql
    )


def _substitute_placeholders(
    statement: str, as_of: str | None, own: Collection[str]
) -> str:
    def expand_relation(match: re.Match) -> str:
        name, cutoff = match[1], match[2] or as_of
        return (
            name
            if name in own and not cutoff
            else f"({_substitute_placeholders(_get_relation_sql(name, cutoff), cutoff, own)})"
        )

    return _RELATION_PATTERN.sub(expand_relation, statement)


def _get_relation_sql(name: str, as_of: str | None) -> str:
    if name == "raw_cells":
        return " UNION ALL ".join(
            _raw_cells_sql(entity, field)
            for entity in ENTITIES
            for field in entity.fields
        )
    if name == "staged_cells":
        return " UNION ALL ".join(map(_staged_cells, ENTITIES))
    view, _, table = name.partition("_")
    for entity in ENTITIES:
        if entity.name == table and view in (
            views := _build_entity_views(entity, as_of)
        ):
            return views[view]
    return _SQL_FILES[name].read_text(encoding="utf-8")


def _build_entity_views(entity: Entity, as_of: str | None) -> dict[str, str]:
    def build_select_list(value: Callable[[Kind, str], str]) -> str:
        return ", ".join(
            f"{value(infer_field_kind(field), f'raw.{field}')} AS {field}"
            for field in entity.fields
        )

    as_of_filter = f"landed_at <= TIMESTAMP '{as_of}'" if as_of else "true"
    raw_source = f"{{{entity.raw_table}}} AS raw"
    is_non_empty = " OR ".join(
        f"{_missing_to_null_sql(f'raw.{field}')} IS NOT NULL" for field in entity.fields
    )
    dedup_keys = ", ".join(
        _compared(infer_field_kind(field), f"raw.{field}") for field in entity.fields
    )
    deduped_source = f"{raw_source} WHERE {is_non_empty} QUALIFY row_number() OVER (PARTITION BY {dedup_keys} ORDER BY line_no) = 1"
    key_not_null = " AND ".join(f"{field} IS NOT NULL" for field in entity.key)
    is_latest = f"row_number() OVER (PARTITION BY {', '.join(entity.key)} ORDER BY line_no DESC) = 1"
    return {
        "raw": f"SELECT * FROM {entity.raw_table} WHERE {as_of_filter}",
        "text": f"SELECT {build_select_list(lambda _, column: _missing_to_null_sql(column))}, line_no FROM {raw_source}",
        "compared": f"SELECT {build_select_list(_compared)} FROM {raw_source} WHERE {is_non_empty}",
        "read": f"SELECT {build_select_list(_read)}, line_no, landed_at FROM {raw_source}",
        "staged": f"SELECT {build_select_list(_read)} FROM {deduped_source}",
        "tidied": f"SELECT {build_select_list(_tidied)} FROM {deduped_source}",
        "lines": f"SELECT {build_select_list(_tidied)}, line_no, landed_at FROM {raw_source} WHERE {is_non_empty}",
        "current": f"SELECT * FROM {{read_{entity.name}}} WHERE {key_not_null} QUALIFY {is_latest}",
    }


def _raw_cells_sql(entity: Entity, field: str) -> str:
    """Build SQL returning one row per value of a raw column; an empty table yields one row with a null `line_no`."""
    kind = infer_field_kind(field)
    return (
        f"SELECT '{entity.raw_table}' AS table_name, '{field}' AS column_name, '{kind.value}' AS kind,"
        f" {entity.fields.index(field)} AS place, line_no, {_missing_to_null_sql(field)} AS cell,"
        f" {_compared(kind, field)} AS compared, {_read(kind, field)} IS NOT NULL AS readable"
        f" FROM (SELECT 1) LEFT JOIN {{{entity.raw_table}}} ON true"
    )


def _staged_cells(entity: Entity) -> str:
    null_checks = ", ".join(f"{field} IS NULL" for field in entity.fields)
    return (
        f"SELECT '{entity.staging_table}' AS table_name, unnest({list(entity.fields)}) AS column_name,"
        f" unnest([{null_checks}]) AS is_null FROM {{staged_{entity.name}}}"
    )


def _missing_to_null_sql(column: str) -> str:
    return f"(CASE WHEN NOT list_contains([{_MISSING_TOKENS_SQL}], {column}) THEN {column} END)"


def _trim(text: str) -> str:
    return rf"regexp_replace({text}, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')"


def _read(kind: Kind, column: str) -> str:
    if kind is Kind.TEXT:
        return _missing_to_null_sql(column)
    if kind is Kind.ID:
        return f"nullif(upper({_trim(_missing_to_null_sql(column))}), '')"
    pattern, data_type = _PATTERNS_AND_TYPES[kind]
    is_valid = f"regexp_full_match({_trim(column)}, '{pattern}')"
    if kind is Kind.TIME:
        is_valid += f" AND left({_trim(column)}, 4) BETWEEN '1678' AND '2261'"
    return f"(CASE WHEN {is_valid} THEN try_cast({_trim(column)} AS {data_type}) END)"


def _tidied(kind: Kind, column: str) -> str:
    truncated = f"left({_trim(_missing_to_null_sql(column))}, 255)"
    return {Kind.TEXT: truncated, Kind.ID: f"upper({truncated})"}.get(kind) or _read(
        kind, column
    )


def _compared(kind: Kind, column: str) -> str:
    if kind in NUMERIC_KINDS:
        return f"coalesce('=' || ({_read(kind, column)} + 0), '?' || {_missing_to_null_sql(column)})"
    return _missing_to_null_sql(column)


def _mean_in_cents(value: str) -> str:
    cents = f"(100 * sum({value}))::HUGEINT"
    count = f"count({value})"
    rounded = (
        f"sign({cents}) * ((2 * abs({cents}) + {count}) // nullif(2 * {count}, 0))"
    )
    return f"(({rounded})::DECIMAL(30, 0) * 0.01)::DECIMAL(28, 2)"


def _kilometres(a: str, b: str) -> str:
    haversine = (
        f"pow(sin(radians({a}.lat - {b}.lat) / 2), 2)"
        f" + cos(radians({a}.lat)) * cos(radians({b}.lat)) * pow(sin(radians({a}.lng - {b}.lng) / 2), 2)"
    )
    return f"(2 * 6371 * asin(sqrt(IF({haversine} > 1, 1, {haversine}))))"


_MACROS = {
    **{kind.value: partial(_read, kind) for kind in Kind},
    "trim": _trim,
    "mean_in_cents": _mean_in_cents,
    "kilometres": _kilometres,
}
