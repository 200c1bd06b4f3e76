"""Parse CSV content (RFC 4180) stored in a string column.

`from_csv` requires a fixed schema and tolerates malformed quoting. Each input file has its own header and
must be rejected if malformed, so parsing uses regular expressions instead. All quantifiers are possessive,
which keeps matching linear and avoids stack overflows for values of any length.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    btrim,
    concat,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substring,
    transform,
    when,
)

from martwright.functions.parsing import WHITESPACE

_VALUE_PATTERN = r'(?>(?:"[^"]*+")++|[^",\r\n]*+)'
_DOCUMENT_PATTERN = rf"\A{_VALUE_PATTERN}(?:[,\r\n]{_VALUE_PATTERN})*+\z"
_RECORD_PATTERN = r'(?:"[^"]*+"|[^"\r\n]++)++'


def strip_bom(text: Column) -> Column:
    """Remove the leading byte order mark (BOM) that some editors add."""
    return regexp_replace(text, r"\A\ufeff", "")


def has_valid_quoting(text: Column) -> Column:
    """Check that every quote opens a value, closes one, or is escaped by doubling inside one."""
    return text.rlike(_DOCUMENT_PATTERN)


def is_single_record(text: Column, max_fields: int) -> Column:
    """Check that the text is a single record with valid quoting and at most `max_fields` fields."""
    return text.rlike(
        rf"\A{_VALUE_PATTERN}(?:,{_VALUE_PATTERN}){{0,{max_fields - 1}}}+\z"
    )


def collapse_text_runs(text: Column) -> Column:
    """Collapse each run of non-special characters to one, preserving the CSV structure and any syntax errors."""
    return regexp_replace(text, r'[^",\r\n]++', "x")


def split_records(text: Column) -> Column:
    """Split CSV into records (arrays of unquoted values), skipping empty lines. Invalid quoting yields null."""
    records = transform(
        regexp_extract_all(text, lit(_RECORD_PATTERN), 0), _split_values
    )
    is_unquoted_line = (text != "") & ~(
        text.contains('"') | text.contains("\r") | text.contains("\n")
    )
    return when(is_unquoted_line, array(split(text, ","))).when(
        has_valid_quoting(text), records
    )


def column_name(header_name: Column) -> Column:
    """Normalize a header name for matching by trimming and lowercasing it."""
    return lower(btrim(header_name, lit(WHITESPACE)))


def _split_values(record: Column) -> Column:
    terminated = concat(record, lit(","))
    return transform(
        regexp_extract_all(terminated, lit(f"({_VALUE_PATTERN}),"), 1), _unquote
    )


def _unquote(value: Column) -> Column:
    inner = substring(value, 2, length(value) - 2)
    return when(value.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        value
    )
