"""Strict parsers for raw string fields that return null instead of raising on invalid input.

Each function takes the SQL for a string expression and returns the SQL for the parsed value. They are
applied to every field of every table, and one `selectExpr` is far cheaper to build than the equivalent
tree of `Column` calls. Keep the expressions compact: Spark codegen emits one method for all fields of a row,
and the JVM does not JIT-compile methods larger than 8000 bytes.
"""

from martwright.schema import Kind

# Null markers that spreadsheet and dataframe tools write to CSV files.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Characters with the Unicode White_Space property. Spark's built-in trim removes only ASCII spaces.
WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Matches years 1678 to 2261. Other years are typos and would overflow nanosecond timestamps downstream.
YEAR_PATTERN = r"(?:2[01]\d\d|1[7-9]\d\d|167[89]|16[89]\d|22[0-5]\d|226[01])"

# Spark's casts also accept '1e3', 'NaN', '2023-1' and time zone offsets, so validate the format first.
TIMESTAMP_PATTERN = rf"{YEAR_PATTERN}-\d\d-\d\d(?:[ T]\d\d:\d\d:\d\d)?"
NUMBER_PATTERN = r"[+-]?\d{1,15}(?:\.\d+)?"
INTEGER_PATTERN = r"[+-]?\d{1,15}(?:\.0+)?"

_MISSING_TOKENS_SQL = ", ".join(f"'{token}'" for token in MISSING_TOKENS)


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def is_missing(text: str) -> str:
    """Check whether the text is null or exactly matches a null marker. Whitespace-only text is not missing."""
    return f"({text} IS NULL OR {text} IN ({_MISSING_TOKENS_SQL}))"


def trim_whitespace(text: str) -> str:
    """Trim leading and trailing Unicode whitespace."""
    return f"btrim({text}, '{WHITESPACE}')"


def is_not_blank(text: str) -> str:
    """Check whether the text contains a non-whitespace character. Null input yields null."""
    return f"({trim_whitespace(text)} <> '')"


def as_text(text: str) -> str:
    """Return the text unchanged, or null if missing."""
    return f"IF({text} IN ({_MISSING_TOKENS_SQL}), NULL, {text})"


def normalize_join_key(text: str, if_blank: str = "''") -> str:
    """Normalize a join key by trimming and uppercasing it."""
    # Trimming would take a quarter of the staging time. This fast path for unpadded ASCII skips it for most keys.
    is_unpadded = f"{text} >= '!' AND substring({text}, octet_length({text})) >= '!'"
    return f"upper(CASE WHEN {is_unpadded} THEN {text} WHEN {trim_whitespace(text)} = '' THEN {if_blank} ELSE {trim_whitespace(text)} END)"


def as_id(text: str) -> str:
    """Return a normalized join key, or null if missing or blank."""
    return f"IF({text} IN ({_MISSING_TOKENS_SQL}), NULL, {normalize_join_key(text, if_blank='NULL')})"


def as_time(text: str) -> str:
    """Parse an ISO date with an optional time as TIMESTAMP_NTZ, returning null if invalid."""
    return f"try_cast({_trim_and_validate(text, TIMESTAMP_PATTERN)} AS TIMESTAMP_NTZ)"


def as_formatted_time(text: str, time_format: str) -> str:
    """A time that is written in a datetime pattern such as 'dd/MM/yyyy HH:mm:ss'; null if unreadable."""
    pattern = time_format.replace("\\", "\\\\").replace("'", "\\'")
    arguments = f"{trim_whitespace(text)}, '{pattern}'"
    is_valid = (
        rf"string(year(try_to_timestamp({arguments}))) RLIKE r'\A{YEAR_PATTERN}\z'"
    )
    return f"IF({is_valid}, to_timestamp_ntz({arguments}), NULL)"


def as_money(text: str) -> str:
    """Parse an amount to two decimal places, rounding half away from zero and returning null if invalid."""
    return f"CAST({_trim_and_validate(text, NUMBER_PATTERN)} AS DECIMAL(18, 2))"


def as_whole(text: str) -> str:
    """Parse an integer that may have leading zeros or a trailing '.0', returning null if invalid."""
    return f"CAST(substring_index({_trim_and_validate(text, INTEGER_PATTERN)}, '.', 1) AS BIGINT)"


def as_real(text: str) -> str:
    """Parse a double, returning null if invalid."""
    return f"CAST({_trim_and_validate(text, NUMBER_PATTERN)} AS DOUBLE)"


_PARSERS = {
    Kind.TEXT: as_text,
    Kind.ID: as_id,
    Kind.TIME: as_time,
    Kind.MONEY: as_money,
    Kind.WHOLE: as_whole,
    Kind.REAL: as_real,
}


def parse_field(kind: Kind, text: str, time_format: str | None = None) -> str:
    """Parse a field according to its kind. Non-ISO timestamps fall back to `time_format`, if given."""
    if kind is Kind.TIME and time_format:
        return f"coalesce({as_time(text)}, {as_formatted_time(text, time_format)})"
    return _PARSERS[kind](text)


def get_unparseable_text(kind: Kind, text: str) -> str:
    """Return the raw text if it is present but fails to parse, otherwise null."""
    return f"IF({parse_field(kind, text)} IS NULL, {as_text(text)}, NULL)"


def _trim_and_validate(text: str, pattern: str) -> str:
    """Return the trimmed text if it matches `pattern`, else null. Padding is rare, so try the raw text first."""
    when_clauses = (
        rf"WHEN {value} RLIKE r'\A{pattern}\z' THEN {value}"
        for value in (text, trim_whitespace(text))
    )
    return f"CASE {' '.join(when_clauses)} END"
