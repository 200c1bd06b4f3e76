"""Helpers for comparing a DataFrame with a DuckDB query result by column names, types and unordered rows."""

import io
import math
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from martwright.queries.plain_sql import expand_placeholders

SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def create_parquet_views(data_dir: str):
    """Return an in-memory DuckDB connection with a view for each Parquet file in `data_dir`."""
    conn = duckdb.connect()
    for file in Path(data_dir).glob("*.parquet"):
        conn.execute(f"CREATE VIEW {file.stem} AS SELECT * FROM '{file}'")
    return conn


def fetch_sql_rows(data_dir: str, query: str) -> list[tuple]:
    """Run a query in DuckDB and return its rows. The query may contain `plain_sql` placeholders."""
    with create_parquet_views(data_dir) as conn:
        return conn.execute(expand_placeholders(query)).fetchall()


def assert_same_rows(actual, expected, tolerance: float = 1e-7) -> None:
    """Assert that both inputs have the same rows, ignoring order. Floats may differ by the absolute `tolerance`."""
    if isinstance(actual, DataFrame):
        actual = actual.collect()
    if isinstance(expected, DataFrame):
        expected = expected.collect()
    actual, expected = (
        sorted(map(tuple, rows), key=_row_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        rows_match = len(actual_row) == len(expected_row) and all(
            _is_close(a, b, tolerance) for a, b in zip(actual_row, expected_row)
        )
        assert rows_match, f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(result_df: DataFrame, data_dir: str, query: str) -> int:
    """Assert that the DataFrame matches the schema and rows of an already expanded query, and return the row count."""
    with create_parquet_views(data_dir) as conn:
        cursor = conn.execute(query)
        expected_dtypes = [
            (name, SPARK_TYPES.get(str(dtype), str(dtype).lower()))
            for name, dtype, *_ in cursor.description
        ]
        expected_rows = cursor.fetchall()
    assert (
        result_df.dtypes == expected_dtypes
    ), f"got {result_df.dtypes}, expected {expected_dtypes}"
    assert_same_rows(result_df, expected_rows)
    return len(expected_rows)


def data_files(location: str) -> set[Path]:
    """Recursively list the Parquet files under a directory. Spark gives each new file a unique name."""
    return set(Path(location).rglob("*.parquet"))


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue().split("== Initial Plan ==")[0]


def get_shuffle_sizes(
    df: DataFrame, metric: str = "shuffleRecordsWritten"
) -> list[int]:
    """Execute the DataFrame and return the value of `metric` for each shuffle exchange."""

    def collect_sizes(node) -> list[int]:
        if node.nodeName().endswith("QueryStage"):
            return collect_sizes(node.plan())
        node_sizes = (
            [node.metrics().apply(metric).value()]
            if node.nodeName() == "Exchange"
            else []
        )
        return node_sizes + [
            size
            for n in range(node.children().size())
            for size in collect_sizes(node.children().apply(n))
        ]

    df.collect()
    return collect_sizes(df._jdf.queryExecution().executedPlan().executedPlan())


def _row_sort_key(row: tuple) -> tuple:
    non_float_key = tuple(
        "" if isinstance(value, float) else repr(value) for value in row
    )
    return non_float_key, tuple(
        round(value, 6) for value in row if isinstance(value, float)
    )


def _is_close(a, b, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=tolerance)
    return a == b
