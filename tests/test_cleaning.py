"""Test the cleaning steps individually and in combination, using synthetic dirty data."""

import re
from datetime import datetime
from decimal import Decimal

import pytest

from martwright.operators import cleaning
from martwright.runtime.literals import create_local_dataframe
from martwright.schema import ITEMS, PAYMENTS, SELLERS
from tests.comparison import assert_same_rows, get_executed_plan

LONG_NAME = "x" * 300
SELLER_LINES = [
    ("s1", "01037", " alpha ", "AA"),
    ("s1", "1037.0", " alpha ", "AA"),
    (" S1", "1037", " alpha ", "AA"),
    (None, "", "NA", "null"),
    (" ", "one", LONG_NAME, " "),
    (" ", "two", LONG_NAME, " "),
    (None, "5", None, ""),
    ("NaN", "5", "N/A", None),
]


def test_staging_deduplicates_before_normalizing(export_of):
    expected = [
        *[("S1", 1037, " alpha ", "AA")] * 2,
        *[(None, None, LONG_NAME, " ")] * 2,
        (None, 5, None, None),
    ]
    assert_same_rows(export_of({SELLERS: SELLER_LINES}).staged(SELLERS), expected)


def test_tidy_keeps_same_rows_but_trims_and_truncates_strings(export_of):
    expected = [
        *[("S1", 1037, "alpha", "AA")] * 2,
        *[("", None, "x" * 255, "")] * 2,
        (None, 5, None, None),
    ]
    assert_same_rows(export_of({SELLERS: SELLER_LINES}).tidied(SELLERS), expected)


def test_current_returns_latest_record_even_with_nulls(export_of):
    rows = [
        ("s1", "2", None, None, 9),
        (" S1", "1", "alpha", "AA", 3),
        (" ", "3", "beta", "BB", 4),
    ]
    assert_same_rows(
        export_of({SELLERS: rows}).current(SELLERS), [("S1", 2, None, None)]
    )


def test_unknown_columns_are_cast_by_name_or_passed_through(spark):
    schema = "` Order_ID ` string, `Refund Amount` string, `a.b` string, `Pick-up DATE` string, order_id string"
    raw_df = create_local_dataframe(
        spark, [("o1", "1.5", " x ", "2023-01-02", "ignored")], schema
    )
    staged_df = cleaning.stage(cleaning.normalize_column_names(raw_df))
    assert staged_df.columns == ["order_id", "refund amount", "a.b", "pick-up date"]
    assert_same_rows(staged_df, [("O1", Decimal("1.50"), " x ", datetime(2023, 1, 2))])


def test_numeric_coercion_skips_payment_type_by_default(export_of):
    raw_df = export_of({PAYMENTS: [("o1", "1", "card", "2", "3")]}).raw(PAYMENTS)
    assert cleaning.coerce_numerics(raw_df).first()["payment_type"] == "card"
    assert (
        cleaning.coerce_numerics(raw_df, keep_text=()).first()["payment_type"] is None
    )


def test_timestamp_parsing_supports_fallback_format(spark):
    raw_df = create_local_dataframe(
        spark,
        [("27/03/2023 16:40",), ("2023-01-02",), ("31/02/2023 00:00",)],
        "due_date string",
    )
    parsed_df = cleaning.coerce_timestamps(raw_df, time_format="dd/MM/yyyy HH:mm")
    assert_same_rows(
        parsed_df, [(datetime(2023, 3, 27, 16, 40),), (datetime(2023, 1, 2),), (None,)]
    )


def test_staging_uses_one_shuffle(export_of):
    assert (
        get_executed_plan(export_of({SELLERS: SELLER_LINES}).staged(SELLERS)).count(
            "Exchange "
        )
        == 1
    )


def test_current_supports_column_pruning(export_of):
    plan = get_executed_plan(
        export_of({SELLERS: SELLER_LINES}).current(SELLERS).select("seller_state")
    )
    assert "seller_city" not in plan


@pytest.mark.parametrize(
    "clean", [cleaning.stage, cleaning.tidy, cleaning.tidy_lines, cleaning.read_values]
)
def test_generated_methods_stay_below_jit_size_limit(
    export_of, settings, capsys, clean
):
    """The JVM does not JIT-compile methods over 8000 bytes, so exceeding the limit makes parsing several times slower."""
    with settings({"spark.sql.adaptive.enabled": "false"}):
        clean(export_of({}).raw(ITEMS)).dropna(subset=list(ITEMS.key)).explain(
            "codegen"
        )
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) < 8000
