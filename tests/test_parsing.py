"""Tests for parsing individual field values. The malformed values are synthetic."""

import sys
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from martwright.functions import parsing
from martwright.functions.amounts import rounded_mean
from martwright.functions.geo import distance_km
from martwright.functions.text import normalize_text, words
from martwright.runtime.literals import create_local_dataframe
from martwright.schema import Kind, infer_field_kind

PARSING_CASES = {
    Kind.TEXT: {
        " a ": " a ",
        " ": " ",
        " NA": " NA",
        "none": "none",
        **dict.fromkeys(parsing.MISSING_TOKENS),
    },
    Kind.ID: {
        "\N{NO-BREAK SPACE}ab\t": "AB",
        " nan ": "NAN",
        "\x1fa": "\x1fA",
        **dict.fromkeys([" \n", "nan", None]),
    },
    Kind.WHOLE: {
        "01037": 1037,
        " +3.00\x85": 3,
        "-0": 0,
        "9" * 15: 10**15 - 1,
        **dict.fromkeys(
            ["3.5", "3.", "1e3", "9" * 16, "\N{ARABIC-INDIC DIGIT THREE}", "\x1f3"]
        ),
    },
    Kind.MONEY: {
        "2.675": Decimal("2.68"),
        "-0.005": Decimal("-0.01"),
        "1.004" + "9" * 60: Decimal("1.00"),
        "9" * 15 + ".995": Decimal(10**15),
        **dict.fromkeys(["12,90", "$5", ".5", "1d", "NaN", "1 000"]),
    },
    Kind.REAL: {
        "-23.5\n": -23.5,
        "7": 7.0,
        **dict.fromkeys(["Infinity", "1e1", "1f", "0x10"]),
    },
    Kind.TIME: {
        "2024-02-29": datetime(2024, 2, 29),
        " 2023-03-26T02:30:00 ": datetime(2023, 3, 26, 2, 30),
        "1678-01-01": datetime(1678, 1, 1),
        "2261-12-31 23:59:59": datetime(2261, 12, 31, 23, 59, 59),
        **dict.fromkeys(
            ["2023-02-29", "1677-12-31", "2262-01-01", "2023-1-5", "2023", "now"]
        ),
        **dict.fromkeys(
            [
                "2023-01-01 24:00:00",
                "2023-01-01 10:00",
                "2023-01-01 10:00:00Z",
                "2023-01-01 10:00:00.5",
            ]
        ),
    },
}


@pytest.mark.parametrize("kind", PARSING_CASES)
def test_values_are_parsed_strictly(spark, kind):
    raw_df = create_local_dataframe(
        spark, [(text,) for text in PARSING_CASES[kind]], "text string"
    )
    assert (
        dict(raw_df.selectExpr("text", parsing.parse_field(kind, "text")).collect())
        == PARSING_CASES[kind]
    )


def test_whitespace_matches_unicode_white_space_property():
    information_separators = set("\x1c\x1d\x1e\x1f")
    python_whitespace = {
        chr(code_point)
        for code_point in range(sys.maxunicode)
        if chr(code_point).isspace()
    }
    assert set(parsing.WHITESPACE) == python_whitespace - information_separators


@pytest.mark.parametrize(
    ("field", "kind"),
    [
        ("order_delivered_carrier_date", Kind.TIME),
        ("payment_date", Kind.TIME),
        ("refund_amount", Kind.MONEY),
        ("payment_installments", Kind.WHOLE),
        ("payment_type", Kind.TEXT),
        ("order_approved_at", Kind.TEXT),
        ("review_id", Kind.TEXT),
        ("seller_id", Kind.ID),
    ],
)
def test_field_kind_is_inferred_from_name(field, kind):
    assert infer_field_kind(field) is kind


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.integers(-(10**17), 10**17), st.integers(1, 10**13)), max_size=200
    )
)
def test_rounded_mean_is_exact(spark, pairs):
    rounding_edge_cases = [(1, 2), (-1, 2), (10**13, 2 * 10**13 + 1)]
    rows = [
        (Decimal(cents) / 100, count) for cents, count in pairs + rounding_edge_cases
    ]
    means_df = create_local_dataframe(
        spark, rows, "amount decimal(28,2), n bigint"
    ).select(rounded_mean("amount", "n"))
    with localcontext(prec=60):
        expected = [
            (amount / count).quantize(Decimal("0.01"), ROUND_HALF_UP)
            for amount, count in rows
        ]
    assert [mean for (mean,) in means_df.collect()] == expected


def test_distance_handles_antimeridian_antipodes_and_nulls(spark):
    points = [
        (0.0, 179.5, 0.0, -179.5),
        (10.0, 20.0, -10.0, -160.0),
        (5.0, 5.0, 5.0, 5.0),
        (None, 1.0, 1.0, 1.0),
    ]
    points_df = create_local_dataframe(
        spark, points, "a double, b double, c double, d double"
    )
    distances = [
        km for (km,) in points_df.select(distance_km("a", "b", "c", "d")).collect()
    ]
    assert distances == [
        pytest.approx(111.195, abs=1e-3),
        pytest.approx(20015.087, abs=1e-3),
        0.0,
        None,
    ]


def test_normalize_text_only_lowercases_strips_accents_and_trims(spark):
    names_df = create_local_dataframe(
        spark,
        [(" SÃO  Zé\t",), ("sa\N{COMBINING TILDE}o",), ("Tromsø",)],
        "name string",
    )
    assert [name for (name,) in names_df.select(normalize_text("name")).collect()] == [
        "sao  ze",
        "sao",
        "tromsø",
    ]


def test_words_tokenizes_any_unicode_script(spark):
    comment_df = create_local_dataframe(
        spark, [("Não, RUIM! 很好\N{PACKAGE}",)], "comment string"
    )
    assert comment_df.select(words("comment")).first()[0] == [
        "não",
        "ruim",
        "!",
        "很",
        "好",
        "\N{PACKAGE}",
    ]
