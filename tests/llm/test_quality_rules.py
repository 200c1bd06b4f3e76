import random

import numpy as np
import pytest

from martwright.llm import quality_rules, quantile_sketch
from martwright.runtime.literals import create_local_dataframe
from tests.llm.brute_force import compute_text_counts
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    prose,
    uses_python_workers,
)


def with_symbols(text: str) -> str:
    return text.replace(" ", " | ")


def test_counts_match_brute_force_on_edge_case_rows(spark):
    rng = random.Random(1)
    tokens = ["a", "b", "é", "#", "😀", " ", " ", "\n", "\t", "\r\n", "\u00a0", "a b "]
    rows = [
        (n, "".join(rng.choices(tokens, k=n)), "aa", "web") for n in range(150)
    ] + make_edge_case_rows()
    graded_rows = quality_rules.grade(
        make_documents_df(spark, rows, clashing=True)
    ).collect()

    texts_by_id = {row[0]: row[1] for row in rows}
    assert len(graded_rows) == len(rows)
    for row in graded_rows:
        counts = (
            row.n_words,
            row.word_chars,
            row.n_symbols,
            row.n_dup_lines,
            row.n_repeat_words,
        )
        assert counts == compute_text_counts(texts_by_id[row.doc_id])
        assert row.base_failed == (
            row.n_words < 50 or 2 * row.n_repeat_words > row.n_words
        )
        assert row.kept in (False, not row.base_failed) and row.words == "extra"


def test_thresholds_are_per_source_with_language_fallback_for_small_sources(spark):
    rows = [(n, prose(n, 100), "aa", "web") for n in range(200)]
    rows += [(n, with_symbols(prose(n, 100)), "aa", "tables") for n in range(200, 240)]
    outliers = [
        (300, with_symbols(prose(1, 100)), "aa", "web"),
        (301, prose(2, 100).upper(), "aa", "tiny"),
    ]
    docs_df = make_documents_df(
        spark, [*rows, *outliers, (302, prose(3, 100), None, None)], clashing=True
    )

    failed_rules = {
        row.doc_id: row.failed_rules
        for row in quality_rules.grade(docs_df).filter("NOT kept").collect()
    }
    assert (
        failed_rules.keys() == {300, 301}
        and "symbols" in failed_rules[300]
        and failed_rules[301] == ["capitals"]
    )
    filtered_df = quality_rules.filter_by_quality(docs_df)
    assert (
        filtered_df.columns == docs_df.columns and filtered_df.count() == len(rows) + 1
    )
    assert not uses_python_workers(quality_rules.add_text_stats(docs_df))


def test_merged_sketches_estimate_quantiles_within_relative_error(spark):
    values = np.random.default_rng(0).lognormal(0, 2, 2000)
    values_df = create_local_dataframe(
        spark,
        [(n % 7, value) for n, value in enumerate(values)],
        "part int, value double",
    )
    quantiles_df = quantile_sketch.estimate_quantiles(
        quantile_sketch.sketch(values_df, ["part"], "value"),
        [],
        {"low": 0.1, "high": 0.9},
    )
    expected = np.quantile(values, [0.1, 0.9], method="inverted_cdf")
    assert tuple(quantiles_df.first()) == pytest.approx(
        (2000, *expected), rel=quantile_sketch.RELATIVE_ERROR
    )


def test_empty_table(spark):
    assert quality_rules.grade(make_documents_df(spark, [])).count() == 0
