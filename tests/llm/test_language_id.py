from itertools import pairwise, product

import numpy as np
import pytest

from martwright.llm import language_id, queries
from tests.llm.corpus import make_documents_df, make_edge_case_rows, prose


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, prose(n, 150, lang), lang, "web")
        for n, lang in enumerate(["aa", "aa", "bb", "cc"] * 8)
    ]
    return language_id.train(
        make_documents_df(
            spark,
            rows + make_edge_case_rows() + [(99, "42", "dd", "web")],
            clashing=True,
        )
    )


def test_viterbi_finds_optimal_path_for_each_text():
    lengths = np.array([3, 0, 7, 1, 7, 5])
    penalty = 1.5
    scores = (
        np.random.default_rng(0).normal(0, 2, (3, lengths.sum())).astype(np.float32)
    )
    scores[0, ::4] = -np.inf
    states = language_id.viterbi(scores, lengths, penalty)

    for start, end in pairwise([0, *np.cumsum(lengths)]):

        def score_path(path) -> float:
            return scores[list(path), range(start, end)].sum() - penalty * sum(
                a != b for a, b in pairwise(path)
            )

        best_score = max(map(score_path, product(range(3), repeat=end - start)))
        assert score_path(states[start:end]) == pytest.approx(best_score)


def test_segments_mixed_language_text_without_splitting_on_loanwords(spark, model):
    parts = [
        f"😀 {prose(1, 30)} schungkeit {prose(2, 30)}",
        prose(3, 15, "bb"),
        prose(4, 3, "cc"),
        "αβγ δε",
    ]
    text = ". ".join(parts)
    row = language_id.identify(make_documents_df(spark, [(1, text)]), model).first()
    spans = [(span.lang, text[span.start : span.end]) for span in row.spans]
    assert spans == list(zip(["aa", "bb", "cc", "und"], [parts[0][2:], *parts[1:]]))
    assert row.lang_pred == "aa" and 0.5 < row.score < 0.9


def test_handles_edge_case_rows(spark, model):
    docs_df = make_documents_df(
        spark,
        [
            *make_edge_case_rows(),
            (1, "αβγ", "bb", "web"),
            (2, prose(2, 20, "bb").upper()),
        ],
        clashing=True,
    )
    predictions = {
        row.doc_id: (row.lang_pred, round(row.score, 1))
        for row in language_id.identify(docs_df, model).collect()
    }
    assert model.languages == ("aa", "bb", "cc")
    assert all(predictions[doc_id] == ("und", 0) for doc_id in (9001, 9002, 9003, 9004))
    assert all(predictions[doc_id] == ("aa", 1) for doc_id in (9005, 9006, 9008, None))
    assert (predictions[1], predictions[2]) == (("aa", 0), ("bb", 1))
    identified_df = language_id.filter_identified(docs_df, model)
    assert identified_df.columns == docs_df.columns and identified_df.count() == 6


def test_predicts_undetermined_without_training_data(spark):
    empty_model = language_id.train(make_documents_df(spark, []))
    assert language_id.identify(make_documents_df(spark, []), empty_model).count() == 0
    assert {
        row.lang_pred
        for row in language_id.identify(
            make_documents_df(spark, make_edge_case_rows()), empty_model
        ).collect()
    } == {"und"}


def test_held_out_accuracy(spark, tables):
    data_dir = tables("sf0.01")
    predictions_df = queries.document_languages(spark, data_dir).join(
        queries.read_table(spark, data_dir, "documents"), "doc_id"
    )
    assert (
        predictions_df.filter("held_out")
        .selectExpr("avg(int(lang = lang_pred))")
        .first()[0]
        > 0.97
    )
