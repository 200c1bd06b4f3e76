import numpy as np
import pyarrow as pa
import pytest

from martwright.llm import quality_classifier, queries
from martwright.llm.byte_network import (
    CHUNK_STRIDE,
    PADDING_ID,
    ByteNetwork,
    split_into_chunks,
    fit,
)
from martwright.runtime.literals import create_local_dataframe
from tests.llm.corpus import make_documents_df, make_edge_case_rows, prose

LABEL_SCHEMA = "doc_id bigint, quality int"


@pytest.mark.parametrize("length", [0, 1, 224, 256, 257, 480, 481, 5000])
def test_chunks_cover_every_byte(length):
    content = np.random.default_rng(length).bytes(length)
    symbols = split_into_chunks(pa.array([content])).symbols.T
    reassembled = np.append(symbols[:-1, :CHUNK_STRIDE], symbols[-1])
    assert reassembled[reassembled != PADDING_ID].astype(np.uint8).tobytes() == content


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteNetwork(
        *(
            rng.normal(0, 0.2, param.shape)
            for param in ByteNetwork.untrained(rng).weights()
        )
    )
    chunks = split_into_chunks(pa.array([prose(1, 90), "ha " * 200, "x", None]))
    labels = np.array([1, 0, 1, 0])

    def compute_loss(step: float, direction: list[np.ndarray]) -> float:
        perturbed = ByteNetwork(
            *(
                param + step * delta
                for param, delta in zip(network.weights(), direction)
            )
        )
        return -np.log(np.abs(1 - labels - perturbed.probabilities(chunks))).mean()

    for param_index, gradient in enumerate(network.gradients(chunks, labels)):
        direction = [
            rng.normal(size=param.shape) * (n == param_index)
            for n, param in enumerate(network.weights())
        ]
        finite_difference = (
            compute_loss(1e-7, direction) - compute_loss(-1e-7, direction)
        ) / 2e-7
        assert (gradient * direction[param_index]).sum() == pytest.approx(
            finite_difference, rel=1e-3
        )


def test_learns_spam_suffix_and_scores_edge_case_rows(spark):
    rows = [(n, prose(n, 100 + n) + " $$$ BUY $$$" * (n % 2)) for n in range(160)]
    labels = [(n, 1 - n % 2) for n in range(120)] + [
        (0, 1),
        (1, None),
        (None, 1),
        (9001, 0),
        (777, 1),
        (2, 5),
    ]
    docs_df = make_documents_df(spark, rows + make_edge_case_rows(), clashing=True)
    network = quality_classifier.train(
        docs_df, create_local_dataframe(spark, labels, LABEL_SCHEMA)
    )
    scored_rows = quality_classifier.score(docs_df, network).collect()

    rows_by_id = {row.doc_id: row for row in scored_rows}
    assert all(rows_by_id[n].predicted == 1 - n % 2 for n in range(120, 160))
    assert (
        len(scored_rows) == docs_df.count()
        and rows_by_id[9001].score == rows_by_id[9002].score
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        for row in scored_rows
    )


def test_training_sample_respects_document_and_byte_limits(spark, monkeypatch):
    monkeypatch.setattr(quality_classifier, "fit", lambda texts, labels: len(texts))
    docs_df = make_documents_df(spark, [(n, "x" * 100) for n in range(50)])
    labels_df = spark.range(50).selectExpr("id", "1")
    assert (
        quality_classifier.train(
            docs_df, labels_df.toDF("doc_id", "quality"), max_documents=20
        )
        == 20
    )
    assert (
        quality_classifier.train(
            docs_df, labels_df.toDF("doc_id", "quality"), max_bytes=1050
        )
        == 10
    )


def test_empty_tables(spark):
    network = quality_classifier.train(
        make_documents_df(spark, []), create_local_dataframe(spark, [], LABEL_SCHEMA)
    )
    assert quality_classifier.score(make_documents_df(spark, []), network).count() == 0
    assert (
        quality_classifier.score(make_documents_df(spark, [(1, "a")]), network)
        .first()
        .score
        == 0.5
    )


def test_held_out_accuracy(spark, tables):
    folder = tables("sf0.01")
    scored_df = queries.quality_scores(spark, folder).join(
        queries.read_table(spark, folder, "labels"), "doc_id"
    )
    assert (
        scored_df.filter("held_out")
        .selectExpr("avg(int(quality = predicted))")
        .first()[0]
        > 0.93
    )


@pytest.mark.parametrize("seed", range(4))
def test_learns_minority_class_regardless_of_example_order(spark, tables, seed):
    docs_df, labels_df = (
        queries.read_table(spark, tables("sf0.01"), name)
        for name in ("documents", "labels")
    )
    examples = docs_df.join(labels_df, "doc_id").toArrow().sort_by("doc_id")
    examples = examples.take(
        np.random.default_rng(seed).permutation(len(examples))[:300]
    )
    texts = examples["text"].combine_chunks()
    quality = examples["quality"].to_numpy()
    is_correct = (
        fit(texts, quality).probabilities(split_into_chunks(texts)) >= 0.5
    ) == quality
    assert (
        is_correct[quality == 0].mean() > 0.95
        and is_correct[quality == 1].mean() > 0.99
    )
