from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from martwright.llm import packing
from martwright.llm.bin_plan import best_fit_decreasing, plan_bins, reduce_instance
from martwright.llm.queries import default_tokenizer_file
from martwright.llm.tokens import LibraryEncoder, WordwiseEncoder, encoder_factory
from tests.llm import brute_force
from tests.llm.corpus import make_documents_df, make_edge_case_rows, prose

FRAGMENTS = [
    *"  \n\t\x85\u00a0\u2003\u3000",
    "a",
    "the",
    "'s",
    "é",
    "😀",
    "1",
    ".",
    "<|endoftext|>",
    *"\x00\x7f<",
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(default_tokenizer_file())


@pytest.fixture(scope="module")
def encoder(tokenizer):
    return encoder_factory(tokenizer.to_str(), 0)()


def get_reference_token_ids(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


def assert_same_token_ids(
    encoder, tokenizer: Tokenizer, texts: list[str | None]
) -> None:
    encoded = encoder(pa.array(texts, pa.string())).to_pylist()
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoded] == [
        get_reference_token_ids(tokenizer, text) for text in texts
    ]


def load(pattern) -> int:
    return sum(length * count for length, count in pattern.content)


@settings(max_examples=400, deadline=None)
@given(
    texts=st.lists(
        st.none() | st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(),
        max_size=4,
    )
)
def test_wordwise_encoding_preserves_token_ids(tokenizer, encoder, texts):
    assert_same_token_ids(encoder, tokenizer, texts)


def test_character_classes_match_reference_tokenizer(tokenizer, encoder):
    characters = [chr(code) for code in range(0x34000) if not 0xD800 <= code < 0xE000]
    assert isinstance(encoder, WordwiseEncoder)
    assert_same_token_ids(
        encoder,
        tokenizer,
        ["".join(f"{char}'s" for char in characters[n::50]) for n in range(50)],
    )


def test_encodes_long_whitespace_runs(tokenizer, encoder):
    texts = [
        "\n" * length + suffix
        for length in (511, 512, 513, 1024)
        for suffix in ("", "x")
    ]
    assert_same_token_ids(encoder, tokenizer, [*texts, "\n" * 1_100_000 + "x"])


def test_other_tokenizer_types_fall_back_to_library_encoder():
    other_tokenizer = Tokenizer.from_file(
        str(Path(default_tokenizer_file()).with_name("word_bpe_49k.json"))
    )
    encoder = encoder_factory(other_tokenizer.to_str(), 0)()
    assert isinstance(encoder, LibraryEncoder)
    assert_same_token_ids(encoder, other_tokenizer, [None, "", "Some  WORDS"])


@settings(max_examples=400, deadline=None)
@given(st.lists(st.integers(5, 22) | st.integers(1, 30), max_size=9))
def test_reduction_preserves_optimal_bin_count(lengths):
    fixed, remainder = reduce_instance(Counter(lengths), 30)
    bin_count = sum(pattern.bins for pattern in fixed) + brute_force.min_bin_count(
        list(Counter(remainder).elements()), 30
    )
    assert bin_count == brute_force.min_bin_count(lengths, 30) and all(
        load(pattern) <= 30 for pattern in fixed
    )


def test_reduction_fixes_bins_of_one_two_and_three_items():
    lengths = [99, 94, 79, 64, 50, 46, 43, 37, 32, 19, 18, 7, 6]
    fixed, remainder = reduce_instance(Counter(lengths), 100)
    assert not remainder and {len(pattern.content) for pattern in fixed} == {1, 2, 3}
    # One small item adds enough feasible combinations that the reduction can fix only two bins.
    fixed, _ = reduce_instance(Counter([*lengths, 3]), 100)
    assert [pattern.content for pattern in fixed] == [((99, 1),), ((94, 1), (6, 1))]


@given(st.lists(st.integers(1, 20), max_size=80))
def test_batched_best_fit_matches_per_item_best_fit(lengths):
    loads = [
        load(pattern)
        for pattern in best_fit_decreasing(Counter(lengths), 20)
        for _ in range(pattern.bins)
    ]
    assert sorted(loads) == brute_force.best_fit_loads(lengths, 20)


def test_bin_plan_stays_small_for_a_trillion_pieces():
    histogram = dict(
        enumerate(np.random.default_rng(0).integers(1, 10**9, 2048).tolist(), start=1)
    )
    patterns = plan_bins(histogram, 2048)
    packed_counts = Counter()
    for pattern in patterns:
        for length, count in pattern.content:
            packed_counts[length] += pattern.bins * count
    assert (
        packed_counts == histogram
        and len(patterns) < 10_000
        and max(map(load, patterns)) == 2048
    )


def test_packed_sequences_preserve_all_document_tokens(
    spark, tokenizer, many_partitions
):
    rows = (
        [(n, prose(n, n % 60)) for n in range(300)]
        + [(400 + n, " a" * n) for n in (63, 64, 127, 128)]
        + make_edge_case_rows()
    )
    pieces_df = packing.tokenize_and_split(
        make_documents_df(spark, rows, clashing=True),
        default_tokenizer_file(),
        capacity=64,
    )
    packed_df = packing.pack(pieces_df, capacity=64)
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist()
        for row in packing.assemble_sequences(packed_df).collect()
    }

    expected = {row[0]: get_reference_token_ids(tokenizer, row[1]) for row in rows}
    packed_rows = packed_df.collect()
    for piece in packed_rows:
        actual_ids = sequences[piece.sequence_id][
            piece.offset : piece.offset + piece.length
        ]
        assert (
            actual_ids
            == expected[piece.doc_id][piece.start : piece.start + piece.length]
        )
        assert (
            piece.start + piece.length
            == (len(expected[piece.doc_id]) - 1) % 64 + 1 + 64 * piece.piece
        )
    total_tokens = sum(len(expected[row[0]]) for row in rows)
    assert (
        sum(piece.length for piece in packed_rows)
        == sum(map(len, sequences.values()))
        == total_tokens
    )
    assert (
        max(map(len, sequences.values())) == 64
        and len(sequences) < 1.01 * total_tokens / 64
    )


def test_empty_table_and_oversized_pieces(spark):
    assert (
        packing.pack(
            packing.tokenize_and_split(
                make_documents_df(spark, []), default_tokenizer_file()
            )
        ).count()
        == 0
    )
    with pytest.raises(ValueError, match="length from 1 to 2048"):
        packing.pack(spark.sql("SELECT 1 AS doc_id, 0 AS piece, 2049 AS length"))
