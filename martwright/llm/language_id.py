"""Language identification for texts that may mix languages.

A word's script determines its candidate languages. Character n-gram models score each candidate, and the
Viterbi algorithm finds the highest-scoring label sequence, with a penalty for every language switch.
Consecutive words with the same label form a span, and the text is assigned the language with the most letters.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    arrow_udf,
    col,
    desc,
    get,
    lit,
    make_valid_utf8,
    pmod,
    when,
    xxhash64,
)

from martwright.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    split_by_bytes,
    concat_ranges,
    get_utf8_bytes,
)
from martwright.llm.frames import (
    pack_row_struct,
    unpack_row_struct,
    configure_arrow_batch_size,
)
from martwright.llm.scripts import NUM_SCRIPTS, Words, build_script_table, split_words

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
FEATURE_BITS = 16
NUM_FEATURES = 1 << FEATURE_BITS
# Caps the model size at 64 MB, since every task holds a copy.
MAX_LANGUAGES = 256
# A language is a candidate for any script that accounts for at least this share of its words.
MIN_SCRIPT_SHARE = 0.02
# Probability mass that each language reserves for unseen n-grams.
SMOOTHING = 0.02
# Caps one word's evidence against a language, so that a name or loanword does not start a new span.
MAX_WORD_EVIDENCE = 8.0
SUB_BATCH_BYTES = 3 << 19
PREDICTION_SCHEMA = "lang_pred string, score double, spans array<struct<lang: string, start: bigint, end: bigint>>"


@dataclass(frozen=True)
class LanguageModel:
    """Hashed n-gram log probabilities and script usage for each language, most frequent language first."""

    languages: tuple[str, ...]
    log_probability: np.ndarray
    uses_script: np.ndarray
    script_of: np.ndarray

    def word_scores(self, words: Words) -> np.ndarray:
        """Return a language-by-word score matrix, with an extra last row for words in a script no language uses."""
        features, word_starts = _hash_ngrams(words.spellings)
        scripts = np.zeros(len(word_starts), np.uint8)
        scripts[words.spelling] = words.script
        is_candidate = self.uses_script[:, scripts]

        scores = np.full(
            (len(self.languages) + 1, len(word_starts)), -np.inf, np.float32
        )
        for language in np.flatnonzero(is_candidate.any(axis=1)):
            totals = np.add.reduceat(
                self.log_probability[language][features].mean(axis=0), word_starts
            )
            scores[language] = np.where(is_candidate[language], totals, -np.inf)
        scores[-1, ~is_candidate.any(axis=0)] = 0
        scores -= scores.max(axis=0)
        np.maximum(scores, -MAX_WORD_EVIDENCE, out=scores, where=np.isfinite(scores))
        return scores.take(words.spelling, axis=1)


def train(documents: DataFrame, documents_per_language: int = 10_000) -> LanguageModel:
    """Train a model on the full `text` of about `documents_per_language` documents for each non-null `lang`.

    Documents are sampled by text hash, and n-grams are counted on the executors. If no labelled text contains
    a letter, the model has no languages. Raises ValueError if there are more than `MAX_LANGUAGES` labels.
    """
    configure_arrow_batch_size(documents.sparkSession)
    labelled = documents.select(
        col("lang").cast("string"), _valid_text_or_null().alias("text")
    ).dropna(subset="lang")
    doc_counts = (
        labelled.groupBy("lang")
        .count()
        .orderBy(desc("count"), "lang")
        .take(MAX_LANGUAGES + 1)
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"A model holds at most {MAX_LANGUAGES} languages.")
    languages = [language for language, _ in doc_counts]
    fractions = lit([documents_per_language / count for _, count in doc_counts]).cast(
        "array<double>"
    )
    language_index = (
        array_position(lit(languages).cast("array<string>"), col("lang")) - 1
    ).cast("int")
    sample_key = pmod(xxhash64("text"), lit(2**40)) / 2**40
    sample = labelled.select(language_index.alias("language"), "text").filter(
        sample_key < get(fractions, "language")
    )

    script_table = build_script_table()
    partial_counts = sample.mapInArrow(
        lambda batches: _count_features(batches, script_table),
        "cell bigint, count double",
    )
    totals = partial_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    counts = np.zeros((len(languages), NUM_SCRIPTS + NUM_FEATURES), np.float32)
    counts.flat[totals["cell"].to_numpy()] = totals["count"].to_numpy()

    observed = np.flatnonzero(counts.any(axis=1))
    script_freqs, ngram_freqs = (
        part / part.sum(axis=1, keepdims=True)
        for part in np.hsplit(counts[observed], [NUM_SCRIPTS])
    )
    log_probability = np.log((1 - SMOOTHING) * ngram_freqs + SMOOTHING / NUM_FEATURES)
    return LanguageModel(
        tuple(languages[i] for i in observed),
        log_probability,
        script_freqs >= MIN_SCRIPT_SHARE,
        script_table,
    )


def identify(
    documents: DataFrame, model: LanguageModel, switch_penalty: float = 12.0
) -> DataFrame:
    """Add `lang_pred`, `score` and `spans` (code point offsets, end exclusive), based only on the full `text`.

    `score` is the fraction of letters in `lang_pred` spans, multiplied by the probability of that language
    given those spans. Null texts and texts without letters get 'und' with score 0, as do all texts if the
    model has no languages. Spans in a script that no language uses are labelled 'und'; a text with only such
    spans gets the most frequent language with score 0. Ties go to the more frequent language. Duplicate rows
    are preserved, and empty input gives empty output. Other columns pass through unless their names collide
    with the three new ones.
    """

    @arrow_udf(PREDICTION_SCHEMA)
    def predict(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _predict(chunk, model, switch_penalty)
                for chunk in split_by_bytes(texts, SUB_BATCH_BYTES)
            ]
        )

    configure_arrow_batch_size(documents.sparkSession)
    predictions = pack_row_struct(
        documents, prediction=predict(_valid_text_or_null())
    ).select("*", "prediction.*")
    return unpack_row_struct(predictions, "lang_pred", "score", "spans")


def filter_identified(
    documents: DataFrame, model: LanguageModel, min_score: float = 0.4
) -> DataFrame:
    """Return the rows, unchanged, that `identify` assigns to a known language with a score of at least `min_score`."""
    identified = identify(pack_row_struct(documents, text=col("text")), model)
    return unpack_row_struct(
        identified.filter(
            (col("lang_pred") != UNDETERMINED) & (col("score") >= min_score)
        )
    )


def viterbi(
    scores: np.ndarray, lengths: np.ndarray, switch_penalty: float
) -> np.ndarray:
    """Decode the best state (row of `scores`) for each word (column) in consecutive texts of the given lengths.

    Decoding is vectorized across texts: words are arranged in time-major order, longest text first, so that
    each step operates on one contiguous slice.
    """
    longest_first = np.argsort(-lengths, kind="stable")
    active_counts = np.searchsorted(
        -lengths[longest_first], -np.arange(lengths.max(initial=0))
    )
    text_starts = lengths_to_offsets(lengths)[longest_first]
    word_order = text_starts[
        concat_ranges(np.zeros_like(active_counts), active_counts)
    ] + np.repeat(np.arange(len(active_counts)), active_counts)
    steps = list(
        zip(lengths_to_offsets(active_counts).tolist(), active_counts.tolist())
    )

    # After the forward pass, `path_scores` holds the best path score into each state, minus the best overall.
    path_scores = scores.take(word_order, axis=1)
    prev_scores = np.zeros((len(scores), len(lengths)), scores.dtype)
    for start, count in steps:
        step_scores = path_scores[:, start : start + count]
        step_scores += np.maximum(prev_scores[:, :count], -switch_penalty)
        step_scores -= step_scores.max(axis=0)
        prev_scores = step_scores

    path = path_scores.argmax(axis=0)
    positions = np.arange(len(word_order))
    next_states = path[:0]
    for start, count in reversed(steps):
        continuing = slice(start, start + len(next_states))
        np.copyto(
            path[continuing],
            next_states,
            where=path_scores[next_states, positions[continuing]] >= -switch_penalty,
        )
        next_states = path[start : start + count]
    states = np.empty_like(path)
    states[word_order] = path
    return states


def _valid_text_or_null() -> Column:
    return when(col("text").rlike(r"\p{L}"), make_valid_utf8("text"))


def _hash_ngrams(spellings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return hashes of the n-grams ending at each letter and word end (one row per n), and each word's start column."""
    data, offsets = get_utf8_bytes(spellings)
    offsets = offsets // 4
    code_points = np.insert(data.view(np.uint32), offsets[1:], 0)
    features = np.empty((MAX_NGRAM_LENGTH, len(code_points)), np.uint32)
    hashes = np.zeros_like(code_points)
    for order in range(MAX_NGRAM_LENGTH):
        context = np.roll(np.where(code_points == 0, 0, hashes), 1)
        hashes = (
            (context ^ (context >> 15)) + code_points + np.uint32(order << 24)
        ) * np.uint32(0x9E3779B1)
        features[order] = hashes >> (32 - FEATURE_BITS)
    return features, offsets[:-1] + np.arange(len(spellings))


def _count_features(
    batches: Iterator[pa.RecordBatch], script_table: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield per-script word counts and n-gram counts as sparse cells of a matrix with one row per language."""
    totals = defaultdict(lambda: np.zeros(NUM_SCRIPTS + NUM_FEATURES))
    for batch in batches:
        languages = batch["language"].to_numpy()
        for language in np.unique(languages).tolist():
            for texts in split_by_bytes(
                batch["text"].filter(languages == language), SUB_BATCH_BYTES
            ):
                words = split_words(texts, script_table)
                features, word_starts = _hash_ngrams(words.spellings)
                weights = np.repeat(
                    np.bincount(words.spelling),
                    np.diff(word_starts, append=features.shape[1]),
                )
                totals[language][:NUM_SCRIPTS] += np.bincount(
                    words.script, minlength=NUM_SCRIPTS
                )
                totals[language][NUM_SCRIPTS:] += np.bincount(
                    features.ravel(), np.tile(weights, MAX_NGRAM_LENGTH), NUM_FEATURES
                )
    for language, counts in totals.items():
        nonzero = np.flatnonzero(counts)
        yield pa.record_batch(
            {"cell": language * len(counts) + nonzero, "count": counts[nonzero]}
        )


def _predict(
    texts: pa.Array, model: LanguageModel, switch_penalty: float
) -> pa.StructArray:
    words = split_words(texts, model.script_of)
    word_counts = np.bincount(words.text, minlength=len(texts))
    scores = model.word_scores(words)
    states = viterbi(scores, word_counts, switch_penalty)

    labels = pa.array([*model.languages, UNDETERMINED])
    undetermined_state = len(model.languages)
    letter_counts = np.bincount(
        words.text * len(labels) + states,
        words.end - words.start,
        len(texts) * len(labels),
    )
    letter_counts = letter_counts.reshape(len(texts), len(labels))
    letter_shares = letter_counts / np.maximum(
        letter_counts.sum(axis=1, keepdims=True), 1
    )
    letter_shares[:, undetermined_state] = 0
    predicted = np.where(
        word_counts > 0, letter_shares.argmax(axis=1), undetermined_state
    )

    matches_prediction = states == predicted[words.text]
    evidence = np.column_stack(
        [
            np.bincount(words.text, np.where(matches_prediction, row, 0), len(texts))
            for row in scores
        ]
    )
    odds = np.exp(evidence - evidence.max(axis=1, keepdims=True))
    confidence = (letter_shares * odds / odds.sum(axis=1, keepdims=True))[
        np.arange(len(texts)), predicted
    ]
    columns = [
        labels.take(predicted),
        confidence,
        _build_spans(words, states, labels, len(texts)),
    ]
    return pa.StructArray.from_arrays(columns, ["lang_pred", "score", "spans"])


def _build_spans(
    words: Words, states: np.ndarray, labels: pa.Array, num_texts: int
) -> pa.Array:
    span_keys = words.text * len(labels) + states
    first_words = np.flatnonzero(np.diff(span_keys, prepend=-1))
    last_words = np.flatnonzero(np.diff(span_keys, append=-1))
    columns = [
        labels.take(states[first_words]),
        words.start[first_words],
        words.end[last_words],
    ]
    spans = pa.StructArray.from_arrays(columns, ["lang", "start", "end"])
    return to_list_array(
        spans, np.bincount(words.text[first_words], minlength=num_texts)
    )
