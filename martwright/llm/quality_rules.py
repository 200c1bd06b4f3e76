"""Quality rules whose thresholds adapt to each language and source.

A fixed threshold on word length or symbol ratio does not generalise across text types. Instead, each signal
gets a quantile sketch per language and source, and a document fails a rule when it falls far outside its
group's interquartile range (IQR). Unlike a percentile cutoff, this drops nothing from a source without outliers.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat_ws,
    expr,
    flatten,
    get,
    greatest,
    length,
    lit,
    map_from_entries,
    md5,
    regexp_count,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from martwright.llm import quantile_sketch
from martwright.llm.frames import (
    evaluate_once,
    pack_row_struct,
    text_or_empty,
    unpack_row_struct,
)
from martwright.operators.joins import skew_join
from martwright.runtime.scratch import materialize

WHITESPACE_CHARS = r"\x20\x09-\x0D"
SYMBOL_PATTERN = r"[#*$%&|<>]"
WINDOW_WORDS = 3
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
GROUP_COLUMNS = ("lang", "source")


@dataclass(frozen=True)
class QualityRule:
    """An outlier rule that rejects unusually high values of a signal (and low ones, if `two_sided`).

    `signal` is a SQL expression over the columns from `add_text_stats`. `least_spread` is a lower bound on
    the IQR, for groups where most documents have the same value.
    """

    name: str
    signal: str
    least_spread: float
    two_sided: bool = False


RULES = (
    QualityRule("word_length", "try_divide(word_chars, n_words)", 0.5, two_sided=True),
    QualityRule("symbols", "try_divide(n_symbols, word_chars)", 0.01),
    QualityRule("capitals", "try_divide(n_capitals, word_chars)", 0.05),
    QualityRule("repeated_lines", "try_divide(n_dup_lines, n_lines)", 0.15),
    QualityRule("repeated_words", "try_divide(n_repeat_words, n_words)", 0.15),
)


def add_text_stats(documents: DataFrame) -> DataFrame:
    """Add counts over the full `text`, and `base_failed` for texts too short or repetitive for any corpus.

    Words are delimited by ASCII whitespace. `n_lines` counts non-blank lines, `n_dup_lines` those that duplicate
    an earlier line, and `n_repeat_words` the words covered by a word trigram that occurs more than once.
    """
    text = text_or_empty()
    tokenized = pack_row_struct(
        documents,
        text=text,
        words=regexp_extract_all(text, lit(f"[^{WHITESPACE_CHARS}]+"), 0),
        lines=F.filter(
            split(text, "\n"), lambda line: line.rlike(f"[^{WHITESPACE_CHARS}]")
        ),
    )
    counts = {
        "n_words": size("words"),
        "word_chars": length(concat_ws("", "words")),
        "n_symbols": regexp_count("text", lit(SYMBOL_PATTERN)),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(col("words")),
        "n_lines": size("lines"),
        "n_capitals": regexp_count("text", lit(r"\p{Lu}")),
    }
    base_failed = expr(
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    )
    text_stats = tokenized.withColumns(
        {name: count.cast("bigint") for name, count in counts.items()}
    )
    return unpack_row_struct(
        text_stats.withColumn("base_failed", base_failed), *counts, "base_failed"
    )


def build_signal_sketches(
    text_stats: DataFrame, rules: Sequence[QualityRule] = RULES
) -> DataFrame:
    """Build a sketch per language, source and `rule`. The result can be stored and unioned with later batches."""
    stack_args = ", ".join(f"'{rule.name}', double({rule.signal})" for rule in rules)
    values = text_stats.filter("NOT base_failed").selectExpr(
        *GROUP_COLUMNS, f"stack({len(rules)}, {stack_args}) AS (rule, value)"
    )
    return quantile_sketch.sketch(values, [*GROUP_COLUMNS, "rule"], "value")


def compute_quartiles(sketches: DataFrame, min_documents: int = 30) -> DataFrame:
    """Return a `quartiles` map per language and source, from each rule to its signal's `lower` and `upper` quartile.

    Groups with fewer than `min_documents` fall back to the merged sketch for their language, then for the corpus.
    """
    scopes = {
        "own": [*GROUP_COLUMNS, "rule"],
        "of_language": ["lang", "rule"],
        "of_corpus": ["rule"],
    }
    estimates = {}
    for scope, group_cols in scopes.items():
        has_enough_documents = col("weight") >= (
            0 if scope == "of_corpus" else min_documents
        )
        quartiles = when(has_enough_documents, struct("lower", "upper")).alias(scope)
        estimates[scope] = quantile_sketch.estimate_quantiles(
            sketches, group_cols, {"lower": 0.25, "upper": 0.75}
        ).select(*group_cols, quartiles)
    with_language = skew_join(
        estimates["own"],
        estimates["of_language"],
        scopes["of_language"],
        nulls_match=True,
    )
    entries = collect_list(struct("rule", coalesce(*scopes)))
    grouped = skew_join(with_language, estimates["of_corpus"], "rule").groupBy(
        *GROUP_COLUMNS
    )
    return grouped.agg(map_from_entries(entries).alias("quartiles"))


def apply_rules(
    text_stats: DataFrame,
    quartiles: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    iqr_multiplier: float = 3.0,
) -> DataFrame:
    """Add `kept` and `failed_rules`, the rules whose signal is over `iqr_multiplier` IQRs beyond the `quartiles`."""
    signals = struct(*(expr(rule.signal).alias(rule.name) for rule in rules))
    packed = pack_row_struct(
        text_stats,
        signals=signals,
        **{name: col(name) for name in (*GROUP_COLUMNS, "base_failed")},
    )
    failed_rules = array_compact(
        array(
            *(when(_violates_rule(rule, iqr_multiplier), rule.name) for rule in rules)
        )
    )
    evaluated = skew_join(
        packed, quartiles, GROUP_COLUMNS, nulls_match=True
    ).withColumn("failed_rules", failed_rules)
    passes_rules = expr("NOT base_failed AND size(failed_rules) = 0")
    return unpack_row_struct(
        evaluated.withColumn("kept", passes_rules), "kept", "failed_rules"
    )


def grade(
    documents: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    iqr_multiplier: float = 3.0,
) -> DataFrame:
    """Return every row with `text` dropped and the columns from `add_text_stats` and `apply_rules` added.

    Null or empty text has zero counts and fails. A null `lang` or `source` is treated as a regular group key.
    Duplicate rows are all preserved and counted, identical texts in a group get the same result, and a value
    exactly on a threshold passes. Texts of any length are read once and never shuffled.
    """
    text_stats = materialize(add_text_stats(documents).drop("text"))
    return apply_rules(
        text_stats,
        compute_quartiles(build_signal_sketches(text_stats, rules)),
        rules,
        iqr_multiplier,
    )


def filter_by_quality(
    documents: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    iqr_multiplier: float = 3.0,
) -> DataFrame:
    """Return the input rows that pass `grade`, unchanged."""
    key = {"lang": col("lang"), "source": col("source"), "digest": md5("text")}
    passed = grade(
        documents.withColumns(key).select("text", *key), rules, iqr_multiplier
    ).filter("kept")
    return unpack_row_struct(
        skew_join(
            pack_row_struct(documents, **key),
            passed.select(*key).distinct(),
            list(key),
            "semi",
            nulls_match=True,
        )
    )


def _violates_rule(rule: QualityRule, iqr_multiplier: float) -> Column:
    signal = col("signals")[rule.name]
    quartiles = col("quartiles")[rule.name]
    margin = iqr_multiplier * greatest(
        quartiles["upper"] - quartiles["lower"], lit(rule.least_spread)
    )
    too_high = signal > quartiles["upper"] + margin
    return (
        too_high | (signal < quartiles["lower"] - margin)
        if rule.two_sided
        else too_high
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a repeated n-gram.

    Sorting makes duplicate n-grams adjacent. They are first sorted as 64-bit integers, with a hash in the high 32 bits
    and the start index in the low 32 bits. Only those with a duplicate hash are then built and sorted as strings.
    """
    num_ngrams = size(words) - (WINDOW_WORDS - 1)

    def get_ngram(start: Column) -> list[Column]:
        return [get(words, start + offset) for offset in range(WINDOW_WORDS)]

    def encode_ngram(start: Column) -> Column:
        return shiftleft(F.hash(*get_ngram(start)).cast("bigint"), 32).bitwiseOR(start)

    def decode_ngram(encoded: Column) -> Column:
        start = encoded.bitwiseAND(2**32 - 1).cast("int")
        return struct(
            concat_ws(" ", *get_ngram(start)).alias("words"), start.alias("start")
        )

    candidates = _find_duplicate_entries(
        transform(sequence(lit(0), num_ngrams - 1), encode_ngram),
        lambda encoded: shiftright(encoded, 32),
    )
    starts = _find_duplicate_entries(
        transform(candidates, decode_ngram), lambda ngram: ngram["words"]
    )["start"]
    positions = flatten(
        transform(
            starts,
            lambda start: array(*(start + offset for offset in range(WINDOW_WORDS))),
        )
    )
    return when(num_ngrams > 1, size(array_distinct(positions))).otherwise(0)


def _find_duplicate_entries(entries: Column, key: Callable[[Column], Column]) -> Column:
    """Return the entries whose `key` occurs more than once. The key must be a prefix of the entries' sort order."""

    def filter_adjacent_duplicates(sorted_entries: Column) -> Column:
        return F.filter(
            sorted_entries,
            lambda entry, i: key(entry).isin(
                *(key(get(sorted_entries, i + offset)) for offset in (-1, 1))
            ),
        )

    return evaluate_once(sort_array(entries), filter_adjacent_duplicates)
