"""Secret detection in text using a trigram inverted index.

Each rule's regex is converted to a Boolean query over trigrams. The postings for those trigrams identify
each rule's candidate documents, and the regex runs only on those. A rule with no required trigrams runs
on every text. The cost of the index is nearly independent of the number of rules.
"""

import operator
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_join,
    arrays_zip,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    decode,
    encode,
    explode_outer,
    flatten,
    get,
    greatest,
    length,
    lit,
    log2,
    lower,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from martwright.llm.frames import (
    ROW_COLUMN,
    evaluate_once,
    pack_row_struct,
    unpack_row_struct,
)
from martwright.llm.trigram_queries import (
    MATCH_ALL,
    Query,
    build_trigram_query,
    trigrams_of,
)
from martwright.operators.joins import skew_join
from martwright.runtime.scratch import materialize

# Texts are indexed in chunks of this many bytes, so the cost per trigram does not grow with text length.
PIECE_BYTES = 1024


@dataclass(frozen=True)
class SecretRule:
    """A regex rule that detects one kind of secret.

    Leftmost, non-overlapping matches of `pattern` are reported if capture `group` has at least `min_length`
    characters. The pattern must not match the empty string.
    """

    kind: str
    pattern: str
    min_length: int = 1
    group: int = 0


# Assignments to credential-like names, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        12,
        2,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", 18),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)
# The published formats of widely used tokens and keys.
FORMAT_RULES = (
    SecretRule("github", r"\bgh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe", r"\b[sr]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("google", r"\bAIza[A-Za-z0-9_-]{35}"),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule("bearer", r"\bBearer [A-Za-z0-9._~+/-]{24,}=*"),
    SecretRule("url_password", r"://[^\s:/@]+:[^\s:/@]+@"),
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:[A-Za-z0-9+/=\s]+-----END [A-Z ]*PRIVATE KEY-----)?",
    ),
)
RULES = BASE_RULES + FORMAT_RULES


def build_index(
    documents: DataFrame, trigrams: Collection[str] | None = None
) -> DataFrame:
    """Build postings (three-byte `trigram`, `doc_id`) from the lowercased texts, optionally limited to `trigrams`.

    A stored index of all trigrams can be reused for rules added later.
    """
    text_bytes = lower("text").cast("binary")

    def split_into_chunks(content: Column) -> Column:
        starts = sequence(lit(1), greatest(length(content), lit(1)), lit(PIECE_BYTES))
        return transform(
            starts, lambda start: F.substring(content, start, PIECE_BYTES + 2)
        )

    chunks = documents.select(
        "doc_id",
        explode_outer(evaluate_once(text_bytes, split_into_chunks)).alias("piece"),
    ).filter("length(piece) > 2")
    postings = chunks.selectExpr(
        "doc_id", "piece", "explode(sequence(1, length(piece) - 2)) AS start"
    ).select(F.substring("piece", "start", 3).alias("trigram"), "doc_id")
    if trigrams is not None:
        # Cast to string: Spark's `isin` uses a hash set for strings but a tree set for binary values.
        postings = postings.filter(col("trigram").cast("string").isin(sorted(trigrams)))
    return postings.distinct()


def find_candidates(index: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Return each `doc_id` that satisfies an indexed rule's trigram query, with the matching rules in `kinds`."""
    queries = _get_index_queries(rules)
    postings = index.select("doc_id", col("trigram").cast("string")).filter(
        col("trigram").isin(_get_query_trigrams(rules))
    )
    doc_trigrams = postings.groupBy("doc_id").agg(
        collect_set("trigram").alias("trigrams")
    )
    matched_kinds = array(
        *(when(_matches_query(query), kind) for kind, query in queries)
    ).cast("array<string>")
    return doc_trigrams.select(
        "doc_id", array_compact(matched_kinds).alias("kinds")
    ).filter("size(kinds) > 0")


def scan(
    documents: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    index: DataFrame | None = None,
) -> DataFrame:
    """Add the `secrets` in the full `text`: `start` and `end` (zero-based code points, end exclusive) and `kind`.

    Spans are sorted by start, then by rule order; spans from different rules may overlap. Null or empty
    text has no secrets. Each row is verified against its own text, so null and duplicate ids are supported.
    Empty input returns no rows. All columns pass through, except that an existing `secrets` is replaced.

    If no `index` is given, one is built for only the trigrams that the rules use.
    """
    return unpack_row_struct(_add_secret_spans(documents, rules, index), "secrets")


def redact(
    documents: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    placeholder: str = "[REDACTED]",
) -> DataFrame:
    """Replace each secret, or run of overlapping secrets, with one `placeholder`. Other rows pass through unchanged."""
    text = col(f"{ROW_COLUMN}.text")
    secrets = col("secrets")
    redacted = when(
        size(secrets) > 0, array_join(_split_around_secrets(text, secrets), placeholder)
    ).otherwise(text)
    return unpack_row_struct(
        _add_secret_spans(documents, rules, None).withColumn(
            ROW_COLUMN, col(ROW_COLUMN).withField("text", redacted)
        )
    )


def _add_secret_spans(
    documents: DataFrame, rules: Sequence[SecretRule], index: DataFrame | None
) -> DataFrame:
    """Pack each row into a struct and add its `secrets`."""
    index = (
        build_index(documents, _get_query_trigrams(rules)) if index is None else index
    )
    candidates = materialize(find_candidates(index, rules))
    joined = skew_join(
        pack_row_struct(documents, doc_id=col("doc_id")),
        candidates,
        "doc_id",
        nulls_match=True,
    )

    text = col(f"{ROW_COLUMN}.text")
    indexed_kinds = {kind for kind, _ in _get_index_queries(rules)}
    spans_by_rule = []
    for rank, rule in enumerate(rules):
        is_candidate = (
            array_contains("kinds", rule.kind)
            if rule.kind in indexed_kinds
            else text.rlike(rule.pattern)
        )
        spans_by_rule.append(when(is_candidate, _find_match_spans(text, rule, rank)))
    sorted_spans = sort_array(flatten(array_compact(array(*spans_by_rule))))
    return joined.withColumn(
        "secrets", transform(sorted_spans, lambda span: span.dropFields("rank"))
    )


def _get_index_queries(rules: Sequence[SecretRule]) -> list[tuple[str, Query]]:
    if len({rule.kind for rule in rules}) < len(rules):
        raise ValueError("Each rule needs a kind of its own.")
    return [
        (rule.kind, query)
        for rule in rules
        if (query := build_trigram_query(rule.pattern)) != MATCH_ALL
    ]


def _get_query_trigrams(rules: Sequence[SecretRule]) -> list[str]:
    return sorted(
        set().union(*(trigrams_of(query) for _, query in _get_index_queries(rules)))
    )


def _matches_query(query: Query) -> Column:
    if isinstance(query, str):
        return array_contains("trigrams", query)
    return reduce(
        operator.and_ if query.needs_all else operator.or_,
        map(_matches_query, query.terms),
    )


def _find_match_spans(text: Column, rule: SecretRule, rank: int) -> Column:
    """Return the match spans for one rule.

    Spark does not expose match offsets, so they are computed as a running sum of gap and match lengths.
    """

    def get_lengths(substrings: Column, name: str) -> Column:
        return transform(substrings, lambda substring: length(substring)).alias(name)

    def build_spans(segments: Column) -> Column:
        def build_span(segment: Column, end: Column) -> Column:
            fields = {
                "start": end - segment["match"],
                "rank": lit(rank),
                "end": end,
                "kind": lit(rule.kind),
            }
            return when(
                segment["judged"] >= rule.min_length,
                struct(*(v.alias(name) for name, v in fields.items())),
            )

        ends = _prefix_scan(
            transform(segments, lambda segment: segment["gap"] + segment["match"]),
            operator.add,
        )
        return array_compact(zip_with(segments, ends, build_span))

    pattern = lit(rule.pattern)
    segment_lengths = arrays_zip(
        get_lengths(split(text, pattern), "gap"),
        get_lengths(regexp_extract_all(text, pattern, 0), "match"),
        get_lengths(regexp_extract_all(text, pattern, rule.group), "judged"),
    )
    return evaluate_once(segment_lengths, build_spans)


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the running sum or maximum of non-negative values.

    Uses recursive doubling (a Hillis-Steele scan), because appending one element at a time is quadratic.
    """

    def apply_step(acc: Column, step: Column) -> Column:
        stride = call_function("shiftleft", lit(1), step)
        return transform(
            acc, lambda value, i: combine(value, coalesce(get(acc, i - stride), lit(0)))
        )

    return aggregate(
        sequence(lit(0), log2(size(values) + 1).cast("int")), values, apply_step
    )


def _split_around_secrets(text: Column, secrets: Column) -> Column:
    """Return the substrings of `text` before, between and after its secrets."""
    gap_starts = concat(array(lit(0)), _prefix_scan(secrets["end"], greatest)).alias(
        "start"
    )
    gap_ends = concat(secrets["start"], array(length(text))).alias("end")
    gaps = F.filter(
        arrays_zip(gap_starts, gap_ends),
        lambda gap, i: (gap["start"] < gap["end"]) | i.isin(0, size(secrets)),
    )

    # UTF-32 is fixed-width, so slicing needs no scan from the start. The decoder strips the prepended BOM.
    def extract_gap(utf32_bytes: Column, gap: Column) -> Column:
        gap_bytes = F.substring(
            utf32_bytes, 4 * gap["start"] + 1, 4 * (gap["end"] - gap["start"])
        )
        return decode(concat(lit("\ufeff".encode("utf-32-be")), gap_bytes), "UTF-32")

    return evaluate_once(
        encode(text, "UTF-32"),
        lambda utf32_bytes: transform(gaps, lambda gap: extract_gap(utf32_bytes, gap)),
    )
