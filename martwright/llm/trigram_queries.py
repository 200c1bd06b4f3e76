"""Convert a regular expression to a Boolean trigram query that every matching text satisfies.

Based on Cox, "Regular Expression Matching with a Trigram Index" (2012). Trigrams are lowercase
ASCII. Subpatterns that cannot be expanded are assumed to match anything, so a query may produce
false positives but never false negatives.
"""

import re
from collections.abc import Iterable
from re import _constants as op
from re import _parser as syntax
from typing import NamedTuple

# Subpatterns that match more than this many strings are not expanded.
MAX_EXPANSIONS = 8


class Clause(NamedTuple):
    """An AND of `terms` if `needs_all` is set, otherwise an OR. Each term is a trigram or a nested clause."""

    needs_all: bool
    terms: frozenset


type Query = Clause | str

# An empty AND clause, which matches every text.
MATCH_ALL = Clause(True, frozenset())


def build_trigram_query(pattern: str) -> Query:
    """Build a query that every matching text satisfies, or return `MATCH_ALL` if no trigram is required.

    Patterns run in Java but are analysed with Python's parser. Patterns that use syntax on which the two
    differ, such as nested character classes or \\p, fall back to `MATCH_ALL`.
    """
    if re.search(r"\[(?:\\.|[^\]\\])*(?:\[|&&)|\\v", pattern):
        return MATCH_ALL
    try:
        return _build_sequence_query(syntax.parse(pattern))
    except re.error:
        return MATCH_ALL


def trigrams_of(query: Query) -> set[str]:
    """Return all trigrams referenced by the query."""
    return (
        {query}
        if isinstance(query, str)
        else set().union(*map(trigrams_of, query.terms))
    )


def _all_of(queries: Iterable[Query]) -> Query:
    terms = frozenset(queries) - {MATCH_ALL}
    return next(iter(terms)) if len(terms) == 1 else Clause(True, terms)


def _any_of(queries: Iterable[Query]) -> Query:
    terms = frozenset(queries)
    if MATCH_ALL in terms:
        return MATCH_ALL
    return next(iter(terms)) if len(terms) == 1 else Clause(False, terms)


def _contains_one_of(expansions: set[str]) -> Query:
    return _any_of(
        _all_of(text[start : start + 3] for start in range(len(text) - 2))
        for text in expansions
    )


def _build_sequence_query(nodes: Iterable) -> Query:
    """Expand each run of simple nodes and build a query that requires one expansion from every run."""
    required, run_expansions = [], {""}
    for node in nodes:
        expansions = _expand_node(node)
        if extended := _concat_expansions(run_expansions, expansions):
            run_expansions = extended
        else:
            required += [
                _contains_one_of(run_expansions),
                MATCH_ALL if expansions else _build_inner_query(node),
            ]
            run_expansions = expansions or {""}
    return _all_of([*required, _contains_one_of(run_expansions)])


def _build_inner_query(node: tuple) -> Query:
    match node:
        case (op.SUBPATTERN, (*_, body)) | (op.ATOMIC_GROUP, body):
            return _build_sequence_query(body)
        case (op.BRANCH, (_, alternatives)):
            return _any_of(map(_build_sequence_query, alternatives))
        case (
            op.MAX_REPEAT | op.MIN_REPEAT | op.POSSESSIVE_REPEAT,
            (min_count, _, body),
        ) if (
            min_count > 0
        ):
            return _build_sequence_query(list(body) * min(min_count, 3))
    return MATCH_ALL


def _expand_node(node: tuple) -> set[str] | None:
    """Return all strings the node matches, lowercased, or None if there are too many or any is non-ASCII."""
    match node:
        case (op.LITERAL, code) if code < 128:
            return {chr(code).lower()}
        case (op.AT | op.ASSERT | op.ASSERT_NOT, _):
            return {""}
        case (op.RANGE, (first, last)) if last - first < MAX_EXPANSIONS:
            return _union_expansions(
                _expand_node((op.LITERAL, code)) for code in range(first, last + 1)
            )
        case (op.IN, members):
            return _union_expansions(map(_expand_node, members))
        case (op.BRANCH, (_, alternatives)):
            return _union_expansions(map(_expand_sequence, alternatives))
        case (op.SUBPATTERN, (*_, body)):
            return _expand_sequence(body)
        case (op.MAX_REPEAT | op.MIN_REPEAT, (min_count, max_count, body)) if (
            max_count <= MAX_EXPANSIONS
        ):
            return _union_expansions(
                _expand_sequence(list(body) * count)
                for count in range(min_count, max_count + 1)
            )
    return None


def _expand_sequence(nodes: Iterable) -> set[str] | None:
    expansions = {""}
    for node in nodes:
        expansions = _concat_expansions(expansions, _expand_node(node))
    return expansions


def _concat_expansions(
    prefixes: set[str] | None, suffixes: set[str] | None
) -> set[str] | None:
    return (
        _union_expansions(
            {prefix + suffix for suffix in suffixes} for prefix in prefixes
        )
        if prefixes and suffixes
        else None
    )


def _union_expansions(expansion_sets: Iterable[set[str] | None]) -> set[str] | None:
    expansion_sets = list(expansion_sets)
    combined = None if None in expansion_sets else set().union(*expansion_sets)
    return combined if combined and len(combined) <= MAX_EXPANSIONS else None
