"""Brute-force reference implementations of the operators."""

import re
from collections import Counter
from collections.abc import Iterable, Mapping
from itertools import combinations

import numpy as np

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def compute_text_counts(text: str | None) -> tuple[int, int, int, int, int]:
    """Count words, characters in words, symbols, duplicate lines, and words in repeated trigrams."""
    text = text or ""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def shingles(text: str | None) -> set[tuple[str, ...]]:
    words = WORD.findall(re.sub("[A-Z]+", lambda match: match[0].lower(), text or ""))
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in parent}


def group_near_duplicate_texts(texts: Mapping[int, str | None]) -> dict[int, int]:
    shingle_sets = {doc_id: shingles(text) for doc_id, text in texts.items()}
    pairs = combinations([doc_id for doc_id in shingle_sets if shingle_sets[doc_id]], 2)
    return components(
        shingle_sets,
        (
            (a, b)
            for a, b in pairs
            if 4 * len(shingle_sets[a] & shingle_sets[b])
            >= 3 * len(shingle_sets[a] | shingle_sets[b])
        ),
    )


def build_adjacency_matrix(vectors: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Build a boolean matrix linking vectors with the same label and cosine similarity >= 0.98, without self-loops."""
    unit_vectors = vectors.astype(float) / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    return (
        (unit_vectors @ unit_vectors.T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(len(unit_vectors), dtype=bool)
    )


def find_secrets(text: str | None, rules: Iterable) -> list[tuple[int, int, str]]:
    matches = [
        (match.start(), rank, match.end(), rule.kind)
        for rank, rule in enumerate(rules)
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_length
    ]
    return [(start, end, kind) for start, _, end, kind in sorted(matches)]


def best_fit_loads(lengths: Iterable[int], capacity: int) -> list[int]:
    bin_loads = []
    for length in sorted(lengths, reverse=True):
        best_load = max(
            (load for load in bin_loads if load + length <= capacity), default=0
        )
        if best_load:
            bin_loads.remove(best_load)
        bin_loads.append(best_load + length)
    return sorted(bin_loads)


def min_bin_count(lengths: list[int], capacity: int) -> int:
    """Return the optimal bin count by dynamic programming, tracking (bin count, last bin's load) per item subset."""
    best = [(0, capacity)]
    for subset in range(1, 1 << len(lengths)):
        transitions = (
            (best[subset ^ 1 << item], length)
            for item, length in enumerate(lengths)
            if subset >> item & 1
        )
        best.append(
            min(
                (n, load + size) if load + size <= capacity else (n + 1, size)
                for (n, load), size in transitions
            )
        )
    return best[-1][0]
