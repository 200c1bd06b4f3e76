"""Bin packing on a length histogram, using Martello-Toth reduction followed by best-fit decreasing.

Items of equal length are interchangeable, as are bins with the same content. Both are processed in
bulk, so time and memory scale with the bin capacity rather than the number of items.
"""

from bisect import bisect_left, bisect_right, insort
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from itertools import islice
from typing import NamedTuple

import numpy as np


class BinPattern(NamedTuple):
    """A count of identical `bins` and the `content` of each, as (item length, item count) pairs."""

    bins: int
    content: tuple[tuple[int, int], ...]


def plan_bins(histogram: Mapping[int, int], capacity: int) -> list[BinPattern]:
    """Return bin patterns that pack each histogram item exactly once. Lengths must be from 1 to `capacity`."""
    fixed_patterns, remaining_histogram = reduce_instance(histogram, capacity)
    return fixed_patterns + best_fit_decreasing(remaining_histogram, capacity)


def reduce_instance(
    histogram: Mapping[int, int], capacity: int
) -> tuple[list[BinPattern], dict[int, int]]:
    """Return bins of up to three items that belong to an optimal packing, and the histogram of remaining items.

    Set A *dominates* set B if B can be partitioned into subsets that each fit in place of a distinct item of A.
    A set that dominates all feasible sets containing one of its items can be fixed (Martello and Toth, 1990).
    Removing items only removes alternatives, so the set is fixed as many times as the item counts allow, which
    may enable further reductions.
    """
    counts = np.zeros(capacity + 1, np.int64)
    counts[list(histogram)] = list(histogram.values())
    fixed_patterns, previous_count = [], None
    while previous_count != len(fixed_patterns):
        previous_count = len(fixed_patterns)
        for length in np.flatnonzero(counts)[::-1].tolist():
            while counts[length] and (
                dominant_set := _find_dominant_set(counts, length, capacity)
            ):
                content = tuple(Counter(dominant_set).items())
                num_bins = min(
                    int(counts[item_length]) // item_count
                    for item_length, item_count in content
                )
                for item_length, item_count in content:
                    counts[item_length] -= num_bins * item_count
                fixed_patterns.append(BinPattern(num_bins, content))
    return fixed_patterns, {
        length: int(counts[length]) for length in np.flatnonzero(counts).tolist()
    }


def best_fit_decreasing(
    histogram: Mapping[int, int], capacity: int
) -> list[BinPattern]:
    """Assign each item, longest first, to the fullest bin with enough free space."""
    patterns_by_space = defaultdict(list)
    free_spaces = []

    def add_pattern(free_space: int, num_bins: int, content: tuple) -> None:
        if num_bins:
            if not patterns_by_space[free_space]:
                insort(free_spaces, free_space)
            patterns_by_space[free_space].append(BinPattern(num_bins, content))

    add_pattern(capacity, sum(histogram.values()), ())
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            free_space = free_spaces[bisect_left(free_spaces, length)]
            num_bins, content = patterns_by_space[free_space].pop()
            if not patterns_by_space[free_space]:
                del free_spaces[bisect_right(free_spaces, free_space) - 1]
            # The chosen bin remains the best fit for items of this length until no more fit.
            items_per_bin = min(free_space // length, remaining)
            bins_used = min(num_bins, remaining // items_per_bin)
            add_pattern(free_space, num_bins - bins_used, content)
            add_pattern(
                free_space - items_per_bin * length,
                bins_used,
                (*content, (length, items_per_bin)),
            )
            remaining -= bins_used * items_per_bin
    return [
        pattern
        for free_space in free_spaces
        for pattern in patterns_by_space[free_space]
        if pattern.content
    ]


def _find_dominant_set(
    counts: np.ndarray, length: int, capacity: int
) -> tuple[int, ...] | None:
    """Return the item lengths of a dominant set containing `length`, or None if dominance cannot be proven."""
    free_space = capacity - length
    other_counts = counts[: free_space + 1] - (np.arange(free_space + 1) == length)
    candidates = np.flatnonzero(other_counts)
    if not len(candidates):
        return (length,)
    largest = int(candidates[-1])
    smallest = list(islice(_iter_item_lengths(other_counts, candidates), 3))
    if largest == free_space or len(smallest) == 1 or sum(smallest[:2]) > free_space:
        return length, largest
    if len(smallest) == 3 and sum(smallest) <= free_space:
        return None

    # Two more items fit, but not three. Pair each candidate with the longest equal or shorter item that fits.
    limits = np.minimum(
        free_space - candidates,
        np.where(other_counts[candidates] > 1, candidates, candidates - 1),
    )
    pair_indices = np.searchsorted(candidates, limits, "right") - 1
    longer = candidates[pair_indices >= 0]
    shorter = candidates[pair_indices[pair_indices >= 0]]
    exceeds_largest = longer + shorter > largest
    if not exceeds_largest.any():
        return length, largest
    if longer[-1] == largest and shorter[exceeds_largest].max() <= shorter[-1]:
        return length, largest, int(shorter[-1])
    return None


def _iter_item_lengths(counts: np.ndarray, lengths: np.ndarray) -> Iterator[int]:
    return (int(length) for length in lengths for _ in range(counts[length]))
