"""Bin packing on a histogram of lengths: Martello-Toth reduction, then best-fit decreasing for the remainder.

Items of equal length are interchangeable, so a plan only records how many bins hold each combination of lengths.
Plan size and running time depend only on the bin capacity, not on the number of items.
"""

from bisect import bisect_left, insort
from collections import Counter
from typing import NamedTuple

import numpy as np


class Pattern(NamedTuple):
    """A packing pattern repeated ``bins`` times. ``contents`` holds the (length, item count) pairs of one bin."""

    bins: int
    contents: tuple[tuple[int, int], ...]


def plan_bins(counts: np.ndarray) -> list[Pattern]:
    """Pack ``counts[length]`` items of each positive length into bins of capacity ``len(counts) - 1``."""
    fixed_patterns, remaining_counts = fix_dominant_bins(counts)
    return fixed_patterns + best_fit(remaining_counts)


def fix_dominant_bins(counts: np.ndarray) -> tuple[list[Pattern], np.ndarray]:
    """Return patterns that belong to some optimal packing, and the counts of the remaining items.

    Bin A dominates bin B if B's items can be partitioned so that each subset fits in place of one of A's items.
    A bin that dominates all others containing a given item can be fixed without losing optimality. Removing
    items only eliminates alternatives, so the pattern is repeated while enough items remain.
    """
    counts, fixed_patterns, prev_num_fixed = counts.copy(), [], -1
    while len(fixed_patterns) > prev_num_fixed:
        prev_num_fixed = len(fixed_patterns)
        for length in np.flatnonzero(counts)[::-1].tolist():
            while (
                counts[length]
                and (dominant_items := _find_dominant_items(counts, length)) is not None
            ):
                contents = tuple(Counter([length, *map(int, dominant_items)]).items())
                num_bins = min(
                    int(counts[item]) // quantity for item, quantity in contents
                )
                for item, quantity in contents:
                    counts[item] -= num_bins * quantity
                fixed_patterns.append(Pattern(num_bins, contents))
    return fixed_patterns, counts


def best_fit(counts: np.ndarray) -> list[Pattern]:
    """Place each item, longest first, in the fullest bin that fits it. Identical bins are updated in bulk."""
    capacity = len(counts) - 1
    by_free_space: list[tuple[int, Pattern]] = []
    for length in np.flatnonzero(counts)[::-1].tolist():
        remaining = int(counts[length])
        while remaining:
            idx = bisect_left(by_free_space, (length,))
            free_space, pattern = (
                by_free_space.pop(idx)
                if idx < len(by_free_space)
                else (capacity, Pattern(remaining, ()))
            )
            per_bin = min(free_space // length, remaining)
            num_bins = min(pattern.bins, remaining // per_bin)
            insort(
                by_free_space,
                (
                    free_space - per_bin * length,
                    Pattern(num_bins, (*pattern.contents, (length, per_bin))),
                ),
            )
            if pattern.contents and num_bins < pattern.bins:
                insort(
                    by_free_space,
                    (free_space, Pattern(pattern.bins - num_bins, pattern.contents)),
                )
            remaining -= num_bins * per_bin
    return [pattern for _, pattern in by_free_space]


def _find_dominant_items(counts: np.ndarray, length: int) -> tuple[int, ...] | None:
    """Return up to two items that form a dominant bin with an item of ``length``, or None if no criterion applies."""
    free_space = len(counts) - 1 - length
    lengths = np.arange(free_space + 1)
    # The dominance criteria need at most three items of each length.
    items = np.repeat(
        lengths, np.minimum(counts[: free_space + 1] - (lengths == length), 3)
    )
    if not len(items):
        return ()
    largest = items[-1]
    if largest == free_space or len(items) == 1 or items[:2].sum() > free_space:
        return (largest,)
    if len(items) > 2 and items[:3].sum() <= free_space:
        return None
    # At most two items fit. Pair each item with the largest preceding item that still fits.
    pair_indices = (
        np.minimum(
            np.searchsorted(items, free_space - items, "right"), np.arange(len(items))
        )
        - 1
    )
    if (items + items[pair_indices])[pair_indices >= 0].max() <= largest:
        return (largest,)
    if pair_indices[-1] < 0:
        return None
    second = items[pair_indices[-1]]
    larger_items = items[items > second]
    return (
        (largest, second)
        if len(larger_items) < 2 or larger_items[:2].sum() > free_space
        else None
    )
