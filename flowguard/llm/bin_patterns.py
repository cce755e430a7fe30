"""Histogram-based bin packing: Martello and Toth's reduction (1990), then best-fit decreasing on the remainder.

Items of equal length are interchangeable, so both steps operate on counts, and a solution is a list of patterns
with a bin count for each. Runtime and solution size depend on the capacity, not on the number of items.
"""

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple


class BinPattern(NamedTuple):
    """A bin layout as ordered ``(length, count)`` runs of items, and the number of bins that use it."""

    runs: tuple[tuple[int, int], ...]
    bins: int


def plan_bins(counts: Mapping[int, int], capacity: int) -> list[BinPattern]:
    """Pack ``counts[length]`` items of each length into bins. Lengths range from 1 to ``capacity``."""
    fixed_patterns, remaining = reduce_instance(counts, capacity)
    return fixed_patterns + best_fit_decreasing(remaining, capacity)


def reduce_instance(
    counts: Mapping[int, int], capacity: int
) -> tuple[list[BinPattern], Counter]:
    """Fix bins of up to three items that belong to an optimal packing, and return them with the remaining counts.

    A bin that dominates all others containing its first item stays dominant as items are removed, so it is fixed
    as many times as the counts allow. Fixing bins can make others dominant, so iterate until no more are found.
    """
    remaining, fixed_patterns = +Counter(counts), []
    prev_pattern_count = None
    while prev_pattern_count != len(fixed_patterns):
        prev_pattern_count = len(fixed_patterns)
        for length in sorted(remaining, reverse=True):
            while (
                remaining[length]
                and (companions := _dominant_companions(length, remaining, capacity))
                is not None
            ):
                bin_items = Counter([length, *companions])
                num_bins = min(
                    remaining[item] // count for item, count in bin_items.items()
                )
                remaining.subtract(
                    {item: count * num_bins for item, count in bin_items.items()}
                )
                fixed_patterns.append(BinPattern(tuple(bin_items.items()), num_bins))
    return fixed_patterns, +remaining


def best_fit_decreasing(counts: Mapping[int, int], capacity: int) -> list[BinPattern]:
    """Assign each item, longest first, to the fullest bin it fits in. Each length adds at most two patterns."""
    patterns_by_space = [(capacity, BinPattern((), sum(counts.values())))]
    for length, remaining in sorted(counts.items(), reverse=True):
        while remaining:
            free_space, (runs, num_bins) = patterns_by_space.pop(
                bisect_left(patterns_by_space, (length,))
            )
            # The selected bin remains the best fit until no more items of this length fit in it.
            items_per_bin = min(free_space // length, remaining)
            num_filled = min(num_bins, remaining // items_per_bin)
            remaining -= items_per_bin * num_filled
            insort(
                patterns_by_space,
                (
                    free_space - items_per_bin * length,
                    BinPattern((*runs, (length, items_per_bin)), num_filled),
                ),
            )
            if num_bins > num_filled:
                insort(
                    patterns_by_space,
                    (free_space, BinPattern(runs, num_bins - num_filled)),
                )
    return [pattern for _, pattern in patterns_by_space if pattern.runs]


def _dominant_companions(
    length: int, remaining: Counter, capacity: int
) -> list[int] | None:
    """Return up to two items that dominate every other way to complete this item's bin, or None if not found."""
    free_space = capacity - length
    available = {
        other: remaining[other] - (other == length)
        for other in remaining
        if other <= free_space
    }
    if available.get(free_space):
        return [free_space]
    # The checks below need at most three items of each length.
    candidates = [
        other
        for other, count in sorted(available.items())
        for _ in range(min(count, 3))
    ]
    if len(candidates) < 2 or sum(candidates[:2]) > free_space:
        return candidates[-1:]
    if len(candidates) > 2 and sum(candidates[:3]) <= free_space:
        return None

    # Pair each candidate for the smaller item with the largest item that still fits in the bin.
    index_pairs = (
        (i, bisect_right(candidates, free_space - smaller) - 1)
        for i, smaller in enumerate(candidates)
    )
    pairs = [[candidates[j], candidates[i]] for i, j in index_pairs if j > i]
    if max(map(sum, pairs)) <= candidates[-1]:
        return candidates[-1:]
    return pairs[-1] if pairs[-1][0] == candidates[-1] else None
