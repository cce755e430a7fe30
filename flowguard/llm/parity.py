"""Parity sketches of sets, and bucket keys derived from them using the pigeonhole principle.

Each element flips the sketch bit selected by its hash. Shared elements cancel when two sketches are XORed, so
their Hamming distance is a lower bound on the size of the sets' symmetric difference.
"""

from fractions import Fraction
from functools import cache

import numpy as np

from flowguard.llm.arrays import (
    GOLDEN_GAMMA,
    RaggedArray,
    mix64,
    lengths_to_offsets,
    ragged_indices,
)

_MAX_SET_SIZE = 2**31
_SEGMENT_BITS = 2**32


def as_threshold(similarity: float) -> Fraction:
    """Convert a Jaccard threshold to a fraction so it can be applied with integer arithmetic."""
    if not 0 < similarity <= 1:
        raise ValueError(
            f"the similarity must be above 0 and at most 1, not {similarity}"
        )
    return Fraction(similarity).limit_denominator(10_000)


def max_symmetric_difference(
    summed_sizes: np.ndarray | int, threshold: Fraction
) -> np.ndarray | int:
    """Return the largest symmetric difference at which two sets of this combined size still meet the threshold."""
    return (
        summed_sizes
        * (threshold.denominator - threshold.numerator)
        // (threshold.denominator + threshold.numerator)
    )


def dense_sketches(sets: list[np.ndarray]) -> np.ndarray:
    """Build each set's sketch as a row of 64-bit words, sized at two bits per element of the largest set."""
    sizes = [len(elements) for elements in sets]
    width = 64 * (max(sizes) // 32 + 1)
    flip_counts = np.zeros(len(sets) * width, np.uint8)
    bit_indices = (np.concatenate(sets) % np.uint64(width)).astype(np.int64)
    np.add.at(
        flip_counts,
        bit_indices + np.repeat(np.arange(0, len(flip_counts), width), sizes),
        np.uint8(1),
    )
    return np.packbits(flip_counts & 1).view(np.uint64).reshape(len(sets), -1)


def hamming_distances(sketches: np.ndarray, other_sketches: np.ndarray) -> np.ndarray:
    """Return pairwise Hamming distances between ``sketches`` (rows) and ``other_sketches`` (columns)."""
    distances = np.empty((len(sketches), len(other_sketches)), np.int64)
    for sketch, row in zip(sketches, distances):
        np.bitwise_count(other_sketches ^ sketch).sum(axis=1, out=row)
    return distances


def segment_keys(sets: RaggedArray, threshold: Fraction) -> RaggedArray:
    """Compute bucket keys for non-empty sets, such that any pair meeting the threshold shares at least one key.

    Size bands are wide enough that similar sets fall in the same or adjacent bands, so each set is sketched for
    its own band and the next. The result has one row per set for its own band, then one per set for the next band.
    """
    limits = _band_limits(threshold)
    bands = np.searchsorted(limits, sets.lengths)
    own_keys, next_keys = (
        _keys_in_band(sets, limits[band], threshold) for band in (bands, bands + 1)
    )
    return RaggedArray(
        np.concatenate([own_keys.values, next_keys.values]),
        lengths_to_offsets(np.concatenate([own_keys.lengths, next_keys.lengths])),
    )


@cache
def _band_limits(threshold: Fraction) -> np.ndarray:
    """Return the maximum set size of each band."""
    limits = [1]
    while len(limits) < 2 or limits[-2] < _MAX_SET_SIZE:
        limits.append(int(limits[-1] / min(threshold, Fraction(9, 10))) + 1)
    return np.array(limits)


def _keys_in_band(
    sets: RaggedArray, band_limits: np.ndarray, threshold: Fraction
) -> RaggedArray:
    """Split each sketch into segments and hash those with the most elements.

    Similar sketches differ in at most ``d`` bits, hence in at most ``d`` segments, so when all sketches rank their
    segments by the same rule, their first ``d + 1`` share a segment (prefix filtering). Allocating 50% more segments
    lets the sparsest ones, where unrelated sets match, be skipped. Segments are too wide to match by chance and are
    never materialized: a segment's key is the XOR of the hashes of its flipped bits.
    """
    prefix_lengths = max_symmetric_difference(2 * band_limits, threshold) + 1
    n_segments = prefix_lengths * 3 // 2
    set_indices, positions = ragged_indices(n_segments)
    local_segment_ids = (sets.values >> 32) * np.repeat(
        n_segments, sets.lengths
    ).astype(np.uint64) >> 32
    global_segment_ids = local_segment_ids.astype(np.int64) + np.repeat(
        lengths_to_offsets(n_segments)[:-1], sets.lengths
    )

    keys = mix64(
        band_limits[set_indices].astype(np.uint64) * GOLDEN_GAMMA
        + positions.astype(np.uint64)
    )
    np.bitwise_xor.at(keys, global_segment_ids, mix64(sets.values % _SEGMENT_BITS + 1))
    flip_counts = np.bincount(global_segment_ids, minlength=len(keys))
    densest_first = np.argsort((set_indices << 32) - flip_counts, kind="stable")
    return RaggedArray(
        keys[densest_first][positions < prefix_lengths[set_indices]],
        lengths_to_offsets(prefix_lengths),
    )
