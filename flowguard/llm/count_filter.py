"""A log-frequency Bloom filter (Talbot and Osborne, 2007), which stores approximate counts without their keys.

Each count is quantized to a level equal to its bit length. A key of level ``q`` is inserted as the events ``(key, 1)``
to ``(key, q)``, and is queried by probing successive levels until an event is missing. Levels are never underestimated.
"""

import math
from dataclasses import dataclass

import numpy as np

from flowguard.llm.arrays import GOLDEN_GAMMA, mix64, ragged_indices
from flowguard.llm.packets import assign_shards

# These settings give a false positive rate of about 1% per event.
_BITS_PER_EVENT = 10
_PROBES = 5


@dataclass(frozen=True)
class CountFilter:
    """Concatenated Bloom filters for equal-width key ranges. Shard ``i`` is ``bits[offsets[i]:offsets[i + 1]]``."""

    bits: np.ndarray
    offsets: np.ndarray

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """Return the estimated count level of each key, or 0 if the key is not in the filter."""
        levels = np.zeros(len(keys), np.uint8)
        active_indices = np.arange(len(keys))
        while len(active_indices) and levels[active_indices[0]] < 64:
            active_indices = active_indices[
                self._present(keys[active_indices], levels[active_indices] + 1)
            ]
            levels[active_indices] += 1
        return levels

    def _present(self, keys: np.ndarray, levels: np.ndarray) -> np.ndarray:
        """Return the indices of the ``(key, level)`` events that pass every probe."""
        shards = assign_shards(keys, len(self.offsets) - 1)
        bits_per_shard = np.diff(self.offsets).astype(np.uint64) * 8
        indices = np.arange(len(keys))
        event_hashes = _hash_events(keys, levels)
        for probe in range(_PROBES):
            positions = _bit_positions(event_hashes, probe, bits_per_shard[shards])
            hits = np.flatnonzero(
                self.bits[self.offsets[shards] + (positions >> 3)] >> (positions & 7)
                & 1
            )
            indices = indices[hits]
            event_hashes = event_hashes[hits]
            shards = shards[hits]
        return indices


def build_filter_bits(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Build the bit array for one key range, sized so that the false positive rate is independent of the corpus."""
    key_indices, level_indices = ragged_indices(np.frexp(counts)[1])
    event_hashes = _hash_events(keys[key_indices], level_indices + 1)
    bits = np.zeros(8 * math.ceil((len(event_hashes) * _BITS_PER_EVENT + 64) / 8), bool)
    for probe in range(_PROBES):
        bits[_bit_positions(event_hashes, probe, np.uint64(len(bits)))] = True
    return np.packbits(bits, bitorder="little")


def dequantize_counts(levels: np.ndarray) -> np.ndarray:
    """Estimate counts as the geometric mean of each level's minimum and maximum count."""
    return np.sqrt(np.exp2(np.arange(65.0) - 1) * (np.exp2(np.arange(65.0)) - 1))[
        levels
    ]


def _hash_events(keys: np.ndarray, levels: np.ndarray) -> np.ndarray:
    return mix64(keys + levels.astype(np.uint64) * GOLDEN_GAMMA)


def _bit_positions(
    event_hashes: np.ndarray, probe: int, num_bits: np.ndarray | np.uint64
) -> np.ndarray:
    """Compute bit positions by double hashing: one half of each hash is the start position, the other the stride."""
    return (
        ((event_hashes + (event_hashes << 32) * np.uint64(probe)) >> 32) * num_bits
        >> 32
    ).astype(np.int64)
