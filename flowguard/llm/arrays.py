"""Flat NumPy representations of text, for vectorized word and shingle hashing without per-item Python overhead."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# SplitMix64 generator constants.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIXERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

# Lookup table indexed by byte value: 1 for word bytes, 0 for ASCII whitespace.
_NOT_WHITE_SPACE = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))


class RaggedArray(NamedTuple):
    """Variable-length rows, where row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.offsets)

    def rows(self) -> Iterator[np.ndarray]:
        """Iterate over the rows as array views."""
        bounds = self.offsets.tolist()
        return (self.values[start:end] for start, end in zip(bounds, bounds[1:]))


class HashedWords(NamedTuple):
    """The 64-bit word hashes of each text, with each word's byte offsets in the concatenated texts."""

    hashes: RaggedArray
    starts: np.ndarray
    ends: np.ndarray


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    mixed = values.astype(np.uint64)
    shifted = np.empty_like(mixed)
    for shift, multiplier in zip((30, 27), _MIXERS):
        mixed ^= np.right_shift(mixed, shift, out=shifted)
        mixed *= multiplier
    mixed ^= np.right_shift(mixed, 31, out=shifted)
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ragged_indices(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each value's row index and position within that row, given the row lengths."""
    row_indices = np.repeat(np.arange(len(lengths)), lengths)
    return (
        row_indices,
        np.arange(len(row_indices)) - lengths_to_offsets(lengths)[row_indices],
    )


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def to_byte_rows(strings: pa.Array) -> RaggedArray:
    """Return a zero-copy view of the bytes in an Arrow string or binary array."""
    is_large = strings.type in (pa.large_string(), pa.large_binary())
    _, offset_buffer, data = strings.buffers()
    offsets = np.frombuffer(
        offset_buffer,
        np.int64 if is_large else np.int32,
        strings.offset + len(strings) + 1,
    )
    offsets = offsets[strings.offset :].astype(np.int64)
    return RaggedArray(
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def as_binary(rows: RaggedArray) -> pa.Array:
    """Return an Arrow binary array with the raw bytes of each row as one value."""
    offsets = pa.array(rows.offsets * rows.values.itemsize, pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(rows.values).view(np.uint8))
    return pa.Array.from_buffers(
        pa.binary(), len(rows.offsets) - 1, [None, offsets, data]
    )


def code_points(texts: pa.Array) -> RaggedArray:
    """Return the Unicode code points of each text."""
    utf32_bytes = to_byte_rows(texts).values.tobytes().decode().encode("utf-32-le")
    return RaggedArray(
        np.frombuffer(utf32_bytes, "<u4"),
        lengths_to_offsets(pc.utf8_length(texts).to_numpy()),
    )


def split_words(texts: pa.Array, word_bytes: bytes = _NOT_WHITE_SPACE) -> HashedWords:
    """Split texts into words and hash them. A word is a maximal run of bytes that ``word_bytes`` maps to 1."""
    data, offsets = to_byte_rows(texts)
    in_word = np.frombuffer(data.tobytes().translate(word_bytes), bool)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    return HashedWords(
        RaggedArray(_hash_spans(data, starts, ends), np.searchsorted(starts, offsets)),
        starts,
        ends,
    )


def hash_shingles(symbols: RaggedArray, width: int) -> RaggedArray:
    """Hash each sliding window of ``width`` symbols. Shorter rows yield one shingle, and empty rows yield none."""
    lengths = symbols.lengths
    padding = np.where(lengths > 0, np.maximum(width - lengths, 0), 0)
    values = symbols.values.astype(np.uint64) + 1
    if padding.any():
        values = np.insert(values, np.repeat(symbols.offsets[1:], padding), 0)
    window_hashes = values.copy()
    for step in range(1, width):
        window_hashes *= GOLDEN_GAMMA
        window_hashes[:-step] += values[step:]
    is_full_window = np.ones(len(values), bool)
    row_ends = np.cumsum(lengths + padding)[lengths > 0]
    is_full_window[row_ends[:, None] - np.arange(1, width)] = False
    return RaggedArray(
        mix64(window_hashes[is_full_window]),
        lengths_to_offsets(np.maximum(lengths + padding - width + 1, 0)),
    )


def distinct_per_row(rows: RaggedArray) -> RaggedArray:
    """Return the distinct values of each row in ascending order."""
    sorted_rows = RaggedArray(rows.values.copy(), rows.offsets)
    for row in sorted_rows.rows():
        row.sort()
    is_new = np.ones(len(sorted_rows.values) + 1, bool)
    is_new[1:-1] = sorted_rows.values[1:] != sorted_rows.values[:-1]
    is_new[rows.offsets] = True
    distinct_indices = np.flatnonzero(is_new[:-1])
    return RaggedArray(
        sorted_rows.values[distinct_indices],
        np.searchsorted(distinct_indices, rows.offsets),
    )


def _hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each span by summing the hashes of its 8-byte chunks, each mixed with its distance to the span's end."""
    uint64_view = np.ndarray(
        len(data), "<u8", np.append(data, np.zeros(8, np.uint8)), strides=1
    )
    chunk_counts = (ends - starts + 7) // 8
    span_indices, chunk_indices = ragged_indices(chunk_counts)
    positions = starts[span_indices] + 8 * chunk_indices
    remaining = (ends[span_indices] - positions).astype(np.uint64)
    chunks = uint64_view[positions] << (64 - 8 * np.minimum(remaining, 8))
    return np.add.reduceat(
        mix64(chunks + remaining * GOLDEN_GAMMA), lengths_to_offsets(chunk_counts)[:-1]
    )
