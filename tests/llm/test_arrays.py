"""Test that array kernels match plain Python and that sketches produce no false negatives."""

import random
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from flowguard.llm import arrays
from flowguard.llm.parity import max_symmetric_difference, dense_sketches, segment_keys
from tests.llm.corpus import shingle_set, words

TEXTS_STRATEGY = st.lists(st.text("ab é\n\x00🙂", max_size=30), min_size=2, max_size=8)
HYPOTHESIS_SETTINGS = settings(deadline=None, database=None, derandomize=True)


@HYPOTHESIS_SETTINGS
@given(TEXTS_STRATEGY)
def test_word_hashes_match_iff_words_are_equal(texts):
    hashes = arrays.split_words(pa.array(texts)[1:]).hashes
    expected = [words(text) for text in texts[1:]]
    assert hashes.lengths.tolist() == list(map(len, expected))
    pairs = set(zip(sum(expected, []), hashes.values.tolist()))
    assert len(pairs) == len(dict(pairs)) == len(set(hashes.values.tolist()))


@HYPOTHESIS_SETTINGS
@given(TEXTS_STRATEGY, st.integers(1, 5))
def test_shingle_hashing_preserves_set_sizes_and_overlap(texts, width):
    rows = arrays.distinct_per_row(
        arrays.hash_shingles(
            arrays.code_points(pa.array(texts, pa.large_string())), width
        )
    )
    hashed = [row.tolist() for row in rows.rows()]
    expected = [shingle_set(text, width) for text in texts]
    assert list(map(len, hashed)) == list(map(len, expected))
    assert len(set(hashed[0]) & set(hashed[1])) == len(expected[0] & expected[1])


@pytest.mark.parametrize(
    "threshold", [Fraction(1, 2), Fraction(4, 5), Fraction(9, 10), Fraction(1)]
)
def test_sets_at_threshold_share_key_and_pass_hamming_filter(threshold):
    rng = random.Random(1)
    for union_size in [*range(1, 300), 1000, 20_000]:
        elements = np.array([rng.getrandbits(64) for _ in range(union_size)], np.uint64)
        diff_size = int(union_size * (1 - threshold))
        for n_left_only in {0, diff_size // 2}:
            pair = [
                elements[: union_size - diff_size + n_left_only],
                elements[n_left_only:],
            ]
            sets = arrays.RaggedArray(
                np.concatenate(pair),
                arrays.lengths_to_offsets(np.array(list(map(len, pair)))),
            )
            left_keys, right_keys, left_upper_keys, right_upper_keys = map(
                set, segment_keys(sets, threshold).rows()
            )
            assert (left_keys | left_upper_keys) & (right_keys | right_upper_keys)
            distance = np.bitwise_count(np.bitwise_xor(*dense_sketches(pair))).sum()
            assert (
                distance
                <= diff_size
                <= max_symmetric_difference(len(sets.values), threshold)
            )
