"""Test bin-packing reduction optimality, histogram-based best fit and the token IDs in packed sequences."""

import random
import struct
from collections import Counter
from functools import cache
from itertools import accumulate

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from flowguard.errors import FlowGuardError
from flowguard.llm.bin_patterns import best_fit_decreasing, plan_bins, reduce_instance
from flowguard.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from flowguard.llm.queries import BYTE_TOKENIZER, PACKING_TOKENIZER
from flowguard.llm.token_ids import tokenizer_path
from flowguard.sources.frames import create_local_dataframe
from tests.llm import corpus
from tests.rows import collect_dicts, values

CAPACITY = 30
HYPOTHESIS_SETTINGS = settings(
    deadline=None, database=None, derandomize=True, max_examples=400
)


@cache
def fewest_bins(items, rooms=()):
    if not items:
        return len(rooms)
    placements = [
        (*rooms[:i], free_space - items[0], *rooms[i + 1 :])
        for i, free_space in enumerate((*rooms, CAPACITY))
    ]
    return min(
        fewest_bins(items[1:], tuple(sorted(placement)))
        for placement in placements
        if min(placement) >= 0
    )


def expand_patterns_to_bins(patterns):
    return [
        [length for length, count in runs for _ in range(count)]
        for runs, n_bins in patterns
        for _ in range(n_bins)
    ]


@HYPOTHESIS_SETTINGS
@given(st.lists(st.integers(4, 22), max_size=9))
def test_reduction_preserves_optimal_bin_count(items):
    fixed, remaining = reduce_instance(Counter(items), CAPACITY)
    assert Counter(sum(expand_patterns_to_bins(fixed), [])) + remaining == Counter(
        items
    )
    assert all(
        sum(bin_items) <= CAPACITY for bin_items in expand_patterns_to_bins(fixed)
    )
    assert len(expand_patterns_to_bins(fixed)) + fewest_bins(
        tuple(remaining.elements())
    ) == fewest_bins(tuple(sorted(items)[::-1]))


def test_reduction_fixes_single_items_pairs_and_triples():
    fixed, remaining = reduce_instance(
        {29: 2, 24: 1, 14: 1, 9: 1, 7: 1, 6: 2}, CAPACITY
    )
    assert (
        expand_patterns_to_bins(fixed) == [[29], [29], [24, 6], [14, 9, 7], [6]]
        and not remaining
    )


@HYPOTHESIS_SETTINGS
@given(st.lists(st.integers(1, CAPACITY), max_size=60))
def test_histogram_best_fit_matches_per_item_best_fit(items):
    bin_loads = []
    for item in sorted(items, reverse=True):
        best_load = max(load for load in [0, *bin_loads] if load + item <= CAPACITY)
        bin_loads = [
            *(Counter(bin_loads) - Counter([best_load])).elements(),
            best_load + item,
        ]
    assert sorted(
        map(sum, expand_patterns_to_bins(best_fit_decreasing(Counter(items), CAPACITY)))
    ) == sorted(bin_loads)


def test_trillion_piece_plan_is_compact_and_near_optimal():
    counts = {length: 10**12 // (length + 200) for length in range(1, 2049)}
    plan = plan_bins(counts, 2048)
    assert len(plan) <= 6 * 2048
    assert sum(n_bins for _, n_bins in plan) * 2048 <= 1.001 * sum(
        length * count for length, count in counts.items()
    )


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, BYTE_TOKENIZER])
def test_packed_sequences_contain_expected_token_ids_without_gaps(spark, name):
    rng = random.Random(13)
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    texts = [
        *corpus.EDGE_CASE_TEXTS,
        "a  <|endoftext|> <|startoftext|>b ́",
        corpus.generate_text(rng, 3000),
    ]
    texts += [
        *(" a" * size for size in (28, 29, 30)),
        *(corpus.generate_text(rng, size % 12) for size in range(80)),
    ]
    texts += ["".join(rng.choices([*" \n\xa0.,'saİΣ0é", "\u0301", " the"], k=6000))]
    rows = [*enumerate(texts), (None, "no id"), (3, "one"), (3, "one")]
    docs_df = corpus.with_conflicting_columns(corpus.make_documents_df(spark, rows))
    packed_df = pack_pieces(
        split_into_pieces(docs_df, tokenizer_path(name), 0, CAPACITY), CAPACITY
    )

    expected = Counter()
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece, start in enumerate(range(0, len(ids), CAPACITY)):
            piece_tokens = ids[start : start + CAPACITY]
            expected[
                doc_id,
                piece,
                start,
                len(piece_tokens),
                struct.pack(f"<{len(piece_tokens)}I", *piece_tokens),
            ] += 1
    pieces = sorted(collect_dicts(packed_df), key=lambda piece: piece["offset"])
    assert Counter(tuple(piece.values())[:5] for piece in pieces) == expected

    sequences = values(assemble_sequences(packed_df), "sequence_id", "offsets", "ids")
    assert [sequence[0] for sequence in sequences] == list(range(len(sequences)))
    for sequence_id, offsets, ids in sequences:
        piece_tokens = [
            piece for piece in pieces if piece["sequence_id"] == sequence_id
        ]
        assert offsets == [
            0,
            *accumulate(piece["length"] for piece in piece_tokens[:-1]),
        ]
        assert (
            ids == b"".join(piece["ids"] for piece in piece_tokens)
            and len(ids) <= 4 * CAPACITY
        )


def test_rejects_pieces_with_oversized_or_null_length(spark):
    pieces_df = create_local_dataframe(
        spark,
        [(1, 0, 31), (2, 0, None), (3, 0, 30)],
        "doc_id bigint, piece int, length bigint",
    )
    with pytest.raises(FlowGuardError, match="2 pieces"):
        pack_pieces(pieces_df, CAPACITY)
