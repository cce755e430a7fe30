"""Test line deduplication against a brute-force all-pairs comparison."""

import random

import numpy as np
import pyarrow as pa
import pytest

from flowguard.llm.line_dedup import MinHash, drop_repeated_lines, remove_repeated_lines
from tests.llm import corpus
from tests.rows import values


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    originals = [
        corpus.generate_text(rng, n_words)
        for n_words in (1, 3, 10, 30, 30, 30, 80, 3000)
    ]
    lines = [
        corpus.apply_random_edits(rng, f"{line} x y z", rng.randint(0, 4))
        for line in originals
        for _ in range(6)
    ]
    lines += [
        corpus.apply_random_edits(rng, originals[3], rng.randint(1, 3))
        for _ in range(60)
    ]
    lines += [
        *(corpus.generate_text(rng, 12) for _ in range(60)),
        *["", " \r", "ok", " ok\r", "OK", "🙂"] * 3,
    ]
    rng.shuffle(lines)
    return [
        *("\n".join(lines[start : start + 5]) for start in range(0, len(lines), 5)),
        *corpus.EDGE_CASE_TEXTS * 2,
    ]


def reference_line_dedup(texts):
    line_records = [
        (doc_id, line_no, line.strip(" \t\v\f\r"))
        for doc_id, text in enumerate(texts)
        for line_no, line in enumerate((text or "").split("\n"))
        if corpus.words(line)
    ]
    pairs = corpus.find_similar_pairs(
        [corpus.shingle_set(line, 5) for _, _, line in line_records], 80
    )
    components = corpus.find_connected_components(range(len(line_records)), pairs)
    duplicate_keys = {
        line_records[index][:2]
        for index, first_index in components.items()
        if index > first_index
    }
    for doc_id, text in enumerate(texts):
        deduplicated_text = text and "\n".join(
            line
            for line_no, line in enumerate(text.split("\n"))
            if (doc_id, line_no) not in duplicate_keys
        )
        yield doc_id, deduplicated_text, sum(
            record[0] == doc_id for record in line_records
        ), sum(key[0] == doc_id for key in duplicate_keys)


def test_line_dedup_matches_brute_force(spark, texts):
    result_df = remove_repeated_lines(corpus.make_documents_df(spark, enumerate(texts)))
    assert values(result_df, *result_df.columns) == list(reference_line_dedup(texts))


def test_line_dedup_matches_brute_force_with_small_blocks_and_shuffle_joins(
    spark, texts, as_if_large
):
    result_df = remove_repeated_lines(
        corpus.make_documents_df(spark, enumerate(texts), partitions=5), block_size=6
    )
    assert values(result_df, *result_df.columns) == list(reference_line_dedup(texts))


def test_minhash_band_collision_rate_matches_expected_probability():
    rng, minhash = random.Random(5), MinHash()
    originals = [corpus.generate_text(rng, 30) for _ in range(1500)]
    lines = [
        *originals,
        *(corpus.apply_random_edits(rng, line, 3) for line in originals),
    ]
    _, keys = minhash.band_keys(
        pa.record_batch({"item": np.arange(len(lines)), "text": lines})
    )
    band_matches = np.equal(*keys.values.reshape(2, len(originals), minhash.bands))
    shingle_sets = [corpus.shingle_set(line, 5) for line in lines]
    similarities = np.array(
        [
            len(left & right) / len(left | right)
            for left, right in zip(shingle_sets, shingle_sets[len(originals) :])
        ]
    )
    assert band_matches.mean() == pytest.approx(
        (similarities**minhash.rows_per_band).mean(), abs=0.02
    )
    assert (
        band_matches.any(axis=1)[similarities >= 0.8].mean()
        >= minhash.recall(0.8)
        > 0.999
    )


def test_handles_null_and_duplicate_ids_and_conflicting_columns(spark):
    rows = [
        (None, "shared\nmine"),
        *[(5, "shared\n\nshared")] * 2,
        (6, "shared\n"),
        (7, None),
        (8, " "),
    ]
    deduplicated_df = drop_repeated_lines(
        corpus.with_conflicting_columns(corpus.make_documents_df(spark, rows))
    )
    assert values(deduplicated_df, "doc_id", "text") == [
        (None, "mine"),
        (5, "shared\n"),
        (5, "shared\n"),
        (7, None),
        (8, " "),
    ]
    corpus.assert_conflicting_columns_preserved(deduplicated_df)
