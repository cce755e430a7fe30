"""Test exact deduplication against a dictionary-based reference for different merge tree shapes."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import lit

from flowguard.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.llm import corpus
from tests.rows import values

COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(6)
    texts = (
        [corpus.generate_text(rng, 4) for _ in range(150)] * 2
        + ["hot text"] * 150
        + corpus.EDGE_CASE_TEXTS * 2
    )
    texts = [
        text and text.replace(" ", rng.choice(["", " ", "\t\n"]))
        for text in [*texts, "long " * 200_000]
    ]
    return list(zip(rng.sample(range(-1000, 1000), len(texts)), texts))


def reference_exact_dedup(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups["".join(corpus.words(text))].append((-len(text or ""), doc_id))
    return sorted(
        (
            doc_id,
            min(group)[1],
            len(group),
            doc_id == min(group)[1],
            hashlib.sha256(normalized.encode()).hexdigest(),
        )
        for normalized, group in groups.items()
        for _, doc_id in group
    )


@pytest.mark.parametrize(("partitions", "fan_in"), [(1, 8), (7, 2), (8, 3)])
def test_groups_are_independent_of_merge_tree_shape(
    spark, rows, partitions, fan_in, as_if_large
):
    duplicates_df = find_exact_duplicates(
        corpus.make_documents_df(spark, rows, partitions), fan_in
    )
    assert values(duplicates_df, *COLUMNS, "digest") == reference_exact_dedup(rows)


def test_hash_collisions_do_not_merge_distinct_texts(spark, rows):
    duplicates_df = find_exact_duplicates(
        corpus.make_documents_df(spark, rows, 4), 2, digest=lambda text: lit("00" * 32)
    )
    assert values(duplicates_df, *COLUMNS) == [
        row[:-1] for row in reference_exact_dedup(rows)
    ]


def test_handles_null_and_duplicate_ids_and_conflicting_columns(spark):
    rows = [
        (None, "a b"),
        (4, "a b"),
        (4, "a b"),
        (4, "ab"),
        (None, "c  d"),
        (1, "c d"),
    ]
    docs_df = corpus.with_conflicting_columns(corpus.make_documents_df(spark, rows))
    assert values(find_exact_duplicates(docs_df), *COLUMNS) == [
        *[(None, None, 2, True), (None, 4, 4, False), (1, None, 2, False)],
        *[(4, 4, 4, False), (4, 4, 4, False), (4, 4, 4, True)],
    ]
    deduplicated_df = drop_exact_duplicates(docs_df)
    assert values(deduplicated_df, "doc_id", "text") == [(None, "c  d"), (4, "a b")]
    corpus.assert_conflicting_columns_preserved(deduplicated_df)
