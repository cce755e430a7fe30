"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from collections import Counter
from unittest import mock

import pytest

from flowguard.llm import verification
from flowguard.llm.jaccard_join import drop_near_duplicates, find_near_duplicates
from tests.llm import corpus
from tests.rows import values


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    samples = [
        *corpus.EDGE_CASE_TEXTS,
        *corpus.EDGE_CASE_TEXTS,
        "one two",
        "É É É",
        "é é é",
        "a a a a a a",
        "A a A a a",
    ]
    for n_words in (12, 25, 60, 150, 400, 6000):
        original = corpus.generate_text(rng, n_words)
        samples += [original, original.upper()]
        samples += [
            corpus.apply_random_edits(rng, original, 1 + n_words * n // 150)
            for n in range(8)
        ]
    base_text = corpus.generate_text(rng, 120)
    samples += [
        corpus.apply_random_edits(rng, base_text, rng.randint(1, 5)) for _ in range(70)
    ]
    for _ in range(15):
        samples.append(corpus.apply_random_edits(rng, samples[-1], 2))
    rng.shuffle(samples)
    return samples


def reference_jaccard_join(texts, width, threshold_pct):
    shingle_sets = [
        corpus.shingle_set(corpus.words(text, lower=True), width) for text in texts
    ]
    pairs = corpus.find_similar_pairs(shingle_sets, threshold_pct)
    components = corpus.find_connected_components(range(len(texts)), pairs)
    degrees = Counter(sum(pairs, ()))
    return [
        (doc_id, len(shingle_sets[doc_id]), components[doc_id], degrees[doc_id])
        for doc_id in range(len(texts))
    ]


def test_edge_counts_and_components_match_brute_force(spark, texts):
    result_df = find_near_duplicates(
        corpus.make_documents_df(spark, enumerate(texts)), 3, 0.9
    )
    assert values(result_df, *result_df.columns) == reference_jaccard_join(texts, 3, 90)


def test_tiling_large_groups_counts_each_edge_once(spark, texts, as_if_large):
    result_df = find_near_duplicates(
        corpus.make_documents_df(spark, enumerate(texts)), block_size=7
    )
    assert values(result_df, *result_df.columns) == reference_jaccard_join(texts, 5, 80)


def make_near_duplicates(original, n_copies, n_replaced=1):
    """Return copies of the text, each with an interior span replaced by words unique to that copy."""
    words = original.split()
    starts = (
        3 + index * 7 % (len(words) - n_replaced - 6) for index in range(n_copies)
    )
    return [
        " ".join(
            [
                *words[:start],
                *(f"own{index}-{n}" for n in range(n_replaced)),
                *words[start + n_replaced :],
            ]
        )
        for index, start in enumerate(starts)
    ]


def test_edges_within_between_and_outside_cliques_are_counted_once(spark):
    original = " ".join(corpus.VOCABULARY[:160])
    extended = f"{original} {' '.join(corpus.VOCABULARY[200:204])}"
    texts = [
        original,
        *make_near_duplicates(original, 60),
        *make_near_duplicates(extended, 40),
        *make_near_duplicates(original, 5),
    ]
    texts += [
        text
        for n_replaced in (2, 3, 4, 6, 9)
        for text in make_near_duplicates(original, 4, n_replaced)
    ]
    result_df = find_near_duplicates(
        corpus.make_documents_df(spark, enumerate(texts)), 3, 0.9, block_size=9
    )
    assert values(result_df, *result_df.columns) == reference_jaccard_join(texts, 3, 90)


def test_clique_edges_are_counted_without_pairwise_comparison(spark):
    texts = make_near_duplicates(" ".join(corpus.VOCABULARY[:120]), 600)
    compare = verification.SimilarityVerifier._compare
    with mock.patch.object(
        verification.SimilarityVerifier, "_compare", autospec=True, side_effect=compare
    ) as compare_spy:
        result_df = find_near_duplicates(
            corpus.make_documents_df(spark, enumerate(texts)), 3, 0.9
        )
    assert values(result_df, "component_id", "n_links") == [(0, 599)] * 600
    assert [call.args[1].count() for call in compare_spy.call_args_list] == [0]


def test_deduplicating_large_groups_keeps_one_document_per_component(spark, texts):
    deduplicated_df = drop_near_duplicates(
        corpus.make_documents_df(spark, enumerate(texts)), block_size=7
    )
    expected_ids = sorted(
        {component for _, _, component, _ in reference_jaccard_join(texts, 5, 80)}
    )
    assert values(deduplicated_df, "doc_id", "text") == [
        (doc_id, texts[doc_id]) for doc_id in expected_ids
    ]


def test_handles_null_and_duplicate_ids_and_conflicting_columns(spark):
    rows = [
        (None, "a b"),
        (7, "A B"),
        (7, "A B"),
        (7, "other"),
        (None, "alone"),
        (8, None),
        (8, None),
        (9, ""),
    ]
    docs_df = corpus.with_conflicting_columns(corpus.make_documents_df(spark, rows))
    assert values(
        find_near_duplicates(docs_df), "doc_id", "component_id", "n_links"
    ) == [
        *[(None, None, 0), (None, 7, 2)],
        *[(7, 7, 0), (7, 7, 2), (7, 7, 2)],
        *[(8, 8, 0), (8, 8, 0), (9, 9, 0)],
    ]
    deduplicated_df = drop_near_duplicates(docs_df)
    assert values(deduplicated_df, "doc_id", "text") == [
        (None, "alone"),
        (7, "A B"),
        (7, "other"),
        (8, None),
        (9, ""),
    ]
    corpus.assert_conflicting_columns_preserved(deduplicated_df)


def test_rejects_zero_similarity_threshold(spark):
    with pytest.raises(ValueError, match="similarity"):
        find_near_duplicates(corpus.make_documents_df(spark, []), similarity=0)
