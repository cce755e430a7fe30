"""Test that the count filter never undercounts and that scores approximate a dictionary-based n-gram model."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from flowguard.llm.count_filter import CountFilter, build_filter_bits
from flowguard.llm.language_model import LanguageModel, Smoothing
from tests.comparison import assert_same_rows
from tests.llm import corpus
from tests.rows import values


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(17)
    phrases = [corpus.generate_text(rng, 6) for _ in range(200)]
    return [
        *corpus.EDGE_CASE_TEXTS,
        *(" ".join(rng.choices(phrases, k=size)) for size in [3000, *[10] * 100]),
    ]


def tokens_of(text):
    return [None, *corpus.words(text, lower=True), None]


def reference_ngram_scores(train_texts, texts, smoothing):
    counts = Counter(
        tuple(tokens[end - size : end])
        for tokens in map(tokens_of, train_texts)
        for end in range(2, len(tokens) + 1)
        for size in range(1, min(smoothing.order, end) + 1)
    )
    total = sum(count + 1 for ngram, count in counts.items() if len(ngram) == 1) + 1

    def get_quantized_count(ngram):
        level = counts[tuple(ngram)].bit_length()
        return math.sqrt(2 ** (level - 1) * (2**level - 1))

    for tokens in map(tokens_of, texts):
        score = 0
        for end in range(2, len(tokens) + 1):
            prob = (get_quantized_count(tokens[end - 1 : end]) + 1) / total
            for size in range(2, min(smoothing.order, end) + 1):
                context_count = get_quantized_count(tokens[end - size : end - 1])
                ngram_count = get_quantized_count(tokens[end - size : end])
                prob += (
                    smoothing.trust
                    * (ngram_count - context_count * prob)
                    / (context_count + smoothing.doubt)
                )
            score += math.log10(prob)
        unigram_counts = [counts[token,] for token in tokens[1:]]
        yield len(unigram_counts), sum(map(bool, unigram_counts)), sum(
            math.log10((count + 1) / total) for count in unigram_counts
        ), score


def test_count_filter_never_underestimates_and_rarely_overestimates():
    rng = np.random.default_rng(18)
    keys = rng.integers(0, 2**64, 100_000, np.uint64)
    counts = np.append(rng.zipf(2, 49_999), 2**40)
    bits = build_filter_bits(keys[:50_000], counts)
    levels = CountFilter(bits, np.array([0, len(bits)])).levels(keys)
    expected = np.array([*(int(count).bit_length() for count in counts), *[0] * 50_000])
    assert (levels >= expected).all() and (levels > expected).mean() < 0.012


@pytest.mark.parametrize("order", [2, 3])
def test_scores_match_reference_with_and_without_broadcast(spark, texts, order):
    smoothing = Smoothing(order)
    train_texts = texts[::2]
    model = LanguageModel.train(
        corpus.make_documents_df(spark, enumerate(train_texts)), smoothing
    )
    docs_df = corpus.make_documents_df(spark, enumerate(texts))
    scored_df = model.score(docs_df)
    _, *actual = zip(*values(scored_df, *scored_df.columns))
    expected = list(zip(*reference_ngram_scores(train_texts, texts, smoothing)))
    assert actual[:2] == expected[:2]
    assert actual[2] == pytest.approx(expected[2], rel=1e-9)
    assert actual[3] == pytest.approx(expected[3], rel=0.03, abs=0.5)
    assert model.n_tokens == sum(expected[0][::2])
    assert_same_rows(
        model.score(docs_df, max_broadcast_bytes=0).toArrow(), scored_df.toArrow()
    )


def test_unseen_text_scores_higher_in_original_than_reversed_word_order(spark, texts):
    model = LanguageModel.train(corpus.make_documents_df(spark, enumerate(texts[:-1])))
    docs_df = corpus.make_documents_df(
        spark, enumerate([texts[-1], " ".join(reversed(texts[-1].split()))])
    )
    (_, base, score), (_, reversed_base, reversed_score) = values(
        model.score(docs_df), "doc_id", "base_score", "score"
    )
    assert reversed_score < reversed_base == pytest.approx(base) and base < score


def test_handles_null_and_duplicate_ids_and_conflicting_columns(spark):
    docs_df = corpus.with_conflicting_columns(
        corpus.make_documents_df(spark, [(None, "a"), (1, "a B"), (1, "a B")])
    )
    assert LanguageModel.train(docs_df).n_tokens == 8
    untrained_scores_df = LanguageModel.train(docs_df.limit(0)).score(docs_df)
    assert values(untrained_scores_df, *untrained_scores_df.columns) == [
        (None, 2, 0, 0, 0),
        (1, 3, 0, 0, 0),
        (1, 3, 0, 0, 0),
    ]
