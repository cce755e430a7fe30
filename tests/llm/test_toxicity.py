"""Test that the maximal segment scan matches brute force and that the model detects injected toxic passages."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from flowguard.llm.toxicity import TOXICITY_THRESHOLD, fit_toxicity, maximal_segments
from flowguard.sources.frames import create_local_dataframe
from tests.llm import corpus
from tests.rows import collect_dicts, values

# Made-up words used as placeholder insults.
INSULTS = ["grôk", "blarg", "zurf"]


def generate_toxic_text(rng, n_words):
    return " ".join(
        f"{corpus.generate_text(rng, n_words // 3)} {rng.choice(INSULTS)}"
        for _ in range(3)
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(10)
    duplicated_text = (
        f"{generate_toxic_text(rng, 60)} the heron flew {generate_toxic_text(rng, 60)}"
    )
    toxic = [
        *(generate_toxic_text(rng, 90) for _ in range(60)),
        *(f"{duplicated_text} {i}" for i in range(60)),
    ]
    texts = [*toxic, *(corpus.generate_text(rng, 90) for _ in range(1000))]
    docs_df = corpus.make_documents_df(spark, enumerate(texts))
    return fit_toxicity(
        docs_df, docs_df.selectExpr("doc_id", f"int(doc_id < {len(toxic)}) AS toxic")
    )


def reference_max_scoring_spans(scores, start, end):
    spans = [(first, last) for first in range(start, end) for last in range(first, end)]
    first, last = max(
        spans,
        key=lambda span: (sum(scores[span[0] : span[1] + 1]), span[0] - span[1]),
        default=(0, -1),
    )
    if (total := sum(scores[first : last + 1])) <= 0:
        return []
    left_spans = reference_max_scoring_spans(scores, start, first)
    right_spans = reference_max_scoring_spans(scores, last + 1, end)
    return [*left_spans, (first, last, total), *right_spans]


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(st.lists(st.sampled_from([-2, -2, -2, 1, 2, 3, 7]), max_size=25))
def test_maximal_segments_match_brute_force(scores):
    segments = maximal_segments(
        [hit for hit in enumerate(scores) if hit[1] > 0], background=-2
    )
    actual = [
        (first, last, sum_after - sum_before)
        for first, last, sum_before, sum_after in segments
    ]
    assert actual == reference_max_scoring_spans(scores, 0, len(scores))


def test_finds_all_toxic_spans_in_long_text(spark, model):
    rng = random.Random(11)
    passages = ["GRÔK, kalo «blarg» zurf", "Zurf blarg grôk"]
    text = "İ🙂 " + " ".join(
        [
            corpus.generate_text(rng, 9000),
            passages[0],
            corpus.generate_text(rng, 9000),
            passages[1],
        ]
    )
    (scored_row,) = collect_dicts(
        model.score(corpus.make_documents_df(spark, [(1, text)]))
    )
    assert [
        text[passage["start"] : passage["end"]] for passage in scored_row["passages"]
    ] == passages
    assert scored_row["score"] > 0.9


def test_clean_texts_are_not_flagged_despite_length_or_overlap_with_toxic_duplicates(
    spark, model
):
    texts = [
        *corpus.EDGE_CASE_TEXTS,
        corpus.generate_text(random.Random(12), 50_000),
        "the heron flew " * 3,
    ]
    scores = values(
        model.score(corpus.make_documents_df(spark, enumerate(texts))), "score"
    )
    assert (
        len(scores) == len(texts) and 0 <= scores[0] <= scores[-1] < TOXICITY_THRESHOLD
    )


def test_handles_null_and_duplicate_ids_and_conflicting_columns(spark, model):
    rows = [
        (None, "kalo"),
        (1, None),
        (1, None),
        (1, " ".join(INSULTS)),
        (None, " ".join(INSULTS)),
    ]
    filtered_df = model.drop_toxic(
        corpus.with_conflicting_columns(corpus.make_documents_df(spark, rows))
    )
    assert values(filtered_df, "doc_id", "text") == rows[:3]
    corpus.assert_conflicting_columns_preserved(filtered_df)


def test_model_trained_on_single_class_flags_nothing(spark):
    docs_df = corpus.make_documents_df(
        spark, enumerate([None, "", "kalo blarg"]), partitions=3
    )
    labels_df = create_local_dataframe(
        spark, [(0, 0), (1, 0), (2, None)], "doc_id bigint, toxic int"
    )
    assert fit_toxicity(docs_df, labels_df).drop_toxic(docs_df).count() == 3
