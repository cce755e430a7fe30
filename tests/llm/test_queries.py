"""Test the built-in queries and the corpus pipeline on sample and empty tables."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from flowguard.llm import queries
from flowguard.llm.documents import in_fold, read_corpus_table
from flowguard.llm.quality_rules import evaluate_quality, learn_quality_rules
from flowguard.sources.inputs import table_path
from flowguard.sources.scratch import materialize
from tests.comparison import assert_same_rows
from tests.llm import corpus
from tests.rows import read_table_rows, values

QUERIES = [
    queries.quality_verdicts,
    queries.deduplicated_lines,
    queries.toxicity_scores,
    queries.packed_pieces,
    queries.token_counts,
    queries.bpe_round_trip,
    queries.language_model_scores,
    queries.near_copy_groups,
    queries.main_texts,
    queries.exact_copy_groups,
    corpus_pipeline.run,
]


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.near_copy_groups, queries.NEAR_COPY_GROUPS_SQL),
        (queries.exact_copy_groups, queries.EXACT_COPY_GROUPS_SQL),
    ],
    ids=["near copies", "exact copies"],
)
def test_query_matches_reference_sql(spark, sample_dir, query, statement):
    with duckdb.connect() as conn:
        conn.read_parquet(table_path(sample_dir, "documents")).create_view("documents")
        assert_same_rows(
            query(spark, sample_dir).toArrow(), conn.sql(statement).to_arrow_table()
        )


@pytest.mark.parametrize("query", QUERIES)
def test_empty_input_returns_empty_result(spark, sample_dir, tmp_path, query):
    for name in ("documents", "labels", "pages"):
        pq.write_table(
            pq.read_schema(table_path(sample_dir, name)).empty_table(),
            table_path(str(tmp_path), name),
        )
    assert query(spark, str(tmp_path)).collect() == []


@pytest.fixture(scope="module")
def held_out_toxicity(spark, sample_dir):
    """Return a (label, prediction) pair for each held-out document."""
    large_sample_dir = str(Path(sample_dir).with_name("sf0.1"))
    held_out_df = queries.toxicity_scores(spark, large_sample_dir).filter("held_out")
    return values(
        held_out_df.join(
            read_corpus_table(spark, large_sample_dir, "labels"), "doc_id"
        ),
        "toxic",
        "predicted",
    )


def test_held_out_toxicity_precision_and_recall(held_out_toxicity):
    true_positives, false_negatives, false_positives = map(
        held_out_toxicity.count, [(1, 1), (1, 0), (0, 1)]
    )
    assert (
        true_positives / (true_positives + false_positives) >= 0.95
        and true_positives / (true_positives + false_negatives) >= 0.9
    )


@pytest.mark.xfail(
    strict=True,
    reason="3,000 labels show the insults of the rarer languages too seldom",
)
def test_held_out_toxicity_has_at_most_one_error_per_twenty_true_positives(
    held_out_toxicity,
):
    true_positives, false_negatives, false_positives = map(
        held_out_toxicity.count, [(1, 1), (1, 0), (0, 1)]
    )
    assert true_positives >= 20 * (false_negatives + false_positives)


def test_learned_quality_rules_are_accurate_on_held_out_documents(spark, sample_dir):
    docs_df, labels_df = (
        read_corpus_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    evaluated_df = evaluate_quality(
        docs_df, learn_quality_rules(docs_df, labels_df.filter(~in_fold(3, 0)))
    )
    outcomes = values(
        evaluated_df.join(labels_df.filter(in_fold(3, 0)), "doc_id").filter(
            "n_words >= 20"
        ),
        "quality",
        "kept",
    )
    assert (
        sum(label == prediction for label, prediction in outcomes)
        >= 0.97 * len(outcomes)
        > 0
    )


def test_each_pipeline_stage_drops_expected_documents(spark, tmp_path):
    rng = random.Random(19)
    clean = [corpus.generate_text(rng, 60) for _ in range(300)]
    # "blarg" and "zurf" are placeholder insults; the symbols simulate low-quality text.
    toxic = [
        " blarg ".join(corpus.generate_text(rng, 20) for _ in range(3)) + " zurf"
        for _ in range(20)
    ]
    low_quality = [
        corpus.generate_text(rng, 60).replace(" ", "### ") for _ in range(20)
    ]
    duplicate_lines = [
        clean[0],
        f"{corpus.apply_random_edits(rng, clean[1], 1)}\nthe own line",
    ]
    rewrapped = [
        "\n".join(
            " ".join(clean[2].split()[start : start + 20]) for start in (0, 20, 40)
        )
    ]
    texts = [*clean, *toxic, *low_quality, None, *duplicate_lines, *rewrapped]
    ids = list(range(len(texts)))
    char_counts = [len(text or "") for text in texts]
    documents = {
        "doc_id": ids,
        "text": texts,
        "lang": [None, *["en"] * ids[-1]],
        "n_chars": char_counts,
    }
    labels = {
        "doc_id": ids,
        "toxic": [int(t in toxic) for t in texts],
        "quality": [int(t not in low_quality) for t in texts],
    }
    for name, columns in {"documents": documents, "labels": labels}.items():
        pq.write_table(pa.table(columns), table_path(str(tmp_path), name))

    docs_df = read_corpus_table(spark, str(tmp_path), "documents")
    remaining_ids = set(ids)
    dropped_ids_by_stage = [range(300, 320), range(320, 341), [341], [343]]
    for (_, stage), dropped_ids in zip(corpus_pipeline.STAGES, dropped_ids_by_stage):
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)))
        remaining_ids = remaining_ids - set(dropped_ids)
        assert docs_df.columns == list(documents) and values(
            docs_df, "doc_id"
        ) == sorted(remaining_ids)
    assert values(docs_df.filter("doc_id = 342"), "text", "n_chars") == [
        ("the own line", 12)
    ]
    assert values(
        corpus_pipeline.STAGES[-1][1](spark, docs_df, str(tmp_path)), "doc_id"
    ) == sorted(remaining_ids)


def test_extracts_article_text_from_sample_pages(spark, sample_dir):
    texts = dict(values(queries.main_texts(spark, sample_dir), "page_id", "text"))
    for page in read_table_rows(sample_dir, "pages"):
        article = page["html"].partition("<article>")[2].partition("</article>")[0]
        assert texts[page["page_id"]] == corpus.extract_markup_text(article)
