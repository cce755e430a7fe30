"""Test the output rows and holdout accuracy of queries that train models."""

from collections import defaultdict
from dataclasses import replace

import pytest
from pyspark.sql.functions import avg, col
from flowguard.operators.encoding import MODEL_INPUTS
from flowguard.operators.voting import CLASSIFIER_NAMES
from flowguard.queries import hit_files, imports, learning
from flowguard.queries.common import REFERENCE_TIME
from tests.brute_force import (
    deduplicate_documents,
    engineer_features,
    f1_score,
    is_complete,
    is_listed,
)
from tests.comparison import run_sql
from tests.rows import collect_dicts, read_table_rows

VERDICTS = ("correct", "incorrect")


def memoize_training(train_fn):
    """Cache the first training result so that later queries in the same test reuse the models."""
    cache = []

    def train_once(*args):
        if not cache:
            cache.append(train_fn(*args))
        return cache[0]

    return train_once


def compute_true_fraction(df, column):
    return df.agg(avg(col(column).cast("int"))).first()[0]


def is_usable(row):
    return all(row[name] is not None for name in MODEL_INPUTS)


def is_attack(row):
    return row["source_ip"] == "10.0.2.66"


def held_out_f1(rows, predict_fn):
    return f1_score(
        [
            (row["label"], int(predict_fn(row)))
            for row in rows
            if row["subset"] != "train"
        ]
    )


def assert_predictions_match_scores(rows):
    assert all(
        row[f"{classifier}_pred"] == (row[f"{classifier}_score"] > 0.5)
        for row in rows
        for classifier in CLASSIFIER_NAMES
    )


def assert_tree_models_min_f1(rows, min_f1):
    assert_predictions_match_scores(rows)
    assert sum(row["subset"] != "train" for row in rows) / len(rows) == pytest.approx(
        0.2, abs=0.05
    )
    assert held_out_f1(rows, lambda row: row["rf_pred"]) >= min_f1
    assert held_out_f1(rows, lambda row: row["gbt_pred"]) >= min_f1


def index_by_id(rows, key="doc_id"):
    rows_by_id = {row[key]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def test_training_uses_exactly_the_usable_flows(spark, odd_dir):
    rows = collect_dicts(learning.train_detectors(spark, odd_dir))
    usable_rows = filter(
        is_usable, engineer_features(read_table_rows(odd_dir, "labelled_flows"))
    )
    assert sorted((row["flow_id"], row["label"]) for row in rows) == [
        (row["flow_id"], row["label"]) for row in usable_rows
    ]
    assert_tree_models_min_f1(rows, 0.9)


def test_retraining_uses_exactly_the_usable_feedback(spark, odd_dir):
    rows = collect_dicts(learning.retrain_from_feedback(spark, odd_dir))
    labelled_docs = [
        row
        for row in read_table_rows(odd_dir, "anomaly_docs")
        if row["user_feedback"] in VERDICTS
    ]
    expected = [
        (row["doc_id"], row["user_feedback"] == "correct")
        for row in labelled_docs
        if is_usable(row)
    ]
    assert sorted((row["doc_id"], row["label"]) for row in rows) == sorted(expected)
    assert_tree_models_min_f1(rows, 0.9)


def test_holdout_f1_and_rescored_anomaly_rate_on_sample_feedback(
    spark, sample_dir, monkeypatch
):
    monkeypatch.setattr(learning, "_retrain", memoize_training(learning._retrain))
    assert_tree_models_min_f1(
        collect_dicts(learning.retrain_from_feedback(spark, sample_dir)), 0.8
    )
    assert (
        0.3
        <= compute_true_fraction(
            learning.rescore_open_anomalies(spark, sample_dir), "still_anomalous"
        )
        <= 0.8
    )


def assert_corpus_and_feedback_f1(spark, data_dir):
    rows = collect_dicts(learning.retrain_on_corpus_and_feedback(spark, data_dir))
    for origin, min_f1 in (("corpus", 0.6), ("feedback", 0.75)):
        assert (
            held_out_f1(
                [row for row in rows if row["origin"] == origin],
                lambda row: row["votes"] >= 2,
            )
            >= min_f1
        )


def test_combined_training_meets_min_f1_per_origin_on_edge_case_data(spark, odd_dir):
    assert_corpus_and_feedback_f1(spark, odd_dir)


def test_combined_training_meets_min_f1_per_origin_on_sample_data(spark, sample_dir):
    assert_corpus_and_feedback_f1(spark, sample_dir)


def test_rescoring_flags_attacks_and_clears_false_positives(spark, odd_dir):
    actual = index_by_id(collect_dicts(learning.rescore_open_anomalies(spark, odd_dir)))
    unlabelled_docs = index_by_id(
        [
            row
            for row in read_table_rows(odd_dir, "anomaly_docs")
            if row["user_feedback"] not in VERDICTS
        ]
    )
    stored_scores = {
        doc_id: row["model_score"] for doc_id, row in unlabelled_docs.items()
    }
    assert {doc_id: row["old_score"] for doc_id, row in actual.items()} == stored_scores
    assert (
        f1_score(
            [
                (is_attack(row), actual[doc_id]["still_anomalous"])
                for doc_id, row in unlabelled_docs.items()
            ]
        )
        > 0.9
    )


def test_batch_scan_scores_complete_deduplicated_hits(spark, odd_dir):
    hits = run_sql(
        odd_dir,
        f"{hit_files.FLATTEN_HITS_SQL} ORDER BY file_id DESC, hit_position DESC",
    ).to_pylist()
    expected = index_by_id(
        [
            row
            for row in engineer_features(deduplicate_documents(hits))
            if is_complete(row)
        ]
    )
    actual = index_by_id(collect_dicts(learning.batch_scan(spark, odd_dir)))
    allow_list_entries = read_table_rows(odd_dir, "allow_list")
    assert set(actual) == set(expected)
    assert_predictions_match_scores(actual.values())
    for doc_id, row in actual.items():
        assert all(
            row[name] == expected[doc_id][name]
            for name in ("ts", "flow_count_per_minute", "unique_dst_ports")
        )
        assert row["model_score"] == pytest.approx(
            sum(row[f"{classifier}_score"] for classifier in CLASSIFIER_NAMES) / 3
        )
        assert row["is_listed"] == is_listed(expected[doc_id], allow_list_entries)
        assert row["is_anomaly"] == (
            sum(row[f"{classifier}_pred"] for classifier in CLASSIFIER_NAMES) >= 2
            and not row["is_listed"]
        )


def test_block_scan_scores_complete_documents_once_per_matching_block(spark, odd_dir):
    documents = index_by_id(
        deduplicate_documents(read_table_rows(odd_dir, "flow_logs"))
    )
    block_rows = run_sql(odd_dir, imports.IMPORT_TIME_BLOCKS_SQL).to_pylist()
    expected = [
        (row["block_id"], row["doc_id"])
        for row in block_rows
        if is_complete(documents[row["doc_id"]])
    ]
    actual = collect_dicts(learning.scan_time_blocks(spark, odd_dir))
    assert sorted((row["block_id"], row["doc_id"]) for row in actual) == sorted(
        expected
    )
    assert (
        f1_score(
            [(is_attack(documents[row["doc_id"]]), row["is_anomaly"]) for row in actual]
        )
        > 0.9
    )


def test_detection_run_publishes_valid_imported_documents(spark, odd_dir):
    documents = index_by_id(
        deduplicate_documents(read_table_rows(odd_dir, "flow_logs"))
    )
    imported_docs = [
        documents[doc_id]
        for doc_id in run_sql(odd_dir, imports.IMPORT_NEW_LOGS_SQL)[
            "doc_id"
        ].to_pylist()
    ]
    valid_ports = set(range(65536))
    expected = [
        row
        for row in imported_docs
        if is_complete(row)
        and {row["source_port"], row["destination_port"]} <= valid_ports
    ]
    actual = index_by_id(collect_dicts(learning.detection_run(spark, odd_dir)))
    assert set(actual) == set(index_by_id(expected))
    assert all(
        row["is_anomaly"] == (row["votes"] >= 2 and not row["is_listed"])
        for row in actual.values()
    )
    anomaly_count = sum(row["is_anomaly"] for row in actual.values())
    assert {
        (row["batch_timestamp"], row["alert_count"]) for row in actual.values()
    } == {(REFERENCE_TIME, anomaly_count)}
    assert (
        f1_score(
            [(is_attack(row), actual[row["doc_id"]]["is_anomaly"]) for row in expected]
        )
        > 0.9
    )


def test_explanations_rank_distinguishing_attack_factors_first(spark, odd_dir):
    factors_by_doc = defaultdict(dict)
    for row in collect_dicts(learning.explain_anomalies(spark, odd_dir)):
        factors_by_doc[row["doc_id"]][row["place"]] = row["factor"]
    assert set(factors_by_doc) == {
        row["doc_id"] for row in read_table_rows(odd_dir, "flow_logs") if is_attack(row)
    }
    for factors_by_rank in factors_by_doc.values():
        assert sorted(factors_by_rank) == list(range(1, 13)) and factors_by_rank[1] in (
            "service",
            "duration",
        )
