"""Test the isolation forest's structure and compare its scores with a reference tree traversal."""

import math
from statistics import mean

import numpy as np
import pytest
from flowguard.queries import learning
from flowguard.sources.frames import create_local_dataframe
from tests import brute_force
from tests.rows import collect_dicts, read_table_rows, values


def average_path_length(n_samples):
    return (
        {1: 0, 2: 1}.get(n_samples)
        if n_samples <= 2
        else 2 * (math.log(n_samples - 1) + 0.5772156649)
        - 2 * (n_samples - 1) / n_samples
    )


def compute_path_length(nodes, tree_id, vector):
    node = nodes[tree_id, 1]
    while node["feature_index"] is not None:
        node = nodes[
            tree_id,
            2 * node["node_id"] + (vector[node["feature_index"]] > node["split_value"]),
        ]
    return node["depth"] + average_path_length(node["sample_count"])


def make_points_df(spark, coordinates):
    return create_local_dataframe(
        spark, enumerate(coordinates), "id bigint, features array<double>"
    )


@pytest.fixture(scope="module")
def nodes(spark, odd_dir):
    return {
        (row["tree_id"], row["node_id"]): row
        for row in collect_dicts(learning.isolation_forest_fit(spark, odd_dir))
    }


def test_saved_nodes_form_100_valid_trees(nodes):
    assert [nodes[tree_id, 1]["sample_count"] for tree_id in range(100)] == [256] * 100
    assert len({nodes[tree_id, 1]["split_value"] for tree_id in range(100)}) == 100
    for (tree_id, node_id), node in nodes.items():
        children = [nodes.get((tree_id, 2 * node_id + side)) for side in (0, 1)]
        assert (
            node["depth"] == int(math.log2(node_id)) <= 8 and node["sample_count"] > 0
        )
        if node["feature_index"] is None:
            assert children == [None, None] and node["split_value"] is None
        else:
            assert (
                sum(child["sample_count"] for child in children) == node["sample_count"]
            )


def test_scores_match_reference_traversal_of_saved_nodes(spark, odd_dir, nodes):
    documents = brute_force.engineer_features(
        brute_force.deduplicate_documents(read_table_rows(odd_dir, "flow_logs"))
    )
    vectors = {
        row["doc_id"]: brute_force.feature_vector(row)
        for row in documents
        if brute_force.is_complete(row)
    }
    scores = collect_dicts(learning.isolation_scores(spark, odd_dir))
    assert sorted(row["doc_id"] for row in scores) == sorted(vectors)
    offset = np.quantile([row["raw_score"] for row in scores], 0.01)
    for row in scores:
        assert row["mean_path"] == pytest.approx(
            mean(
                compute_path_length(nodes, tree_id, vectors[row["doc_id"]])
                for tree_id in range(100)
            )
        )
        assert row["raw_score"] == pytest.approx(
            -(2 ** (-row["mean_path"] / average_path_length(256)))
        )
        assert row["isoforest_score"] == pytest.approx(
            row["raw_score"] - offset, abs=1e-6
        )
    assert sum(row["is_outlier"] for row in scores) == pytest.approx(
        len(scores) / 100, abs=len(scores) / 1000 + 1
    )


def test_saved_forest_preserves_corpus_cutoff(spark, odd_dir):
    scores = collect_dicts(learning.isolation_scores_saved_forest(spark, odd_dir))
    corpus, logs = (
        [row for row in scores if row["data_set"] == name]
        for name in ("corpus", "logs")
    )
    complete_doc_ids = {
        row["doc_id"]
        for row in read_table_rows(odd_dir, "flow_logs")
        if brute_force.is_complete(row)
    }
    assert sorted(row["record_id"] for row in logs) == sorted(complete_doc_ids)
    assert sum(row["is_outlier"] for row in corpus) == pytest.approx(
        len(corpus) / 100, abs=len(corpus) / 1000 + 1
    )
    assert all(abs(row["isoforest_score"]) <= 1 for row in scores)


def test_labelled_attacks_have_lower_mean_score_on_sample_data(spark, sample_dir):
    scored_df = learning.isolation_scores_saved_forest(spark, sample_dir)
    mean_score_by_label = dict(
        scored_df.groupBy("label").avg("isoforest_score").collect()
    )
    assert mean_score_by_label[1] < mean_score_by_label[0]
