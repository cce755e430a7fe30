"""Test logistic regression weights and principal components against NumPy."""

import numpy as np
import pytest

from flowguard.operators.encoding import NUMERIC_INPUTS
from flowguard.queries import learning
from tests import brute_force
from tests.rows import collect_dicts, make_flow, read_table_rows, values, write_tables


@pytest.fixture(scope="module")
def corpus(odd_dir, tmp_path_factory):
    """Return the directory, usable rows and standardized matrix of the edge-case corpus with one constant feature."""
    flows = [
        {**row, "source_port": 7} for row in read_table_rows(odd_dir, "labelled_flows")
    ]
    rows = [
        row
        for row in brute_force.engineer_features(flows)
        if all(row[name] is not None for name in NUMERIC_INPUTS)
    ]
    matrix = np.array([[row[name] for name in NUMERIC_INPUTS] for row in rows], float)
    std = matrix.std(axis=0, ddof=1)
    scaled = (matrix - matrix.mean(axis=0)) / np.where(std > 0, std, 1)
    return (
        write_tables(tmp_path_factory.mktemp("corpus"), labelled_flows=flows),
        rows,
        scaled,
    )


def test_logistic_objective_matches_newtons_method_minimum(spark, corpus):
    data_dir, rows, scaled = corpus
    design_matrix = np.column_stack([scaled, np.ones(len(rows))])
    labels = np.array([row["label"] for row in rows])
    penalty = np.array([1.0] * len(NUMERIC_INPUTS) + [0.0])

    def objective(weights):
        margins = design_matrix @ weights
        return (np.logaddexp(0, margins) - labels * margins).sum() + (
            penalty * weights**2
        ).sum() / 2

    newton_weights = np.zeros(len(penalty))
    for _ in range(40):
        probabilities = 1 / (1 + np.exp(-design_matrix @ newton_weights))
        hessian = (
            design_matrix.T * (probabilities * (1 - probabilities))
        ) @ design_matrix + np.diag(penalty)
        newton_weights -= np.linalg.solve(
            hessian,
            design_matrix.T @ (probabilities - labels) + penalty * newton_weights,
        )

    actual = {
        row["feature_name"]: row
        for row in collect_dicts(learning.logistic_coefficients(spark, data_dir))
    }
    weights = np.array(
        [actual[name]["coefficient"] for name in (*NUMERIC_INPUTS, "intercept")]
    )
    assert actual["intercept"]["objective"] == pytest.approx(objective(weights))
    assert objective(weights) == pytest.approx(objective(newton_weights), rel=1e-3)
    assert [
        actual["source_port"][name]
        for name in ("feature_mean", "feature_std", "coefficient")
    ] == [7, 0, 0]


def test_pca_projection_matches_svd(spark, corpus):
    data_dir, rows, scaled = corpus
    components = [
        axis * np.sign(axis[np.abs(axis).argmax()])
        for axis in np.linalg.svd(scaled, full_matrices=False)[2][:2]
    ]
    actual = values(
        learning.pca_projection(spark, data_dir), "flow_id", "label", "pc1", "pc2"
    )
    assert [row[:2] for row in actual] == [
        (row["flow_id"], row["label"]) for row in rows
    ]
    np.testing.assert_allclose(
        [row[2:] for row in actual], scaled @ np.transpose(components), atol=1e-8
    )


def test_insufficient_data_returns_no_rows(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, labelled_flows=[make_flow(flow_id=i, label=0) for i in range(2)]
    )
    assert learning.logistic_coefficients(spark, data_dir).count() == 0
    assert learning.pca_projection(spark, data_dir).count() == 0
