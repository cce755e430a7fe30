"""Physical plan tests for column pruning, filter pushdown and shuffles."""

import re

import pytest
from pyspark.sql.functions import expr

from flowguard.operators.encoding import add_feature_vector, feature_matrix
from flowguard.operators.traffic import build_host_profiles
from flowguard.queries import detections, features, imports, results
from flowguard.sources import frames
from flowguard.sources.frames import repartition_small_scan
from flowguard.sources.inputs import read_table
from flowguard.sources.scratch import materialize
from tests.rows import make_flow, make_dataframe, values


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def get_scan_detail(plan, name):
    [detail] = re.findall(rf"^{name}: (.*)$", plan, re.MULTILINE)
    return detail


@pytest.mark.parametrize(
    "query",
    [
        features.ratio_and_pair_features,
        results.majority_vote,
        detections.suppress_trusted_traffic,
    ],
)
def test_row_level_queries_avoid_shuffles_python_udfs_and_message_column(
    spark, odd_dir, plan_of, query
):
    plan = plan_of(query(spark, odd_dir))
    assert "Exchange" not in plan and "Python" not in plan
    assert "message" not in get_scan_detail(plan, "ReadSchema")


def test_range_read_uses_partition_pruning_and_filter_pushdown(spark, odd_dir, plan_of):
    plan = plan_of(imports.read_log_range(spark, odd_dir))
    assert all(
        column in get_scan_detail(plan, "PartitionFilters")
        for column in ("index_folder", "event_day")
    )
    assert all(
        bound in get_scan_detail(plan, "PushedFilters")
        for bound in ("GreaterThanOrEqual(ts", "LessThan(ts")
    )


@pytest.mark.usefixtures("as_if_large")
def test_large_feature_matrix_scans_once_and_does_not_shuffle_message_column(
    spark, sample_dir, plan_of
):
    plan = plan_of(
        feature_matrix(read_table(spark, sample_dir, "flow_logs")).select(
            "doc_id", "features"
        )
    )
    shuffle_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
    assert len(re.findall("^Location: .*flow_logs", plan, re.MULTILINE)) == 1
    assert any("_salt#" in columns for columns in shuffle_inputs) and not any(
        "message#" in columns for columns in shuffle_inputs
    )


def test_feature_vector_matches_feature_matrix_without_per_row_hashing(spark, plan_of):
    # The messages and the invalid UTF-8 agent version are synthetic test data.
    messages = [None, "", "nan", "geöffnet ✓", "x" * 30_000] * 3
    rows = [
        make_flow(f"d{n}", message=message, destination_port=n)
        for n, message in enumerate(messages)
    ]
    flows = make_dataframe(
        spark,
        "flow_logs",
        [*rows, make_flow("gaps", ts=None, tcp_flags=None, session_iflow_pkts=-1)],
    )
    matrix = materialize(
        feature_matrix(
            flows.withColumn("agent_version", expr("string(X'FF')"))
        ).coalesce(1)
    )
    encoded = add_feature_vector(matrix)
    assert values(encoded, "doc_id", "features") == values(matrix, "doc_id", "features")
    assert encoded.count() == len(rows) + 1 and "md5" not in plan_of(encoded)


def test_scan_with_one_file_per_core_is_not_repartitioned(spark, tmp_path):
    spark.range(0, 1000, 1, spark.sparkContext.defaultParallelism).write.parquet(
        f"{tmp_path}/table"
    )
    scan = spark.read.parquet(f"{tmp_path}/table")
    assert repartition_small_scan(scan) is scan


def test_host_profile_partitions_scale_with_input_size(spark, plan_of, monkeypatch):
    monkeypatch.setattr(frames, "_ROWS_PER_TASK", 5)
    num_tasks = 3 * spark.sparkContext.defaultParallelism
    profiles = build_host_profiles(
        make_dataframe(
            spark, "flow_logs", [make_flow(f"d{n // 5}") for n in range(5 * num_tasks)]
        )
    )
    first_shuffle = re.search(r"hashpartitioning\((.*?)\)", plan_of(profiles))[1]
    assert re.fullmatch(rf"doc_id#\d+, {num_tasks}", first_shuffle)
    assert values(profiles, "flows_out", "flows_in") == [(0, num_tasks), (num_tasks, 0)]
