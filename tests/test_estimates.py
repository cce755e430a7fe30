"""Test that samples, splits and sketches match exact results within their error bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from random import Random

import pytest
from flowguard.operators.allow_list import ALLOW_LIST_FIELDS
from flowguard.queries import features, profiles
from tests.brute_force import deduplicate_documents
from tests.rows import (
    timestamp_at,
    collect_dicts,
    make_flow,
    make_scored_flow,
    read_table_rows,
    values,
    write_tables,
)


@pytest.fixture(scope="module")
def busy_dir(odd_dir, tmp_path_factory):
    """Write the edge-case rows plus enough extra rows to exceed the sample size and sketch capacities."""
    rng = Random(5)
    extra_flows = [
        make_flow(
            f"n{i}",
            ts=timestamp_at(rng.randrange(-100_000, 100_000)),
            source_ip=f"10.9.0.{int(rng.paretovariate(1))}",
            destination_ip=f"host-{rng.randrange(30_000)}",
            destination_port=(
                rng.randrange(8_000) if i % 2 else int(rng.paretovariate(0.7)) % 999
            ),
            session_iflow_bytes=int(rng.lognormvariate(6, 2)),
        )
        for i in range(25_000)
    ]
    extra_scored_flows = [
        make_scored_flow(
            row["doc_id"], scan_time=row["ts"], isoforest_score=rng.gauss(0.1, 0.05)
        )
        for row in extra_flows
    ]
    return write_tables(
        tmp_path_factory.mktemp("busy"),
        flow_logs=read_table_rows(odd_dir, "flow_logs") + extra_flows,
        scored_flows=read_table_rows(odd_dir, "scored_flows") + extra_scored_flows,
    )


def rank_error(sorted_values, value, quantile):
    min_rank = bisect_left(sorted_values, value) + 1
    max_rank = bisect_right(sorted_values, value)
    assert min_rank <= max_rank
    return max(
        min_rank - quantile * len(sorted_values),
        quantile * len(sorted_values) - max_rank,
        0,
    )


def test_sample_has_expected_size_and_source_distribution(spark, busy_dir):
    documents = {row["doc_id"]: row for row in read_table_rows(busy_dir, "flow_logs")}
    sample = collect_dicts(features.sample_flows(spark, busy_dir))
    assert len({row["doc_id"] for row in sample}) == len(sample) == 10_000
    assert all(row.items() <= documents[row["doc_id"]].items() for row in sample)
    sample_counts = Counter(row["source_ip"] for row in sample)
    for source, count in Counter(
        row["source_ip"] for row in documents.values()
    ).items():
        assert sample_counts[source] / len(sample) == pytest.approx(
            count / len(documents), abs=0.03
        )


def test_sample_of_small_input_contains_all_documents(spark, odd_dir):
    expected = sorted(
        row["doc_id"]
        for row in deduplicate_documents(read_table_rows(odd_dir, "flow_logs"))
    )
    assert values(features.sample_flows(spark, odd_dir), "doc_id") == expected


def test_split_holds_out_twenty_percent_per_label(spark, odd_dir):
    split = collect_dicts(features.holdout_split(spark, odd_dir))
    labels = {
        row["flow_id"]: row["label"]
        for row in read_table_rows(odd_dir, "labelled_flows")
    }
    assert sorted((row["flow_id"], row["label"]) for row in split) == sorted(
        labels.items()
    )
    for label in (0, 1):
        subset_counts = Counter(row["subset"] for row in split if row["label"] == label)
        assert set(subset_counts) == {"train", "test"}
        assert (
            abs(subset_counts["test"] - 0.2 * subset_counts.total())
            <= 2 * math.sqrt(subset_counts.total()) + 1
        )


def test_heavy_talker_counts_are_within_error_bounds(spark, busy_dir):
    logs = read_table_rows(busy_dir, "flow_logs")
    actual = collect_dicts(profiles.approx_heavy_talkers(spark, busy_dir))
    for field in ALLOW_LIST_FIELDS:
        exact_counts = Counter(
            str(row[field]) for row in logs if row[field] is not None
        )
        row_count = exact_counts.total()
        estimates = {
            row["field_value"]: row for row in actual if row["field_name"] == field
        }
        assert {
            value for value, count in exact_counts.items() if count >= row_count / 100
        } <= set(estimates)
        for value, estimate in estimates.items():
            assert (
                exact_counts[value] >= row_count / 200
                and estimate["field_rows"] == row_count
            )
            assert (
                abs(estimate["approx_flows"] - exact_counts[value]) <= row_count / 200
            )


def test_numeric_quantiles_are_within_rank_error_bounds(spark, busy_dir):
    values_by_group = defaultdict(list)
    for row in read_table_rows(busy_dir, "flow_logs"):
        for column in ("session_iflow_bytes", "session_iflow_pkts", "flow_duration"):
            if row[column] is not None:
                values_by_group[row["index_name"], column].append(row[column])
    actual = collect_dicts(profiles.approx_numeric_quantiles(spark, busy_dir))
    assert len(actual) == 5 * len(values_by_group)
    for row in actual:
        sorted_values = sorted(values_by_group[row["index_name"], row["column_name"]])
        assert row["value_count"] == len(sorted_values)
        assert (
            rank_error(sorted_values, row["approx_value"], row["percent_point"] / 100)
            <= len(sorted_values) / 1000 + 1
        )


def test_outlier_cutoffs_are_within_rank_error_bounds(spark, busy_dir):
    scores_by_day = defaultdict(list)
    for row in read_table_rows(busy_dir, "scored_flows"):
        scores_by_day[row["scan_time"].date()].append(row["isoforest_score"])
    actual = collect_dicts(profiles.approx_outlier_cutoff(spark, busy_dir))
    assert sorted(row["scan_day"] for row in actual) == sorted(scores_by_day)
    for row in actual:
        sorted_scores = sorted(scores_by_day[row["scan_day"]])
        assert (
            rank_error(sorted_scores, row["cutoff"], 0.01)
            <= len(sorted_scores) / 1000 + 1
        )
        expected_counts = (
            len(sorted_scores),
            bisect_left(sorted_scores, row["cutoff"]),
            bisect_left(sorted_scores, 0),
        )
        assert (
            row["records"],
            row["below_cutoff"],
            row["below_zero"],
        ) == expected_counts


def test_source_fanout_is_within_error_bounds(spark, busy_dir):
    flows_by_source = defaultdict(list)
    for row in read_table_rows(busy_dir, "flow_logs"):
        flows_by_source[row["source_ip"]].append(row)
    actual = {
        row["source_ip"]: row
        for row in collect_dicts(profiles.approx_source_fanout(spark, busy_dir))
    }
    assert set(actual) == set(flows_by_source) - {None}
    for source, estimate in actual.items():
        assert estimate["flows"] == len(flows_by_source[source])
        for column, field in (
            ("approx_ports", "destination_port"),
            ("approx_destinations", "destination_ip"),
        ):
            exact_count = len({row[field] for row in flows_by_source[source]} - {None})
            assert estimate[column] == pytest.approx(exact_count, rel=0.05)


def test_source_fanout_is_zero_for_null_destinations(spark, tmp_path):
    flow = make_flow(ts=None, destination_ip=None, destination_port=None)
    fanout_df = profiles.approx_source_fanout(
        spark, write_tables(tmp_path, flow_logs=[flow])
    )
    assert values(fanout_df, "flows", "approx_ports", "approx_destinations") == [
        (1, 0, 0)
    ]
