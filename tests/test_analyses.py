"""Test beaconing, brute-force login, drift and late-arrival analyses against hand-computed results."""

from datetime import timedelta
from random import Random

import pytest

from flowguard.operators import detections, distributions
from flowguard.plans import backfill
from tests.rows import BASE_TIME, timestamp_at, make_flow, make_dataframe, values


def test_beaconing_flags_periodic_but_not_random_or_high_rate_traffic(
    spark, allow_list
):
    rng, periods = Random(1), (30, 60, 90, 150, 300)
    offsets_by_source = {
        f"timer {period}": [period * n + rng.uniform(0, 2) for n in range(40)]
        for period in periods
    }
    offsets_by_source |= {
        f"random {n}": [rng.uniform(0, 3600) for _ in range(40)] for n in range(20)
    }
    offsets_by_source |= {
        "busy": [n / 3 for n in range(300)],
        "rare": [60 * n for n in range(9)],
    }
    rows = [
        make_flow(ts=timestamp_at(offset), source_ip=source)
        for source, offsets in offsets_by_source.items()
        for offset in offsets
    ]
    beacons_df = detections.detect_beaconing(
        make_dataframe(spark, "flow_logs", rows * 2), allow_list
    )
    actual = dict(
        values(beacons_df.filter("is_periodic"), "source_ip", "period_seconds")
    )
    assert actual == pytest.approx(
        {f"timer {period}": period for period in periods}, abs=0.1
    )


def test_brute_force_detection_requires_five_attempts_without_long_gap(
    spark, allow_list
):
    offsets = [0, 10, 20, 620, 630, 1231, 1232, 1233, 1234]
    rows = [
        make_flow(
            f"ssh {n}", ts=timestamp_at(n), destination_port=22, session_iflow_bytes=n
        )
        for n in offsets
    ]
    rows += [make_flow(f"web {n}", ts=timestamp_at(n)) for n in offsets]
    sessions_df = detections.detect_brute_force_logins(
        make_dataframe(spark, "flow_logs", rows * 2), allow_list
    )
    columns = ("destination_port", "first_ts", "last_ts", "attempts", "largest_bytes")
    assert values(sessions_df, *columns) == [(22, BASE_TIME, timestamp_at(630), 5, 630)]


def test_daily_drift_is_total_variation_distance_from_corpus(spark):
    corpus_df = make_dataframe(
        spark,
        "labelled_flows",
        [make_flow(tcp_flags=flags) for flags in ("ACK", "ACK", "ACK", "SYN")],
    )
    flags_by_day = [["ACK", "SYN", "SYN", "RST", None], ["ACK", "ACK", "ACK", "SYN"]]
    rows = [
        make_flow(ts=timestamp_at(86_400 * day), tcp_flags=flags)
        for day, day_flags in enumerate(flags_by_day)
        for flags in day_flags
    ]
    drift_df = distributions.daily_category_shift(
        corpus_df, make_dataframe(spark, "flow_logs", rows), ["tcp_flags"]
    )
    assert values(
        drift_df, "log_day", "log_values", "distinct_values", "unseen_share", "distance"
    ) == [
        (BASE_TIME.date(), 4, 3, 0.25, 0.5),
        (timestamp_at(86_400).date(), 4, 2, 0.0, 0.0),
    ]


def test_document_is_late_only_when_delay_exceeds_margin(spark):
    rows = [
        make_flow(
            str(n),
            ingested_at=timestamp_at(n),
            index_name=f"logs-a-2025.06.0{n % 2 + 1}",
        )
        for n in (-1, 10, 11, 61)
    ]
    logs_df = make_dataframe(
        spark, "flow_logs", [*rows, *rows, make_flow("untimed", ts=None)]
    )
    late_counts_df = backfill.count_late_documents_by_margin(
        logs_df, [timedelta(seconds=10), timedelta(seconds=60)]
    )
    columns = ("feed", "margin_seconds", "late_documents", "late_share")
    assert values(late_counts_df, *columns) == [
        ("logs-a", 10, 2, 0.5),
        ("logs-a", 60, 1, 0.25),
    ]
