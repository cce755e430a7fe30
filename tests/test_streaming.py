"""Check that streaming results match batch results across micro-batches and after interrupted writes."""

import json
import shutil
from dataclasses import replace

import pytest
from flowguard.operators.cleaning import deduplicate_documents
from flowguard.sources.inputs import read_table
from flowguard.streaming.incidents import IncidentAlertStream
from flowguard.streaming.ingest import HitFileStream, LogIngestStream
from flowguard.streaming.jobs import StreamFolders
from flowguard.streaming.verdicts import VerdictStream
from tests.rows import (
    BASE_TIME,
    timestamp_at,
    make_flow,
    make_dataframe,
    make_scored_flow,
    values,
)
from tests.stops import stopped_at

HOUR = 3600


@pytest.fixture
def folders(tmp_path):
    return StreamFolders.under(str(tmp_path))


def write_input_and_run(job, rows, table="flow_logs"):
    make_dataframe(job.spark, table, rows).coalesce(1).write.mode("append").parquet(
        job.folders.source
    )
    job.run()


def count_state_rows(job):
    return (
        job.spark.read.format("statestore")
        .load(f"{job.folders.checkpoint}/stream")
        .count()
    )


def test_backlog_is_processed_in_micro_batches_without_changing_spark_conf(
    spark, folders
):
    for doc_id in "aba":
        make_dataframe(spark, "flow_logs", [make_flow(doc_id)]).coalesce(1).write.mode(
            "append"
        ).parquet(folders.source)
    job = LogIngestStream(spark, folders)
    original_conf = spark.conf.getAll
    job.run(files_per_batch=1)
    assert [commit.info["rows"] for commit in job.store.log.commits()] == [1, 1, 0]
    assert spark.conf.getAll == original_conf


def test_ingestion_drops_late_arriving_duplicates(spark, folders):
    job = LogIngestStream(spark, folders)
    first_batch = [make_flow("a"), make_flow("b", ts=None)]
    with stopped_at(job.set_aside, "insert_missing"):
        write_input_and_run(job, first_batch)
    write_input_and_run(job, [make_flow("c", ts=timestamp_at(100 * HOUR))])
    write_input_and_run(job, [*first_batch, make_flow("d")])
    expected_routes = [
        ("a", "on_time"),
        ("b", "no_time"),
        ("c", "on_time"),
        ("d", "on_time"),
    ]
    assert values(job.routed_documents(), "doc_id", "route") == expected_routes


def test_deduplication_keeps_lowest_file_id_regardless_of_arrival_order(
    spark, folders, tmp_path
):
    job = HitFileStream(spark, folders)
    (tmp_path / "source").mkdir()
    # This JSON file is intentionally truncated.
    (tmp_path / "source" / "hits-1.json").write_text('[{"_id": "a", "_source": {}}')
    for file_id in (20, 3, 100):
        hit = {
            "_index": "logs-a",
            "_id": "a",
            "_source": {"message": f"from {file_id}"},
        }
        (tmp_path / "source" / f"hits-{file_id}.json").write_text(json.dumps([hit]))
        job.run()
    assert values(job.flows.read(), "doc_id", "file_id", "message") == [
        ("a", 3, "from 3")
    ]
    assert values(job.unreadable.read(), "file_id", "file_status") == [(1, "corrupt")]


def test_older_conflicting_verdict_sets_disputed_flag_without_overwriting(
    spark, folders
):
    def make_event(feedback_id, verdict, offset_seconds):
        return {
            "feedback_id": feedback_id,
            "doc_id": "a",
            "user_feedback": verdict,
            "feedback_timestamp": timestamp_at(offset_seconds),
        }

    job = VerdictStream(spark, folders)
    write_input_and_run(
        job,
        [make_event(1, "correct", 50), make_event(2, "unsure", 90)],
        "feedback_events",
    )
    with stopped_at(job.invalid, "upsert"):
        write_input_and_run(
            job,
            [make_event(3, "incorrect", 10), make_event(2, "unsure", 90)],
            "feedback_events",
        )
    write_input_and_run(job, [make_event(4, "correct", 50)], "feedback_events")
    columns = ("feedback_id", "label", "first_verdict_at", "was_disputed")
    assert values(job.verdicts.read(), *columns) == [(4, 1, timestamp_at(10), True)]
    assert values(job.invalid.read(), "feedback_id") == [2]


def test_alert_opens_immediately_accumulates_and_expires_after_inactivity(
    spark, folders, allow_list
):
    job = IncidentAlertStream(spark, folders, allow_list)
    columns = ("first_scan", "last_scan", "scans", "anomalies")
    write_input_and_run(
        job, [make_scored_flow("a", scan_time=BASE_TIME)], "scored_flows"
    )
    assert values(job.alerts.read(), *columns) == [(BASE_TIME, BASE_TIME, 1, 1)]

    same_scan_rows = [
        make_scored_flow("a", scan_time=BASE_TIME),
        make_scored_flow("b", scan_time=BASE_TIME),
    ]
    with stopped_at(job.open_alerts, "replace"):
        write_input_and_run(
            job,
            [*same_scan_rows, make_scored_flow("a", scan_time=timestamp_at(2 * HOUR))],
            "scored_flows",
        )
    later_scan_time = timestamp_at(4 * HOUR + 0.000001)
    write_input_and_run(
        job, [make_scored_flow("c", scan_time=later_scan_time)], "scored_flows"
    )
    assert values(job.alerts.read(), *columns) == [
        (BASE_TIME, timestamp_at(2 * HOUR), 2, 3),
        (later_scan_time, later_scan_time, 1, 1),
    ]
    assert values(job.open_alerts.read(), "first_scan") == [later_scan_time]
