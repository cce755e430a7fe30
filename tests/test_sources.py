"""Tests for JSON records, hit files and the log archive."""

import json

import pytest

from flowguard.errors import MissingColumnsError, MissingInputError
from flowguard.plans import preparation
from flowguard.queries import features, imports
from flowguard.sources import records
from flowguard.sources.inputs import open_input, read_table, table_path
from flowguard.sources.tables import Table
from tests.comparison import assert_same_rows
from tests.rows import (
    BASE_TIME,
    timestamp_at,
    collect_dicts,
    make_flow,
    make_dataframe,
    values,
    write_tables,
)

HIT = {"_index": "logs-a", "_id": "a", "_source": {"source": {"ip": "10.0.0.1"}}}


def test_records_and_hit_lines_round_trip(spark, odd_dir, tmp_path):
    logs = read_table(spark, odd_dir, "flow_logs")
    records.to_records(logs).write.json(str(tmp_path / "flat"))
    records.to_hits(logs).write.json(str(tmp_path / "hits"))
    assert_same_rows(
        records.read_records(spark, str(tmp_path / "flat"), logs.schema).toArrow(),
        logs.toArrow(),
    )
    assert_same_rows(
        records.read_hit_lines(spark, str(tmp_path / "hits"), logs.schema).toArrow(),
        logs.toArrow(),
    )


def test_hits_are_written_with_an_envelope_and_dotted_names(spark):
    hits_df = records.to_hits(make_dataframe(spark, "flow_logs", [make_flow("a")]))
    hit = json.loads(hits_df.selectExpr("to_json(struct(*))").first()[0])
    assert (hit["_id"], hit["_index"]) == ("a", "logs-router")
    assert hit["_source"]["@timestamp"] == "2025-06-03T12:00:00.000000Z"
    assert hit["_source"]["fleet.action.type"] == "IDLE"


def test_read_records_reports_missing_input_and_columns(spark, tmp_path):
    with pytest.raises(MissingInputError, match="nothing"):
        records.read_records(spark, str(tmp_path / "nothing"), "ts timestamp")
    with pytest.raises(MissingColumnsError) as error:
        records.read_records(
            spark, str(tmp_path), "ts timestamp", required=["label", "ts", "source_ip"]
        )
    assert error.value.columns == ["label", "source_ip"]


def test_read_records_raises_when_required_key_is_missing_from_data(spark, tmp_path):
    flows = make_dataframe(spark, "flow_logs", [make_flow(message=None)])
    records.write_records(flows.drop("source_ip"), f"{tmp_path}/records")
    with pytest.raises(MissingColumnsError) as error:
        records.read_records(
            spark, f"{tmp_path}/records", flows.schema, required=flows.columns
        )
    assert error.value.columns == ["source_ip"]


@pytest.mark.parametrize(
    ("query", "table"),
    [
        (imports.flow_records_roundtrip, "flow_logs"),
        (features.training_set_with_feedback, "labelled_flows"),
    ],
)
def test_query_raises_with_name_of_missing_input_column(
    spark, odd_dir, tmp_path, query, table
):
    data_dir = write_tables(tmp_path, anomaly_docs=[])
    read_table(spark, odd_dir, table).drop("tcp_flags").write.parquet(
        table_path(data_dir, table)
    )
    with pytest.raises(MissingColumnsError, match="columns: tcp_flags$"):
        query(spark, data_dir)


def test_json_arrays_with_nested_or_dotted_keys_are_flattened(spark, tmp_path):
    sources = [
        {"source": {"ip": "nested"}, "source.ip": "loses"},
        {"source.ip": "literal"},
    ]
    hits = [
        {"_id": "a", "_source": {"@timestamp": "2025-06-03T12:00:00Z", **source}}
        for source in sources
    ]
    (tmp_path / "hits.json").write_text(json.dumps(hits, indent=2))
    for schema in (None, "doc_id string, ts timestamp, source_ip string"):
        flows = records.normalize_flows(
            open_input(spark, str(tmp_path / "hits.json"), schema)
        )
        assert values(flows, "doc_id", "ts", "source_ip") == [
            ("a", BASE_TIME, "literal"),
            ("a", BASE_TIME, "nested"),
        ]


def test_oversized_numbers_are_type_checked_by_json_literal(spark, tmp_path):
    wrong_type_counts = {
        "1" * 40: 0,
        "-" + "9" * 2000: 0,
        f"{10**18}.0": 1,
        f"{10**30}e0": 1,
        f'"\\"{10**30}"': 1,
    }
    bodies = [
        f'[{{"_id": "{10**30 + n}", "_source": {{"source.port": {port}}}}}]'
        for n, port in enumerate(wrong_type_counts)
    ]
    hit_files = make_dataframe(
        spark,
        "hit_files",
        [{"file_id": n, "body": body} for n, body in enumerate(bodies)],
    )
    audit = preparation.audit_hit_files(hit_files, str(tmp_path))
    expected = [(n, 1, count, 0) for n, count in enumerate(wrong_type_counts.values())]
    assert values(audit, "file_id", "entries", "wrong_type", "repeated") == expected


def test_corrupt_files_are_quarantined_with_raw_body(spark, tmp_path):
    hit_files = make_dataframe(
        spark,
        "hit_files",
        [{"file_id": 1, "body": json.dumps([HIT])}, {"file_id": 2, "body": "[{"}],
    )
    preparation.flatten_hit_files(hit_files, str(tmp_path))
    preparation.audit_hit_files(hit_files, str(tmp_path))
    for name in ("unreadable", "quarantine"):
        quarantined_df = Table(spark, f"{tmp_path}/{name}").read()
        assert collect_dicts(quarantined_df) == [
            {"file_id": 2, "file_path": "", "body": "[{", "file_status": "corrupt"}
        ]
