"""Small synthetic tables covering edge cases that can occur in real data.

Values are drawn from low-cardinality pools, so ties, collisions and boundary values are common. The data is
skewed, with one source sending a third of all flows, and some JSON is intentionally malformed.
"""

import json
from datetime import timedelta
from pathlib import Path
from random import Random

from flowguard.schemas import DOTTED_NAMES, LOGGED_FIELDS
from tests.brute_force import engineer_features
from tests.rows import timestamp_at, make_flow, make_scored_flow, write_tables

_HOUR, _DAY = 3600, 86_400
_HOT_SOURCE_IP = "10.0.0.1"
_HOSTS = [
    f"10.0.{subnet}.{host}"
    for subnet in (0, 1, 2)
    for host in (2, 9, 10, 100, 200, 254, 255)
]
_EDGE_CASE_HOSTS = [
    "",
    "unknown",
    "010.0.0.1",
    "10.0.0.256",
    "10.0.0.2 ",
    "10.0.0.2\n",
    "::1",
    "255.255.255.255",
    "é.😀",
]
_PORTS = [53, 443, 22, 9, 10, 100, 8080, 0, 65535, 65536, -1]
_MESSAGES = [
    "ok",
    "OK",
    "",
    "nan",
    'say "hi"\\',
    "two\r\nlines",
    "é",
    "é",
    "Ａ",
    "😀",
    "x" * 30_000,
]
_INDEXES = [
    "logs-router",
    "logs-router",
    "logs-wifi/é %41",
    "logs-",
    "Logs-router",
    "logs_old",
    "old-logs-x",
    "",
]
_INGEST_DELAYS = [0, 1, 1, 1, 1, 2, 5, 10, 10.000001, -0.000001, 6 * _HOUR]
_BASE_TIME_OFFSETS = [
    -35.9 * _HOUR,
    -_DAY,
    -12 * _HOUR - 60,
    0,
    0,
    900,
    _DAY,
    36 * _HOUR - 70,
]
_OFFSETS = [0, 0, 0.000001, 0.9995, 30, 59.999999, 60, 120, 180.000001, 300]
_NUMERIC_STRINGS = ["443", "-7", "007", " 5", "+5", "7.25", "7.", "1e3", ""]
_EDGE_CASE_NUMBERS = [*_NUMERIC_STRINGS, 12.5, 443.0, True, False, 2**31, [1], {"a": 1}]
_EDGE_CASE_TIMESTAMPS = [
    "2025-06-03T14:00:00.123456789+02:00",
    "2025-06-03T08:30:00.9999-03:30",
    "2025-06-03T12:00:01",
    "2025-06-03 12:00:00",
    "2025-02-30T00:00:00Z",
    "2025-06-03T24:00:00Z",
    "2025-06-03T12:00:00Z\n",
    "",
    1748952000,
    None,
]


def write_edge_case_tables(data_dir: Path) -> str:
    """Write all tables and return the data directory."""
    rng = Random(7)
    logs = _make_logs(rng)
    anomalies = _make_anomalies(rng)
    return write_tables(
        data_dir,
        flow_logs=logs + _make_recurring_flows(),
        hit_files=_make_hit_files(rng),
        labelled_flows=[
            {**_make_labelled_flow(rng, i), "flow_id": i} for i in range(500)
        ],
        scored_flows=_make_scored_flows(rng),
        anomaly_docs=anomalies,
        feedback_events=_make_feedback_events(
            rng, [row["doc_id"] for row in logs[:20] + anomalies[:30]] + ["nowhere"]
        ),
        validation_predictions=_make_predictions(rng),
        training_runs=_tuples_to_dicts("run_id run_status logged_at", _RUN_LOG),
        etl_tracking=_tuples_to_dicts("job_name last_run_time", _WATERMARKS),
        allow_list=_tuples_to_dicts("field_name field_value", _ALLOW_LIST_ENTRIES),
        net_zones=_tuples_to_dicts("zone_name start_ip end_ip denied_zones", _ZONES),
        time_blocks=_tuples_to_dicts(
            "block_id block_start",
            enumerate(
                [
                    timestamp_at(0),
                    timestamp_at(30),
                    timestamp_at(900),
                    timestamp_at(-12 * _HOUR - 300),
                    timestamp_at(7200),
                ]
            ),
        ),
    )


def _tuples_to_dicts(columns: str, tuples) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in tuples]


def _make_edge_case_flow(
    rng: Random, doc_id: str, nullable_fields=LOGGED_FIELDS
) -> dict:
    ts = timestamp_at(rng.choice(_BASE_TIME_OFFSETS) + rng.choice(_OFFSETS))
    row = make_flow(
        doc_id,
        index_name=rng.choice(_INDEXES),
        ts=ts,
        ingested_at=ts + timedelta(seconds=rng.choice(_INGEST_DELAYS)),
        source_ip=(
            _HOT_SOURCE_IP
            if rng.random() < 1 / 3
            else rng.choice(_HOSTS + _EDGE_CASE_HOSTS)
        ),
        destination_ip=rng.choice(_HOSTS + _EDGE_CASE_HOSTS + [_HOT_SOURCE_IP]),
        source_port=rng.choice([0, 50000, 50001, 50002, 65535, 70000]),
        destination_port=rng.choice(_PORTS),
        network_transport=rng.choice(["tcp", "udp", "TCP", "tcp "]),
        session_iflow_bytes=rng.choice([0, 0, 2, 2, 10, 11, 1000, 2**33]),
        session_iflow_pkts=rng.choice([0, 0, 4, 999, -1]),
        flow_duration=rng.randrange(101),
        message=rng.choice(_MESSAGES),
    )
    return row | {name: None for name in nullable_fields if rng.random() < 0.04}


def _make_logs(rng: Random) -> list[dict]:
    rows = [_make_edge_case_flow(rng, f"{'dD'[i % 2]}{i // 2}") for i in range(500)]
    rows += [
        make_flow(f"v{i}", ts=timestamp_at(i), destination_port=1000 + i)
        for i in range(12)
    ]
    rows += [
        make_flow(f"h{i}", ts=timestamp_at(_HOUR + 60 * i), destination_ip=host)
        for i, host in enumerate(_HOSTS)
    ]
    rows += [
        make_flow(f"f{i}", ts=timestamp_at(2 * _HOUR + i), source_ip=host)
        for i, host in enumerate(_HOSTS)
    ]
    rows += [_make_attack_flow(rng, f"a{i}") for i in range(20)]
    rows += rng.choices(rows, k=40) + [rows[0]] * 50
    rng.shuffle(rows)
    return rows


def _make_recurring_flows() -> list[dict]:
    """Build logins at ten-minute intervals, one after a slightly longer gap, and a beacon with a one-minute period."""
    logins = [
        make_flow(f"l{i}", ts=timestamp_at(5 * _HOUR + 600 * i), destination_port=22)
        for i in range(11)
    ]
    logins.append(
        make_flow(
            "l-after-pause",
            ts=logins[-1]["ts"] + timedelta(seconds=600.000001),
            destination_port=22,
        )
    )
    return logins * 2 + [
        make_flow(f"b{i}", ts=timestamp_at(8 * _HOUR + 60 * i), destination_port=81)
        for i in range(10)
    ]


def _make_attack_flow(rng: Random, doc_id: str) -> dict:
    """Build a long-duration flow to a high port. In every table, attacks are too sparse to detect by flow rate."""
    return make_flow(
        doc_id,
        ts=timestamp_at(rng.uniform(0, _HOUR)),
        source_ip="10.0.2.66",
        destination_port=rng.randrange(20_000, 21_000),
        flow_duration=rng.randrange(5_000, 6_000),
        tcp_flags="SYN",
    )


def _make_labelled_flow(rng: Random, index: int, attack_share: float = 0.25) -> dict:
    if rng.random() < attack_share:
        return {**_make_attack_flow(rng, f"j{index}"), "label": 1}
    return {
        **_make_edge_case_flow(
            rng, f"j{index}", ["network_transport", "flow_duration", "message"]
        ),
        "label": 0,
    }


def _make_scored_flows(rng: Random) -> list[dict]:
    rows = {}
    for _ in range(400):
        doc_id = f"s{rng.randrange(330)}"
        scan_time = timestamp_at(_HOUR * rng.choice([1, 2, 4, 7, 12, 13, 13.5]))
        flow = _make_edge_case_flow(
            rng, doc_id, ["ts", "flow_duration", "tcp_flags", "message"]
        )
        isoforest_score = rng.choice([-0.2, -0.0, 0.0, rng.random()])
        rows[doc_id, scan_time] = make_scored_flow(
            **flow,
            votes=rng.choice([0, 0, 0, 1, 2, 3]),
            scan_time=scan_time,
            isoforest_score=isoforest_score,
        )
    chain = [
        make_scored_flow(
            f"c{n}", source_ip=f"chain-{n}", destination_ip=f"chain-{n + 1}"
        )
        for n in range(40)
    ]
    self_loop = make_scored_flow("loop", source_ip="alone", destination_ip="alone")
    return [*rows.values(), *rng.choices(list(rows.values()), k=20), *chain, self_loop]


def _make_anomalies(rng: Random) -> list[dict]:
    rows = engineer_features(
        [_make_labelled_flow(rng, i, attack_share=0.5) for i in range(400)]
    )
    for row in rows:
        feedback = "correct" if row["label"] else "incorrect"
        row["user_feedback"] = rng.choice(
            [feedback] * 8 + ["unknown", "Correct", "incorrect ", None]
        )
        row["batch_timestamp"] = timestamp_at(
            -_DAY * rng.choice([1, 2, 3, 9, 10, 20]) + rng.choice([0, 12 * _HOUR])
        )
        row["feedback_timestamp"] = rng.choice(
            [
                timestamp_at(0),
                timestamp_at(0),
                timestamp_at(60),
                timestamp_at(60),
                timestamp_at(-_DAY),
                timestamp_at(36 * _HOUR),
                None,
            ]
        )
        row["model_score"] = rng.choice([0.5, 0.75, 0.9, round(rng.random(), 2)])
        row["reviewed"] = rng.choice([True, False, None])
    return rows


def _make_feedback_events(rng: Random, doc_ids: list[str]) -> list[dict]:
    feedback_values = [
        "correct",
        "correct",
        "incorrect",
        "incorrect",
        "unknown",
        "Correct",
        "",
        None,
    ]
    timestamps = [
        timestamp_at(0),
        timestamp_at(0),
        timestamp_at(60),
        timestamp_at(61),
        timestamp_at(-_DAY),
        None,
    ]
    events = [
        (i, rng.choice(doc_ids), rng.choice(feedback_values), rng.choice(timestamps))
        for i in range(200)
    ]
    return _tuples_to_dicts(
        "feedback_id doc_id user_feedback feedback_timestamp", events + events[::9]
    )


def _make_hit(rng: Random, doc_id: str) -> dict:
    row = (
        _make_attack_flow(rng, doc_id)
        if rng.random() < 0.1
        else _make_edge_case_flow(rng, doc_id)
    )
    row["ts"] = (
        rng.choice(_EDGE_CASE_TIMESTAMPS)
        if rng.random() < 0.3 or not row["ts"]
        else row["ts"].isoformat()
    )
    for name in ("source_port", "session_iflow_bytes", "flow_duration", "session_id"):
        if rng.random() < 0.15:
            row[name] = rng.choice(_EDGE_CASE_NUMBERS)
    source = rng.choice(
        [
            {},
            {"tags": ["a", {"b": 1}]},
            {"Geo": {"a.b": {"c": {"d": True}}, "none": {}}},
        ]
    )
    for name in LOGGED_FIELDS:
        *parents, leaf = DOTTED_NAMES[name].split(".")
        key_style = rng.choice(["nested", "nested", "literal", "both"])
        if key_style != "nested":
            source[DOTTED_NAMES[name]] = row[name] if key_style == "literal" else "1"
        if key_style != "literal":
            node = source
            for parent in parents:
                node = node.setdefault(parent, {})
            node[leaf] = row[name]
    payload = rng.choice(
        [source] * 25
        + [None, "text", [source], {}, {"source": "flat", "source.ip": "10.0.0.7"}]
    )
    return {"_index": "logs-router", "_id": doc_id, "_source": payload}


def _make_hit_files(rng: Random) -> list[dict]:
    hit_batches = [
        [_make_hit(rng, f"k{rng.randrange(250)}") for _ in range(rng.randrange(1, 40))]
        for _ in range(14)
    ]
    bodies = [
        json.dumps(hits, indent=rng.choice([None, 2]), ensure_ascii=len(hits) % 2)
        for hits in hit_batches
    ]
    valid_json = json.dumps(
        [{"_index": "logs-x", "_id": "only-in-damaged-files", "_source": {}}]
    )
    bodies += [
        None,
        "",
        " ",
        "[]",
        "null",
        "12",
        '{"error": {}}',
        "timed out",
        '[{"_index": "i", "_id": "k1"}]',
    ]
    bodies += [
        valid_json[:-1],
        valid_json + " and more",
        valid_json + valid_json,
        valid_json + "]",
        f"{valid_json},{valid_json}",
        valid_json.replace('"', "'"),
    ]
    rng.shuffle(bodies)
    return _tuples_to_dicts("file_id body", enumerate(bodies, start=-3))


def _make_predictions(rng: Random) -> list[dict]:
    rows = []
    for sample_id in range(60):
        label = sample_id % 2
        prediction = label if rng.random() < 0.7 else 1 - label
        rows += [
            (
                sample_id,
                "20250603_08h",
                "random_forest",
                label,
                label,
                prediction if sample_id % 7 else None,
            ),
            (
                sample_id,
                "20250603_08h",
                "logistic_regression",
                label,
                prediction,
                prediction,
            ),
            (sample_id, "20250603_08h", "boosted_trees", label, 0, None),
            (sample_id, "20250601_08h", "random_forest", 0, prediction, 0),
        ]
    return _tuples_to_dicts(
        "sample_id run_id model_name label candidate_pred deployed_pred", rows
    )


_RUN_LOG = [
    ("20250601_08h", "candidate", timestamp_at(0)),
    ("20250603_08h", "rejected", timestamp_at(0)),
    ("20250603_08h", "candidate", timestamp_at(90 * _DAY)),
    ("20250604_08h", "candidate", timestamp_at(5)),
    ("20250604_08h", "accepted", timestamp_at(5)),
]
_WATERMARKS = [
    ("log-import", "2025-06-03T14:00:00.000900+02:00"),
    ("log-import", "2025-06-03T15:00:00+05:00"),
    ("log-import", "pending"),
    ("log-import-ahead", "2025-06-06T00:00:00Z"),
    ("log-import-new", None),
    ("log-import-old", "2025-06-01T00:00:00"),
    ("Log-import-other", "2025-06-01T00:00:00Z"),
    ("feedback-export", "2025-06-03T12:00:00Z"),
]
_ALLOW_LIST_ENTRIES = [
    ("destination_port", "53"),
    ("destination_port", "53"),
    ("destination_port", "0443"),
    ("source_ip", "10.0.0.2"),
    ("source_ip", "192.0.2.1"),
    ("destination_ip", "10.0.1.9"),
]
_ZONES = [
    ("site", "10.0.0.0", "10.3.255.255", None),
    ("office", "10.0.0.0", "10.0.0.255", ["servers", "servers", "gone"]),
    ("servers", "10.0.1.0", "10.0.1.200", []),
    ("lab", "10.0.1.100", "10.0.2.44", ["lab", "office"]),
    ("top", "255.255.255.255", "255.255.255.255", ["site"]),
    ("backwards", "10.0.2.255", "10.0.2.0", ["site"]),
]
