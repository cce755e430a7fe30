"""Brute-force reference implementations of the features and metrics in plain Python."""

import hashlib
import math
from collections import Counter

from flowguard.operators.encoding import CATEGORICAL_INPUTS, NUMERIC_INPUTS
from flowguard.schemas import CRITICAL_FIELDS


def deduplicate_documents(rows: list[dict]) -> list[dict]:
    """Deduplicate rows by ``doc_id``, keeping the last occurrence."""
    return list({row["doc_id"]: row for row in rows}.values())


def is_complete(row: dict) -> bool:
    """Return whether all fields required for scoring are non-null."""
    return all(row[name] is not None for name in CRITICAL_FIELDS)


def is_listed(row: dict, entries: list[dict]) -> bool:
    """Return whether any allow-list entry matches the flow."""
    return any(
        str(row[entry["field_name"]]) == entry["field_value"] for entry in entries
    )


def engineer_features(flows: list[dict]) -> list[dict]:
    """Return the flows with the nine engineered features added."""
    vocabulary = sorted({row["message"] for row in flows} - {None})
    return [
        {
            **row,
            **_compute_row_features(row),
            **_compute_minute_features(row, flows),
            "msg_code": (
                -1 if row["message"] is None else vocabulary.index(row["message"])
            ),
        }
        for row in flows
    ]


def feature_vector(row: dict) -> list[float]:
    """Build the model input vector for a flow with engineered features."""
    categories = (
        "nan" if row[name] is None else row[name] for name in CATEGORICAL_INPUTS
    )
    buckets = Counter(
        int(hashlib.md5(category.encode()).hexdigest(), 16) % 32
        for category in categories
    )
    return [float(buckets[bucket]) for bucket in range(32)] + [
        float(row[name] or 0) for name in NUMERIC_INPUTS
    ]


def f1_score(pairs: list[tuple[int, int]]) -> float:
    """Compute the F1 score from (label, prediction) pairs."""
    confusion_matrix = Counter(pairs)
    return (
        2
        * confusion_matrix[1, 1]
        / max(
            2 * confusion_matrix[1, 1]
            + confusion_matrix[0, 1]
            + confusion_matrix[1, 0],
            1,
        )
    )


def _compute_row_features(row: dict) -> dict:
    byte_count = row["session_iflow_bytes"]
    packet_count = row["session_iflow_pkts"]
    ratio = (
        None
        if byte_count is None or packet_count in (None, -1)
        else byte_count / (packet_count + 1)
    )

    def concat_fields(left: str, right: str) -> str | None:
        return (
            None
            if row[left] is None or row[right] is None
            else f"{row[left]}-{row[right]}"
        )

    return {
        "bytes_ratio": ratio,
        "bytes_per_pkt": ratio,
        "is_suspicious_ratio": ratio is not None and not 2 <= ratio <= 1000,
        "proto_port_pair": concat_fields("network_transport", "destination_port"),
        "version_action_pair": concat_fields("agent_version", "fleet_action_type"),
    }


def _compute_minute_features(row: dict, flows: list[dict]) -> dict:
    def group_key(flow: dict) -> tuple:
        return flow["source_ip"], flow["ts"] and flow["ts"].timestamp() // 60

    if None in group_key(row):
        return dict.fromkeys(
            ["flow_count_per_minute", "unique_dst_ports", "port_entropy"]
        )
    group = [
        flow
        for flow in flows
        if flow["source_ip"] == row["source_ip"] and group_key(flow) == group_key(row)
    ]
    port_counts = Counter(
        flow["destination_port"]
        for flow in group
        if flow["destination_port"] is not None
    )
    probabilities = [count / port_counts.total() for count in port_counts.values()]
    return {
        "flow_count_per_minute": sum(
            flow.get("session_id", 0) is not None for flow in group
        ),
        "unique_dst_ports": len(port_counts),
        "port_entropy": (
            sum(p * math.log(1 / p) for p in probabilities) if port_counts else None
        ),
    }
