"""Table schemas and column lists shared across jobs."""

FLOW_TYPES = {
    "ts": "timestamp",
    "source_ip": "string",
    "destination_ip": "string",
    "source_port": "int",
    "destination_port": "int",
    "network_transport": "string",
    "session_iflow_bytes": "bigint",
    "session_iflow_pkts": "bigint",
    "event_action": "string",
    "flow_duration": "int",
    "tcp_flags": "string",
    "agent_version": "string",
    "fleet_action_type": "string",
    "message": "string",
}
FLOW_FIELDS = tuple(FLOW_TYPES)

# Fields logged by a sensor: the flow fields plus the device-assigned session ID.
LOGGED_TYPES = {**FLOW_TYPES, "session_id": "bigint"}
LOGGED_FIELDS = tuple(LOGGED_TYPES)

# Maps each logged column to its field name in JSON documents.
DOTTED_NAMES = {
    "ts": "@timestamp",
    "source_ip": "source.ip",
    "destination_ip": "destination.ip",
    "source_port": "source.port",
    "destination_port": "destination.port",
    "network_transport": "network.transport",
    "session_iflow_bytes": "session.iflow_bytes",
    "session_iflow_pkts": "session.iflow_pkts",
    "event_action": "event.action",
    "flow_duration": "flow.duration",
    "tcp_flags": "tcp.flags",
    "agent_version": "agent.version",
    "fleet_action_type": "fleet.action.type",
    "message": "message",
    "session_id": "session.id",
}

# Required fields: a flow missing any of these cannot be scored.
CRITICAL_FIELDS = (
    "source_ip",
    "destination_ip",
    "network_transport",
    "event_action",
    "source_port",
    "destination_port",
    "session_iflow_bytes",
    "session_iflow_pkts",
)

TEXT_FIELDS = tuple(
    name for name, data_type in FLOW_TYPES.items() if data_type == "string"
)
NUMERIC_FIELDS = (
    "source_port",
    "destination_port",
    "session_iflow_bytes",
    "session_iflow_pkts",
    "flow_duration",
)

_FLOW_DDL = ", ".join(f"{name} {data_type}" for name, data_type in FLOW_TYPES.items())

TABLE_SCHEMAS = {
    "flow_logs": f"doc_id string, index_name string, ingested_at timestamp, {_FLOW_DDL}, session_id bigint",
    "hit_files": "file_id bigint, body string",
    "labelled_flows": f"flow_id bigint, {_FLOW_DDL}, label int",
    "scored_flows": f"""
        doc_id string, scan_time timestamp, {_FLOW_DDL}, isoforest_score double,
        rf_pred int, log_pred int, gbt_pred int, rf_score double, log_score double, gbt_score double,
        user_feedback string, reviewed boolean""",
    "anomaly_docs": f"""
        doc_id string, batch_timestamp timestamp, {_FLOW_DDL},
        proto_port_pair string, version_action_pair string, flow_count_per_minute bigint,
        unique_dst_ports bigint, port_entropy double, bytes_ratio double, bytes_per_pkt double, msg_code int,
        is_suspicious_ratio boolean, model_score double,
        user_feedback string, reviewed boolean, feedback_timestamp timestamp""",
    "feedback_events": """
        feedback_id bigint, doc_id string, user_feedback string, feedback_timestamp timestamp""",
    "validation_predictions": """
        sample_id bigint, run_id string, model_name string, label int, candidate_pred int,
        deployed_pred int""",
    "training_runs": "run_id string, run_status string, logged_at timestamp",
    "etl_tracking": "job_name string, last_run_time string, run_status string",
    "allow_list": "field_name string, field_value string",
    "net_zones": "zone_name string, start_ip string, end_ip string, denied_zones array<string>",
    "time_blocks": "block_id bigint, block_start timestamp",
}

# Data types of all columns that can appear in an evaluated or published flow.
RECORD_TYPES = {
    **dict(
        column_ddl.split()
        for table in ("scored_flows", "anomaly_docs", "flow_logs")
        for column_ddl in TABLE_SCHEMAS[table].split(",")
    ),
    "msg_code": "bigint",
    "votes": "int",
    "is_listed": "boolean",
    "is_anomaly": "boolean",
}
