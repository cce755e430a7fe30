"""Queries for feature engineering, feature encoding and training set preparation."""

from pyspark.sql import DataFrame, SparkSession

from flowguard.operators import encoding, features, sampling, traffic
from flowguard.operators.cleaning import deduplicate_documents
from flowguard.plans import corpus, preparation
from flowguard.queries.common import (
    SQL_IS_COMPLETE,
    SQL_DISTINCT_DOCUMENTS,
    SQL_HAS_VERDICT,
    sql_minute_behaviour,
)
from flowguard.schemas import FLOW_FIELDS, NUMERIC_FIELDS
from flowguard.sources.frames import repartition_small_scan
from flowguard.sources.inputs import read_checked_table, read_table
from flowguard.sources.scratch import materialize, new_folder
from flowguard.sources.tables import Table

_ROW_FEATURES = (
    "bytes_ratio",
    "bytes_per_pkt",
    "is_suspicious_ratio",
    "proto_port_pair",
    "version_action_pair",
)
_SAMPLE_SIZE = 10_000

_SQL_ROW_FEATURES = """
    session_iflow_bytes / nullif(session_iflow_pkts + 1, 0) AS bytes_ratio, bytes_ratio AS bytes_per_pkt,
    coalesce(bytes_ratio < 2 OR bytes_ratio > 1000, false) AS is_suspicious_ratio,
    network_transport || '-' || destination_port AS proto_port_pair,
    agent_version || '-' || fleet_action_type AS version_action_pair"""
_SQL_SESSION_ID = """list_reduce(
    [CAST('0x' || digit AS BIGINT)
     FOR digit IN string_split(sha256(source_ip || '-' || destination_ip || '-' || destination_port), '')],
    lambda number, digit: (number * 16 + digit) % 1000000)"""
_SQL_HASHES = f"""
    [CAST('0x' || right(md5(coalesce(category, 'nan')), 2) AS INT) % 32
     FOR category IN [{", ".join(encoding.CATEGORICAL_INPUTS)}]]"""
_SQL_BUCKETS = (
    "[CAST(len([h FOR h IN hashes IF h = bucket]) AS INT) FOR bucket IN range(32)]"
)


def _sql_vocabulary(flows: str) -> str:
    return f"""(SELECT message, row_number() OVER (ORDER BY message) - 1 AS code
                FROM (SELECT DISTINCT message FROM {flows} WHERE message IS NOT NULL))"""


def _sql_engineered_features(flows: str) -> str:
    return f"""(
        SELECT *, coalesce(code, -1) AS msg_code, {_SQL_ROW_FEATURES}
        FROM (SELECT *, date_trunc('minute', ts) AS minute_start FROM {flows})
        LEFT JOIN ({sql_minute_behaviour(flows)}) USING (source_ip, minute_start)
        LEFT JOIN {_sql_vocabulary(flows)} USING (message))"""


def minute_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with its source's per-minute flow count, distinct port count and port entropy."""
    logs = read_table(spark, data_dir, "flow_logs")
    flows = materialize(
        deduplicate_documents(logs, "ts", "source_ip", "destination_port", "session_id")
    )
    return features.add_minute_features(flows).select(
        "doc_id", "source_ip", "minute_start", *features.MINUTE_FEATURES
    )


MINUTE_FEATURES_SQL = f"""
    SELECT doc_id, source_ip, minute_start, flow_count_per_minute, unique_dst_ports, port_entropy
    FROM {_sql_engineered_features(SQL_DISTINCT_DOCUMENTS)}"""


def ratio_and_pair_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute bytes per packet, a suspicious-ratio flag and two categorical feature crosses per log row."""
    return features.add_row_features(read_table(spark, data_dir, "flow_logs")).select(
        "doc_id", *_ROW_FEATURES
    )


RATIO_AND_PAIR_FEATURES_SQL = f"SELECT doc_id, {_SQL_ROW_FEATURES} FROM flow_logs"


def message_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each log message as its index in a sorted vocabulary built from the same logs."""
    logs = read_table(spark, data_dir, "flow_logs").select("doc_id", "message")
    return features.Vocabulary.of(logs).add_codes(logs).select("doc_id", "msg_code")


MESSAGE_CODES_SQL = f"""
    SELECT doc_id, coalesce(code, -1) AS msg_code
    FROM flow_logs LEFT JOIN {_sql_vocabulary("flow_logs")} USING (message)"""


def saved_vocabulary_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each log message with the saved training vocabulary, flagging out-of-vocabulary messages."""
    vocabulary_table = Table(spark, new_folder(spark, "vocabulary"))
    vocabulary_table.replace(
        features.build_message_vocabulary(read_table(spark, data_dir, "labelled_flows"))
    )
    logs = read_table(spark, data_dir, "flow_logs").select("doc_id", "message")
    encoded_logs = features.Vocabulary(
        vocabulary_table.read(), is_stored=True
    ).add_codes(logs)
    is_unseen = (
        f"message IS NOT NULL AND msg_code = {features.NO_MESSAGE_CODE} AS is_unseen"
    )
    return encoded_logs.selectExpr("doc_id", "int(msg_code) AS msg_code", is_unseen)


SAVED_VOCABULARY_CODES_SQL = f"""
    SELECT doc_id, CAST(coalesce(code, -1) AS INT) AS msg_code, message IS NOT NULL AND code IS NULL AS is_unseen
    FROM flow_logs LEFT JOIN {_sql_vocabulary("labelled_flows")} USING (message)"""


def session_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each connection's deterministic session ID and the number of connections that hash to it."""
    return traffic.aggregate_connection_sessions(
        read_table(spark, data_dir, "flow_logs")
    )


SESSION_IDS_SQL = f"""
    SELECT *, count(*) OVER (PARTITION BY stable_session_id) AS connections_sharing
    FROM (SELECT source_ip, destination_ip, destination_port, {_SQL_SESSION_ID} AS stable_session_id, flows
          FROM (SELECT source_ip, destination_ip, destination_port, count(*) AS flows FROM flow_logs
                WHERE source_ip IS NOT NULL AND destination_ip IS NOT NULL AND destination_port IS NOT NULL
                GROUP BY ALL))"""


def hash_encode_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash-encode each log row's ten categorical features as counts in 32 shared buckets."""
    row_features = features.add_row_features(read_table(spark, data_dir, "flow_logs"))
    categories = repartition_small_scan(
        row_features.select("doc_id", *encoding.CATEGORICAL_INPUTS)
    )
    return encoding.hash_encode(categories).select("doc_id", "buckets")


HASH_ENCODE_CATEGORIES_SQL = f"""
    SELECT doc_id, {_SQL_BUCKETS} AS buckets
    FROM (SELECT doc_id, {_SQL_HASHES} AS hashes FROM (SELECT *, {_SQL_ROW_FEATURES} FROM flow_logs))"""


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 44-element feature vector for each scorable document."""
    return preparation.write_feature_matrix(
        read_table(spark, data_dir, "flow_logs"), new_folder(spark, "matrix")
    )


FEATURE_MATRIX_SQL = f"""
    SELECT doc_id, list_concat(
        CAST({_SQL_BUCKETS} AS DOUBLE[]),
        [{", ".join(f"coalesce(CAST({name} AS DOUBLE), 0)" for name in encoding.NUMERIC_INPUTS)}]) AS features
    FROM (SELECT *, {_SQL_HASHES} AS hashes FROM {_sql_engineered_features(SQL_DISTINCT_DOCUMENTS)} WHERE {SQL_IS_COMPLETE})"""


def prepare_training_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add session IDs and all features to the labelled flows, write the corpus and read it back."""
    output_dir = new_folder(spark, "corpus")
    corpus.prepare_corpus(read_table(spark, data_dir, "labelled_flows"), output_dir)
    return corpus.read_corpus(spark, output_dir).selectExpr(
        "flow_id",
        "session_id",
        *features.MINUTE_FEATURES,
        *_ROW_FEATURES[:3],
        "int(msg_code) AS msg_code",
        *_ROW_FEATURES[3:],
        "label",
    )


PREPARE_TRAINING_CORPUS_SQL = f"""
    SELECT flow_id, session_id, flow_count_per_minute, unique_dst_ports, port_entropy, bytes_ratio, bytes_per_pkt,
           is_suspicious_ratio, CAST(msg_code AS INT) AS msg_code, proto_port_pair, version_action_pair, label
    FROM {_sql_engineered_features(f"(SELECT *, {_SQL_SESSION_ID} AS session_id FROM labelled_flows)")}"""


def training_set_with_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the labelled corpus and analyst-reviewed anomalies into one training set."""
    output_table = Table(spark, new_folder(spark, "training-set"))
    labelled, anomalies = (
        read_checked_table(spark, data_dir, name)
        for name in ("labelled_flows", "anomaly_docs")
    )
    corpus.build_training_set(labelled, anomalies, output_table)
    flow_cols = (
        "ts",
        "source_ip",
        "destination_ip",
        "destination_port",
        "session_iflow_bytes",
    )
    return output_table.read().select(
        "origin", "record_id", *flow_cols, "label", "model_score", "feedback_timestamp"
    )


TRAINING_SET_WITH_FEEDBACK_SQL = f"""
    SELECT origin, record_id, ts, source_ip, destination_ip, destination_port, session_iflow_bytes, label,
           model_score, feedback_timestamp
    FROM (SELECT *, 'corpus' AS origin, CAST(flow_id AS VARCHAR) AS record_id FROM labelled_flows
          UNION ALL BY NAME
          SELECT *, 'feedback' AS origin, doc_id AS record_id, CAST(user_feedback = 'correct' AS INT) AS label
          FROM anomaly_docs WHERE {SQL_HAS_VERDICT})
    WHERE {" AND ".join(f"{name} IS NOT NULL" for name in FLOW_FIELDS[1:])}"""


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the labelled flows 80/20, keeping assignments stable across reruns and as the corpus grows."""
    split_table = Table(spark, new_folder(spark, "split"), partition_by=["subset"])
    split_table.replace(
        sampling.holdout_split(read_table(spark, data_dir, "labelled_flows"), "flow_id")
    )
    return split_table.read().select("flow_id", "label", "subset")


def sample_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic uniform sample of at most 10,000 documents for plotting and inspection."""
    logs = read_table(spark, data_dir, "flow_logs").select(
        "doc_id", "ts", "source_ip", *NUMERIC_FIELDS
    )
    return sampling.uniform_sample(logs, "doc_id", _SAMPLE_SIZE)
