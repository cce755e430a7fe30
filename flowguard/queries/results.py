"""Ensemble voting, publishing and alerting queries for scored records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from flowguard.operators import voting
from flowguard.plans import alerting, publishing, upserts
from flowguard.queries.common import (
    REFERENCE_TIME,
    SQL_IS_ANOMALY,
    SQL_REFERENCE_TIME,
    SQL_MODEL_SCORE,
    SQL_HAS_MAJORITY_VOTE,
    load_allow_list,
    sql_is_allow_listed,
)
from flowguard.sources.inputs import read_table, table_path
from flowguard.sources.scratch import new_folder
from flowguard.sources.tables import Table

_SQL_RECORDS = """(
    SELECT DISTINCT *,
           CASE WHEN ts IS NULL THEN 'no_time' WHEN source_port NOT BETWEEN 0 AND 65535 THEN 'bad_source_port'
                WHEN destination_port NOT BETWEEN 0 AND 65535 THEN 'bad_destination_port' END AS reason
    FROM scored_flows)"""


def majority_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records flagged as anomalous by at least two classifiers, with their mean confidence."""
    flagged_df = voting.filter_by_majority_vote(
        read_table(spark, data_dir, "scored_flows")
    )
    return flagged_df.select("doc_id", "scan_time", "votes", "model_score", "dissenter")


MAJORITY_VOTE_SQL = f"""
    SELECT doc_id, scan_time, rf_pred + log_pred + gbt_pred AS votes, {SQL_MODEL_SCORE} AS model_score,
           CASE 0 WHEN rf_pred THEN 'rf' WHEN log_pred THEN 'log' WHEN gbt_pred THEN 'gbt' END AS dissenter
    FROM scored_flows WHERE {SQL_HAS_MAJORITY_VOTE}"""


def scan_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the documents evaluated, flagged by majority vote, suppressed by each allow list and reported, per scan."""
    return voting.scan_funnel(
        read_table(spark, data_dir, "scored_flows"), load_allow_list(spark, data_dir)
    )


SCAN_FUNNEL_SQL = f"""
    SELECT scan_time, count(*) AS evaluated, count(*) FILTER (is_voted) AS voted,
           count(*) FILTER (is_voted AND port) AS by_port,
           count(*) FILTER (is_voted AND NOT port AND sender) AS by_source,
           count(*) FILTER (is_voted AND NOT port AND NOT sender AND receiver) AS by_destination,
           count(*) FILTER (is_voted AND NOT (port OR sender OR receiver)) AS anomalies
    FROM (SELECT scan_time, {SQL_HAS_MAJORITY_VOTE} AS is_voted, {sql_is_allow_listed("destination_port")} AS port,
                 {sql_is_allow_listed("source_ip")} AS sender, {sql_is_allow_listed("destination_ip")} AS receiver
          FROM {_SQL_RECORDS})
    GROUP BY scan_time"""


def model_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often the three classifiers and the isolation forest agree."""
    return voting.compute_model_agreement(read_table(spark, data_dir, "scored_flows"))


MODEL_AGREEMENT_SQL = f"""
    SELECT rf_pred, log_pred, gbt_pred, isoforest_score < 0 AS forest_outlier, count(*) AS records,
           count(*) / (SELECT count(*) FROM scored_flows) AS record_share, avg({SQL_MODEL_SCORE}) AS mean_score,
           {SQL_HAS_MAJORITY_VOTE} AS is_voted
    FROM scored_flows GROUP BY 1, 2, 3, 4"""


def publish_scan_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the scored records and their anomalies, and return the contents of both indexes."""
    index_dir = new_folder(spark, "indexes")
    publishing.publish(
        spark,
        table_path(data_dir, "scored_flows"),
        index_dir,
        load_allow_list(spark, data_dir),
        REFERENCE_TIME,
    )
    flow_columns = (
        "ts",
        "source_ip",
        "destination_port",
        "flow_duration",
        "tcp_flags",
        "message",
    )
    columns = (
        "doc_id",
        "scan_time",
        *flow_columns,
        "model_score",
        "user_feedback",
        "reviewed",
        "batch_timestamp",
    )
    indexes = publishing.Indexes(spark, index_dir)
    evaluated_df, anomalies_df = (
        index.records.read().select(lit(index.name).alias("target_index"), *columns)
        for index in (indexes.evaluated, indexes.anomalies)
    )
    return evaluated_df.union(anomalies_df)


PUBLISH_SCAN_RESULTS_SQL = f"""
    SELECT target_index, doc_id, scan_time, ts, source_ip, destination_port, flow_duration,
           coalesce(tcp_flags, 'unknown') AS tcp_flags, coalesce(message, 'unknown') AS message,
           {SQL_MODEL_SCORE} AS model_score, coalesce(user_feedback, 'unknown') AS user_feedback,
           coalesce(reviewed, false) AS reviewed, {SQL_REFERENCE_TIME} AS batch_timestamp
    FROM (SELECT 'evaluated' AS target_index, * FROM {_SQL_RECORDS}
          UNION ALL SELECT 'anomalies', * FROM {_SQL_RECORDS} WHERE {SQL_IS_ANOMALY})
    WHERE reason IS NULL"""


def publish_failure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records accepted and rejected by the index per scan, and list the first five failures."""
    rejected_table = Table(spark, new_folder(spark, "rejected"))
    return publishing.report_failures(
        read_table(spark, data_dir, "scored_flows"), rejected_table
    )


PUBLISH_FAILURE_REPORT_SQL = f"""
    SELECT scan_time, count(*) - count(reason) AS accepted, count(reason) AS rejected,
           coalesce((list(doc_id || ':' || reason ORDER BY doc_id) FILTER (reason IS NOT NULL))[1:5], [])
               AS first_failures
    FROM {_SQL_RECORDS} GROUP BY scan_time"""


def anomaly_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise and return one alert for each scan that found anomalies."""
    alert_table = alerting.AlertTable(spark, new_folder(spark, "alerts"))
    alerting.raise_alerts(
        spark,
        table_path(data_dir, "scored_flows"),
        alert_table,
        load_allow_list(spark, data_dir),
    )
    return alert_table.read()


ANOMALY_ALERTS_SQL = f"""
    SELECT scan_time, anomalies AS anomaly_count, evaluated AS evaluated_count,
           printf('{alerting.ALERT_TEXT}', CAST(anomalies AS VARCHAR),
                  '{alerting.EXAMPLE_LINKS.review}', '{alerting.EXAMPLE_LINKS.search}') AS alert_text
    FROM ({SCAN_FUNNEL_SQL}) WHERE anomalies > 0"""


def evaluated_index_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert even-hour scans, then odd-hour scans, into an index that keeps the latest record per document."""
    scored_df = read_table(spark, data_dir, "scored_flows")
    index = upserts.CurrentRecords(spark, new_folder(spark, "current-records"))
    is_even_hour = expr("pmod(floor(unix_seconds(scan_time) / 3600), 2) = 0")
    index.merge(scored_df.filter(is_even_hour))
    index.merge(scored_df.filter(~is_even_hour))
    return index.read().select(
        "doc_id", "scan_time", "first_scan_time", "scan_count", "votes", "model_score"
    )


EVALUATED_INDEX_UPSERT_SQL = f"""
    SELECT doc_id, max(scan_time) AS scan_time, min(scan_time) AS first_scan_time,
           count(DISTINCT scan_time) AS scan_count, arg_max(rf_pred + log_pred + gbt_pred, scan_time) AS votes,
           arg_max({SQL_MODEL_SCORE}, scan_time) AS model_score
    FROM scored_flows GROUP BY doc_id"""
