"""Exact and approximate profiling queries for the logs and the training corpus."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from flowguard.operators import cleaning, distributions, sketches, traffic
from flowguard.plans import preparation, realism
from flowguard.queries.common import (
    SQL_DISTINCT_DOCUMENTS,
    load_allow_list,
    sql_unpivot_allow_list_fields,
    sql_ip_to_int,
    sql_is_allow_listed,
    sql_unpivot_numeric_fields,
    sql_utc_day,
)
from flowguard.schemas import LOGGED_FIELDS, NUMERIC_FIELDS, TEXT_FIELDS
from flowguard.sources.inputs import read_table
from flowguard.sources.scratch import new_folder

_SQL_BOTH_SIDES = f"""(
    SELECT 'corpus' AS data_set, * FROM ({sql_unpivot_numeric_fields("labelled_flows")})
    UNION ALL SELECT 'logs', * FROM ({sql_unpivot_numeric_fields("flow_logs")}))"""


def _read_corpus_and_logs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "labelled_flows"), read_table(
        spark, data_dir, "flow_logs"
    )


def corpus_realism_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a report comparing the corpus with the live logs, and return its summary statistics."""
    corpus_df, logs_df = _read_corpus_and_logs(spark, data_dir)
    report = realism.write_realism_report(
        corpus_df,
        logs_df,
        load_allow_list(spark, data_dir),
        new_folder(spark, "realism"),
    )
    return report["statistics"].read()


CORPUS_REALISM_REPORT_SQL = f"""
    SELECT data_set, column_name, count(v) AS value_count, count(*) - count(v) AS null_count,
           avg(v) AS mean_value, stddev_samp(v) AS std_value, min(v) AS min_value,
           quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75,
           max(v) AS max_value
    FROM (SELECT *, CAST(value AS DOUBLE) AS v FROM {_SQL_BOTH_SIDES}) GROUP BY ALL"""


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the null count and null rate of each logged field, per index."""
    return cleaning.null_profile(
        read_table(spark, data_dir, "flow_logs"), LOGGED_FIELDS, ["index_name"]
    )


NULL_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT index_name, '{name}' AS column_name, count(*) AS row_count, count(*) - count({name}) AS null_count,
               null_count / row_count AS null_share
        FROM flow_logs GROUP BY index_name"""
    for name in LOGGED_FIELDS
)


def numeric_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 50-bin histograms of the numeric fields for both the corpus and the live logs."""
    compute_histograms = partial(distributions.histograms, columns=NUMERIC_FIELDS)
    return realism.for_both(*_read_corpus_and_logs(spark, data_dir), compute_histograms)


NUMERIC_HISTOGRAMS_SQL = f"""
    WITH present AS (FROM {_SQL_BOTH_SIDES} WHERE value IS NOT NULL),
    ranges AS (
        SELECT data_set, column_name, CAST(min(value) AS HUGEINT) AS low, max(value) - low AS spread
        FROM present GROUP BY data_set, column_name),
    counts AS (
        SELECT data_set, column_name, least(50 * (value - low) // greatest(spread, 1), 49) AS bin, count(*) AS n
        FROM present JOIN ranges USING (data_set, column_name) GROUP BY ALL)
    SELECT data_set, column_name, CAST(bin AS INT) AS bin_number, low + bin * spread / 50 AS bin_start,
           spread / 50 AS bin_width, coalesce(n, 0) AS value_count
    FROM (SELECT *, unnest(range(IF(spread = 0, 1, 50))) AS bin FROM ranges)
    LEFT JOIN counts USING (data_set, column_name, bin)"""


def distribution_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Kolmogorov-Smirnov distance between each day's logs and the corpus, per numeric field."""
    return distributions.daily_ks_distance(
        *_read_corpus_and_logs(spark, data_dir), NUMERIC_FIELDS
    )


DISTRIBUTION_GAP_SQL = f"""
    WITH logs AS (
        SELECT {sql_utc_day("ts")} AS log_day, column_name, value FROM ({sql_unpivot_numeric_fields("flow_logs")})
        WHERE ts IS NOT NULL AND value IS NOT NULL),
    pooled AS (
        SELECT *, 1 AS in_logs FROM logs
        UNION ALL
        SELECT log_day, column_name, value, 0 FROM ({sql_unpivot_numeric_fields("labelled_flows")})
        JOIN (SELECT DISTINCT log_day, column_name FROM logs) USING (column_name) WHERE value IS NOT NULL),
    shares AS (
        SELECT *, sum(in_logs) OVER so_far / sum(in_logs) OVER whole AS log_share,
               sum(1 - in_logs) OVER so_far / sum(1 - in_logs) OVER whole AS corpus_share
        FROM pooled WINDOW whole AS (PARTITION BY log_day, column_name), so_far AS (whole ORDER BY value))
    SELECT log_day, column_name, count(*) FILTER (in_logs = 0) AS corpus_values,
           count(*) FILTER (in_logs = 1) AS log_values, max(abs(log_share - corpus_share)) AS ks_distance
    FROM shares GROUP BY ALL HAVING corpus_values > 0"""


def category_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each text field's daily drift from the training corpus and its fraction of unseen values."""
    return distributions.daily_category_shift(
        *_read_corpus_and_logs(spark, data_dir), TEXT_FIELDS
    )


CATEGORY_DRIFT_SQL = f"""
    WITH logs AS (
        SELECT {sql_utc_day("ts")} AS log_day, column_name, value
        FROM flow_logs UNPIVOT (value FOR column_name IN {TEXT_FIELDS}) WHERE ts IS NOT NULL),
    corpus AS (
        SELECT log_day, column_name, value FROM (FROM labelled_flows UNPIVOT (value FOR column_name IN {TEXT_FIELDS}))
        JOIN (SELECT DISTINCT log_day, column_name FROM logs) USING (column_name)),
    counts AS (
        SELECT log_day, column_name, count(*) FILTER (is_live) AS live, count(*) FILTER (NOT is_live) AS trained
        FROM (SELECT *, true AS is_live FROM logs UNION ALL SELECT *, false FROM corpus)
        GROUP BY log_day, column_name, value)
    SELECT log_day, column_name, CAST(sum(live) AS BIGINT) AS log_values, count(*) FILTER (live > 0) AS distinct_values,
           sum(IF(trained = 0, live, 0)) / sum(live) AS unseen_share, IF(sum(trained) = 0, 1, sum(gap) / 2) AS distance
    FROM (SELECT *, abs(live / sum(live) OVER whole - trained / sum(trained) OVER whole) AS gap
          FROM counts WINDOW whole AS (PARTITION BY log_day, column_name))
    GROUP BY log_day, column_name"""


def top_ports_and_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequent destination ports, source IPs and destination IPs with their allow-list status."""
    return traffic.top_values(
        read_table(spark, data_dir, "flow_logs"),
        read_table(spark, data_dir, "allow_list"),
    )


TOP_PORTS_AND_ADDRESSES_SQL = f"""
    SELECT field_name,
           CAST(row_number() OVER (
               PARTITION BY field_name
               ORDER BY flows DESC, IF(field_name = 'destination_port', TRY_CAST(field_value AS INT), 0), field_value
           ) AS INT) AS place,
           field_value, flows,
           EXISTS (FROM allow_list a WHERE a.field_name = c.field_name AND a.field_value = c.field_value) AS is_listed
    FROM (SELECT field_name, field_value, count(*) AS flows FROM ({sql_unpivot_allow_list_fields("flow_logs")})
          WHERE field_value IS NOT NULL GROUP BY ALL) c
    QUALIFY place <= 20"""


def allow_list_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the live flows matched by each allow-list entry, and those matched by that entry only."""
    return load_allow_list(spark, data_dir).usage(
        read_table(spark, data_dir, "flow_logs")
    )


ALLOW_LIST_USAGE_SQL = f"""
    WITH flagged AS (
        SELECT *, CAST({sql_is_allow_listed("destination_port")} AS INT) + CAST({sql_is_allow_listed("source_ip")} AS INT)
                  + CAST({sql_is_allow_listed("destination_ip")} AS INT) AS matches
        FROM flow_logs)
    SELECT field_name, field_value, count(matches) AS flows, count(*) FILTER (matches = 1) AS sole_flows,
           count(matches) / (SELECT greatest(count(*), 1) FROM flow_logs) AS flow_share
    FROM (SELECT DISTINCT * FROM allow_list) LEFT JOIN ({sql_unpivot_allow_list_fields("flagged")}) USING (field_name, field_value)
    GROUP BY field_name, field_value"""


def volume_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count normal and anomalous flows per minute, filling missing minutes with zero."""
    return traffic.volume_by_label(read_table(spark, data_dir, "labelled_flows"))


VOLUME_BY_LABEL_SQL = """
    WITH busy AS (
        SELECT label, date_trunc('minute', ts) AS minute_start, count(*) AS flows FROM labelled_flows GROUP BY ALL),
    calendar AS (
        SELECT label, unnest(generate_series(min(minute_start), max(minute_start), INTERVAL 1 MINUTE)) AS minute_start
        FROM busy GROUP BY label)
    SELECT label, minute_start, coalesce(flows, 0) AS flows FROM calendar LEFT JOIN busy USING (label, minute_start)"""


def scan_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct destination ports per source IP in the corpus's anomalous flows."""
    return traffic.port_fanout(read_table(spark, data_dir, "labelled_flows"))


SCAN_FANOUT_SQL = """
    SELECT source_ip, count(DISTINCT destination_port) AS distinct_ports, least(distinct_ports, 50) AS clipped_ports
    FROM labelled_flows WHERE label = 1 GROUP BY source_ip HAVING distinct_ports > 1"""


def subnet_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate host, flow and byte counts by source /24 subnet."""
    return traffic.aggregate_subnet_traffic(read_table(spark, data_dir, "flow_logs"))


SUBNET_TRAFFIC_SQL = rf"""
    SELECT address // 256 * 256 AS subnet_number, regexp_replace(source_ip, '\d+$', '0') AS subnet_ip,
           count(DISTINCT address) AS hosts, count(*) AS flows,
           CAST(coalesce(sum(session_iflow_bytes), 0) AS BIGINT) AS total_bytes,
           arg_min(source_ip, address) AS lowest_ip, arg_max(source_ip, address) AS highest_ip
    FROM (SELECT *, {sql_ip_to_int("source_ip")} AS address FROM flow_logs) WHERE address IS NOT NULL GROUP BY ALL"""


def host_behaviour_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate inbound and outbound traffic per host and day."""
    logs_df = read_table(spark, data_dir, "flow_logs")
    return preparation.update_host_profiles(logs_df, new_folder(spark, "host-profiles"))


HOST_BEHAVIOUR_PROFILES_SQL = f"""
    WITH timed AS (
        SELECT *, {sql_utc_day("ts")} AS log_day,
               count(*) OVER (PARTITION BY source_ip, date_trunc('minute', ts)) AS minute_flows
        FROM {SQL_DISTINCT_DOCUMENTS} WHERE ts IS NOT NULL),
    sides AS (
        SELECT *, source_ip AS host_ip, destination_ip AS peer, true AS sent FROM timed
        UNION ALL SELECT *, destination_ip, source_ip, false FROM timed)
    SELECT host_ip, log_day, count(*) FILTER (sent) AS flows_out, count(*) FILTER (NOT sent) AS flows_in,
           CAST(coalesce(sum(session_iflow_bytes) FILTER (sent), 0) AS BIGINT) AS bytes_out,
           CAST(coalesce(sum(session_iflow_bytes) FILTER (NOT sent), 0) AS BIGINT) AS bytes_in,
           count(DISTINCT peer) FILTER (sent) AS peers_out, count(DISTINCT peer) FILTER (NOT sent) AS peers_in,
           count(DISTINCT destination_port) FILTER (sent) AS ports_out,
           coalesce(max(minute_flows) FILTER (sent), 0) AS peak_minute_flows
    FROM sides WHERE host_ip IS NOT NULL GROUP BY ALL"""


def approx_source_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct ports and destinations per source from saved daily sketches."""
    logs_df = read_table(spark, data_dir, "flow_logs")
    return sketches.merge_fanout_sketches(
        preparation.update_fanout_sketches(logs_df, new_folder(spark, "fanout"))
    )


def approx_numeric_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and tail quantiles of bytes, packets and duration, per index."""
    columns = ["session_iflow_bytes", "session_iflow_pkts", "flow_duration"]
    return sketches.compute_approx_quantiles(
        read_table(spark, data_dir, "flow_logs"), columns, ["index_name"]
    )


def approx_outlier_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily outlier threshold as the 1st percentile of isolation scores (lower is more anomalous)."""
    return sketches.compute_outlier_thresholds(
        read_table(spark, data_dir, "scored_flows")
    )


def approx_heavy_talkers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ports and IP addresses that occur in at least 1% of the logs, using bounded memory."""
    return sketches.find_heavy_hitters(read_table(spark, data_dir, "flow_logs"))
