"""Rule-based detections on the live logs, and graph analysis of anomalies across hosts."""

from pyspark.sql import DataFrame, SparkSession

from flowguard.operators import detections, graph, voting, zones
from flowguard.operators.cleaning import deduplicate_documents
from flowguard.queries.common import (
    SQL_IS_ANOMALY,
    SQL_DISTINCT_DOCUMENTS,
    SQL_IS_ALLOW_LISTED,
    SQL_MODEL_SCORE,
    load_allow_list,
    sql_ip_to_int,
)
from flowguard.sources.frames import repartition_small_scan
from flowguard.sources.inputs import read_table

_CONNECTION = ("doc_id", "ts", "source_ip", "destination_ip", "destination_port")

_SQL_CONNECTION = ", ".join(_CONNECTION)
_SQL_UNTRUSTED = f"""(
    FROM {SQL_DISTINCT_DOCUMENTS} WHERE NOT {SQL_IS_ALLOW_LISTED}
    AND ts IS NOT NULL AND source_ip IS NOT NULL AND destination_ip IS NOT NULL AND destination_port IS NOT NULL)"""
_SQL_ZONED_LOGS = f"""(
    WITH ranges AS (
        SELECT *, {sql_ip_to_int("start_ip")} AS low, {sql_ip_to_int("end_ip")} AS high FROM net_zones),
    addresses AS (SELECT source_ip AS ip FROM flow_logs UNION SELECT destination_ip FROM flow_logs),
    placed AS (
        FROM addresses JOIN ranges ON {sql_ip_to_int("ip")} BETWEEN low AND high
        QUALIFY row_number() OVER (PARTITION BY ip ORDER BY high - low, zone_name) = 1)
    SELECT flow_logs.*, s.zone_name AS source_zone, d.zone_name AS destination_zone,
           coalesce(list_contains(s.denied_zones, d.zone_name), false) AS is_denied
    FROM flow_logs LEFT JOIN placed s ON s.ip = source_ip LEFT JOIN placed d ON d.ip = destination_ip)"""


def _sql_bursts(events: str, partition_keys: str, gap_seconds: int) -> str:
    return f"""(
        SELECT *, sum(opens) OVER (PARTITION BY {partition_keys} ORDER BY ts) AS burst
        FROM (SELECT *, IF(epoch_us(ts) - lag(epoch_us(ts)) OVER (PARTITION BY {partition_keys} ORDER BY ts)
                           > {gap_seconds * 1_000_000}, 1, 0) AS opens
              FROM {events}))"""


def suppress_trusted_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter out log rows that match an allow-listed low-risk port or trusted IP address."""
    return load_allow_list(spark, data_dir).suppress(
        read_table(spark, data_dir, "flow_logs").select(*_CONNECTION)
    )


SUPPRESS_TRUSTED_TRAFFIC_SQL = (
    f"SELECT {_SQL_CONNECTION} FROM flow_logs WHERE NOT {SQL_IS_ALLOW_LISTED}"
)


def denied_zone_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated flows whose destination zone is on the source zone's deny list."""
    logs = repartition_small_scan(
        read_table(spark, data_dir, "flow_logs").select(*_CONNECTION)
    )
    return deduplicate_documents(
        zones.select_denied_flows(logs, read_table(spark, data_dir, "net_zones"))
    )


DENIED_ZONE_FLOWS_SQL = f"""
    SELECT DISTINCT {_SQL_CONNECTION}, source_zone, destination_zone FROM {_SQL_ZONED_LOGS} WHERE is_denied"""


def zone_traffic_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic by source and destination zone, flagging denied pairs."""
    logs = repartition_small_scan(read_table(spark, data_dir, "flow_logs"))
    return zones.build_traffic_matrix(logs, read_table(spark, data_dir, "net_zones"))


ZONE_TRAFFIC_MATRIX_SQL = f"""
    SELECT coalesce(source_zone, '(none)') AS source_zone, coalesce(destination_zone, '(none)') AS destination_zone,
           count(*) AS flows, count(DISTINCT source_ip) AS sources,
           CAST(coalesce(sum(session_iflow_bytes), 0) AS BIGINT) AS total_bytes, bool_or(is_denied) AS is_denied
    FROM {_SQL_ZONED_LOGS} GROUP BY 1, 2"""


def vertical_port_scans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect sources that probe many ports on one destination within a minute."""
    return detections.detect_vertical_scans(
        read_table(spark, data_dir, "flow_logs"), load_allow_list(spark, data_dir)
    )


VERTICAL_PORT_SCANS_SQL = f"""
    SELECT source_ip, destination_ip, date_trunc('minute', ts) AS minute_start,
           count(DISTINCT destination_port) AS ports, count(*) AS flows,
           min(destination_port) AS lowest_port, max(destination_port) AS highest_port,
           CAST(coalesce(sum(session_iflow_bytes), 0) AS BIGINT) AS total_bytes
    FROM {_SQL_UNTRUSTED} GROUP BY ALL HAVING ports >= 10"""


def horizontal_port_scans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect port sweeps, where one source probes the same port on many destinations."""
    return detections.detect_horizontal_scans(
        read_table(spark, data_dir, "flow_logs"), load_allow_list(spark, data_dir)
    )


HORIZONTAL_PORT_SCANS_SQL = f"""
    SELECT source_ip, destination_port, min(ts) AS first_ts, max(ts) AS last_ts,
           count(DISTINCT destination_ip) AS targets, count(*) AS flows
    FROM {_sql_bursts(_SQL_UNTRUSTED, "source_ip, destination_port", 60)}
    GROUP BY source_ip, destination_port, burst HAVING targets >= 10"""


def repeated_login_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect possible brute-force attacks: bursts of connections from one source to one login service."""
    return detections.detect_brute_force_logins(
        read_table(spark, data_dir, "flow_logs"), load_allow_list(spark, data_dir)
    )


REPEATED_LOGIN_ATTEMPTS_SQL = f"""
    WITH logins AS (FROM {_SQL_UNTRUSTED} WHERE destination_port IN {detections.LOGIN_PORTS})
    SELECT source_ip, destination_ip, destination_port, min(ts) AS first_ts, max(ts) AS last_ts,
           count(*) AS attempts, max(session_iflow_bytes) AS largest_bytes
    FROM {_sql_bursts("logins", "source_ip, destination_ip, destination_port", 600)}
    GROUP BY source_ip, destination_ip, destination_port, burst HAVING attempts >= 5"""


def connection_rhythms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the period and jitter of each recurring connection to detect beaconing."""
    return detections.detect_beaconing(
        read_table(spark, data_dir, "flow_logs"), load_allow_list(spark, data_dir)
    )


CONNECTION_RHYTHMS_SQL = f"""
    WITH beats AS (
        SELECT source_ip, destination_ip, destination_port, date_trunc('second', ts), min(epoch_us(ts)) AS micros
        FROM {_SQL_UNTRUSTED} GROUP BY ALL),
    connections AS (
        SELECT source_ip, destination_ip, destination_port, list(micros ORDER BY micros) AS times,
               [(times[i + 1] - times[i]) / 1000000 FOR i IN range(1, len(times))] AS pauses
        FROM beats GROUP BY source_ip, destination_ip, destination_port)
    SELECT source_ip, destination_ip, destination_port, len(times) AS beats,
           list_avg(pauses) AS period_seconds, list_stddev_pop(pauses) / period_seconds AS jitter,
           jitter <= 0.2 AND period_seconds >= 5 AS is_periodic
    FROM connections WHERE beats >= 10"""


def destination_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spikes in a destination's connections per minute relative to the preceding minutes."""
    return detections.detect_destination_spikes(
        read_table(spark, data_dir, "flow_logs")
    )


DESTINATION_SPIKES_SQL = f"""
    WITH minutes AS (
        SELECT destination_ip, date_trunc('minute', ts) AS minute_start, count(*) AS flows,
               count(DISTINCT source_ip) AS sources,
               CAST(coalesce(sum(session_iflow_pkts), 0) AS BIGINT) AS total_packets
        FROM {SQL_DISTINCT_DOCUMENTS} WHERE destination_ip IS NOT NULL AND ts IS NOT NULL GROUP BY ALL)
    FROM (SELECT destination_ip, minute_start, flows,
                 (SELECT count(DISTINCT doc_id) FROM flow_logs l WHERE l.destination_ip = m.destination_ip
                  AND ts >= minute_start - INTERVAL 10 MINUTE AND ts < minute_start) AS prior_flows,
                 sources, total_packets
          FROM minutes m WHERE flows >= 20)
    WHERE 2 * flows >= prior_flows"""


def unseen_address_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return source-destination pairs in the live logs that are absent from normal training traffic."""
    baseline = read_table(spark, data_dir, "labelled_flows").filter("label = 0")
    return detections.detect_unseen_pairs(
        read_table(spark, data_dir, "flow_logs"), baseline
    )


UNSEEN_ADDRESS_PAIRS_SQL = """
    WITH baseline AS (FROM labelled_flows WHERE label = 0)
    SELECT source_ip, destination_ip, count(DISTINCT doc_id) AS flows, min(ts) AS first_ts, max(ts) AS last_ts,
           source_ip NOT IN (SELECT source_ip FROM baseline) AS new_source,
           destination_ip NOT IN (SELECT destination_ip FROM baseline) AS new_destination
    FROM flow_logs ANTI JOIN baseline USING (source_ip, destination_ip)
    WHERE source_ip IS NOT NULL AND destination_ip IS NOT NULL GROUP BY source_ip, destination_ip"""


def unusual_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect transfers that far exceed the median transfer size for their source."""
    return detections.unusual_transfers(read_table(spark, data_dir, "flow_logs"))


UNUSUAL_TRANSFERS_SQL = f"""
    SELECT doc_id, ts, source_ip, destination_ip, session_iflow_bytes,
           count(*) OVER source AS source_transfers,
           median(CAST(session_iflow_bytes AS DOUBLE)) OVER source AS median_bytes
    FROM {SQL_DISTINCT_DOCUMENTS} WHERE source_ip IS NOT NULL AND session_iflow_bytes > 0
    WINDOW source AS (PARTITION BY source_ip)
    QUALIFY source_transfers >= 5 AND session_iflow_bytes > 100 * median_bytes"""


def anomaly_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each source's anomalies into incidents, so that analysts need not review every flow."""
    return voting.group_incidents(
        read_table(spark, data_dir, "scored_flows"), load_allow_list(spark, data_dir)
    )


ANOMALY_INCIDENTS_SQL = f"""
    WITH latest AS (FROM scored_flows QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY scan_time DESC) = 1),
    standing AS (FROM latest WHERE {SQL_IS_ANOMALY} AND ts IS NOT NULL)
    SELECT source_ip, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS anomalies,
           count(DISTINCT destination_ip) AS targets, count(DISTINCT destination_port) AS ports,
           max({SQL_MODEL_SCORE}) AS top_score
    FROM {_sql_bursts("standing", "source_ip", 300)} GROUP BY source_ip, burst"""


def anomaly_host_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the host graph formed by anomalous flows."""
    scored = read_table(spark, data_dir, "scored_flows")
    return graph.find_host_components(
        voting.select_anomalies(scored, load_allow_list(spark, data_dir))
    )


ANOMALY_HOST_GROUPS_SQL = f"""
    WITH RECURSIVE anomalies AS (FROM scored_flows WHERE {SQL_IS_ANOMALY}),
    links AS (
        SELECT source_ip AS host_ip, destination_ip AS peer FROM anomalies
        UNION SELECT destination_ip, source_ip FROM anomalies),
    firsts(host_ip, group_ip) USING KEY (host_ip) AS (
        SELECT DISTINCT host_ip, host_ip FROM links
        UNION ALL
        SELECT links.peer, min(changed.group_ip)
        FROM firsts changed JOIN links USING (host_ip) JOIN recurring.firsts known ON known.host_ip = links.peer
        WHERE changed.group_ip < known.group_ip GROUP BY links.peer)
    SELECT host_ip, group_ip, count(*) OVER (PARTITION BY group_ip) AS group_hosts,
           count(*) FILTER (peer <> host_ip) AS peers
    FROM firsts JOIN links USING (host_ip) GROUP BY host_ip, group_ip"""


def reach_from_confirmed_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hosts reachable from confirmed attackers via untrusted flows, with the earliest arrival time."""
    edges = load_allow_list(spark, data_dir).suppress(
        read_table(spark, data_dir, "flow_logs")
    )
    return graph.find_reachable_hosts(
        edges, graph.confirmed_sources(read_table(spark, data_dir, "anomaly_docs"))
    )


REACH_FROM_CONFIRMED_HOSTS_SQL = f"""
    WITH RECURSIVE origins AS (
        SELECT source_ip FROM anomaly_docs GROUP BY source_ip
        HAVING count(*) FILTER (user_feedback = 'correct') > count(*) FILTER (user_feedback = 'incorrect')),
    steps AS (
        SELECT DISTINCT source_ip, destination_ip, ts, source_ip IN (FROM origins) AS from_origin FROM flow_logs
        WHERE NOT {SQL_IS_ALLOW_LISTED} AND ts IS NOT NULL AND source_ip IS NOT NULL AND destination_ip IS NOT NULL),
    arrivals(host_ip, reached_at) USING KEY (host_ip) AS (
        SELECT destination_ip, min(ts) FROM steps WHERE from_origin GROUP BY destination_ip
        UNION ALL
        SELECT destination_ip, min(ts)
        FROM arrivals changed JOIN steps ON source_ip = changed.host_ip AND ts >= changed.reached_at
        LEFT JOIN recurring.arrivals known ON known.host_ip = destination_ip
        WHERE known.reached_at IS NULL OR ts < known.reached_at GROUP BY destination_ip)
    SELECT host_ip, reached_at,
           EXISTS (FROM steps WHERE from_origin AND destination_ip = host_ip AND ts = reached_at) AS is_direct
    FROM arrivals WHERE host_ip NOT IN (FROM origins)"""
