"""Traffic aggregations by connection, subnet, host and time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    expr,
    least,
    lit,
    unix_seconds,
)

from flowguard.functions.addresses import ip_to_number, number_to_ip
from flowguard.functions.hashing import stable_session_id
from flowguard.functions.times import utc_day, utc_minute
from flowguard.operators.allow_list import ENTRY_COLUMNS, unpivot_fields
from flowguard.operators.cleaning import deduplicate_documents, all_not_null
from flowguard.operators.ordered import get_top_n_per_group
from flowguard.sources.frames import repartition_by_key


def aggregate_connection_sessions(flows: DataFrame) -> DataFrame:
    """Return each connection's stable session ID, its flow count and the number of connections sharing that ID."""
    key_cols = ["source_ip", "destination_ip", "destination_port"]
    flow_counts = (
        flows.filter(all_not_null(key_cols))
        .groupBy(*key_cols)
        .agg(count("*").alias("flows"))
    )
    sessions = flow_counts.select(
        *key_cols, stable_session_id(*key_cols).alias("stable_session_id"), "flows"
    )
    # The window is not skewed: IDs are hashes of distinct connections, so each gets about a millionth of them.
    connections_per_id = count("*").over(Window.partitionBy("stable_session_id"))
    return sessions.withColumn("connections_sharing", connections_per_id)


def aggregate_subnet_traffic(flows: DataFrame, prefix_bits: int = 24) -> DataFrame:
    """Aggregate hosts, flows and bytes per IPv4 source subnet."""
    hosts = flows.groupBy("source_ip").agg(
        expr("count(*) AS flows"),
        expr("coalesce(sum(session_iflow_bytes), 0) AS total_bytes"),
    )
    # Parse addresses once per host. Filter out non-IPv4 sources last so parsing is not pushed down into the scan.
    subnets = (
        hosts.withColumn("address", ip_to_number("source_ip"))
        .groupBy(
            col("address").bitwiseAND(-(1 << (32 - prefix_bits))).alias("subnet_number")
        )
        .agg(
            expr("count(address) AS hosts"),
            expr("sum(flows) AS flows"),
            expr("sum(total_bytes) AS total_bytes"),
            number_to_ip(F.min("address")).alias("lowest_ip"),
            number_to_ip(F.max("address")).alias("highest_ip"),
        )
        .filter("hosts > 0")
    )
    return subnets.select(
        "subnet_number",
        number_to_ip("subnet_number").alias("subnet_ip"),
        *subnets.columns[1:],
    )


def top_values(
    flows: DataFrame, allow_entries: DataFrame, limit: int = 20
) -> DataFrame:
    """Return the most frequent destination ports, sources and destinations, flagging allow-listed values."""
    value_counts = (
        unpivot_fields(flows).groupBy(*ENTRY_COLUMNS).agg(count("*").alias("flows"))
    )
    port_number = expr(
        "IF(field_name = 'destination_port', try_cast(field_value AS int), NULL)"
    )
    top_n = get_top_n_per_group(
        value_counts, ["field_name"], [desc("flows"), port_number, "field_value"], limit
    )
    allow_listed = (
        allow_entries.select(*ENTRY_COLUMNS)
        .distinct()
        .withColumn("is_listed", lit(True))
    )
    flagged = top_n.join(allow_listed, ENTRY_COLUMNS, "left").fillna(False)
    return flagged.select("field_name", "place", "field_value", "flows", "is_listed")


def volume_by_label(flows: DataFrame) -> DataFrame:
    """Count flows per label and minute, zero-filling gaps between each label's first and last flow."""
    minute = expr("floor(unix_seconds(ts) / 60) AS minute")
    minute_counts = (
        flows.filter("ts IS NOT NULL")
        .groupBy("label", minute)
        .agg(count("*").alias("flows"))
    )
    # Explode by day and then by minute, so the minute arrays do not grow with the time span.
    time_spine = (
        minute_counts.groupBy("label")
        .agg(expr("min(minute) AS opening"), expr("max(minute) AS closing"))
        .selectExpr(
            "label", "closing", "explode(sequence(opening, closing, 1440)) AS day"
        )
        .selectExpr(
            "label",
            "explode(sequence(day, least(day + 1439, closing))) AS minute",
            "0L AS flows",
        )
    )
    series = (
        minute_counts.unionByName(time_spine)
        .groupBy("label", "minute")
        .agg(F.sum("flows").alias("flows"))
    )
    return series.selectExpr(
        "label", "timestamp_seconds(minute * 60) AS minute_start", "flows"
    )


def port_fanout(labelled: DataFrame, clip_at: int = 50) -> DataFrame:
    """Return sources whose anomalous flows reach multiple ports, with the port count raw and clipped for plotting."""
    return (
        labelled.filter("label = 1")
        .groupBy("source_ip")
        .agg(count_distinct("destination_port").alias("distinct_ports"))
        .filter("distinct_ports > 1")
        .withColumn("clipped_ports", least("distinct_ports", lit(clip_at)))
    )


def build_host_profiles(logs: DataFrame) -> DataFrame:
    """Aggregate inbound and outbound traffic per host and UTC day.

    Each document is unpivoted into four fact rows for its two hosts. Pre-aggregating these rows turns all distinct
    counts into plain counts, in a single pass and without shuffling all of a high-volume host's flows to one task.
    """
    columns = [
        "ts",
        "source_ip",
        "destination_ip",
        "destination_port",
        "session_iflow_bytes",
    ]
    flows = deduplicate_documents(
        repartition_by_key(logs.filter("ts IS NOT NULL"), "doc_id", logs.count()),
        *columns,
    )
    bucketed_flows = flows.withColumns(
        {"log_day": utc_day("ts"), "minute": unix_seconds(utc_minute("ts"))}
    )
    facts = bucketed_flows.selectExpr(
        "log_day",
        "session_iflow_bytes",
        """stack(4,
            source_ip, 'sent_to', destination_ip,
            destination_ip, 'received_from', source_ip,
            source_ip, 'used_port', string(destination_port),
            source_ip, 'sent_in_minute', string(minute)) AS (host_ip, fact, detail)""",
    )
    fact_totals = (
        facts.filter("host_ip IS NOT NULL")
        .groupBy("host_ip", "log_day", "fact", "detail")
        .agg(expr("count(*) AS flows"), expr("sum(session_iflow_bytes) AS bytes"))
    )
    metrics = {
        "flows_out": ("sum(flows)", "sent_to"),
        "flows_in": ("sum(flows)", "received_from"),
        "bytes_out": ("sum(bytes)", "sent_to"),
        "bytes_in": ("sum(bytes)", "received_from"),
        "peers_out": ("count(detail)", "sent_to"),
        "peers_in": ("count(detail)", "received_from"),
        "ports_out": ("count(detail)", "used_port"),
        "peak_minute_flows": ("max(flows)", "sent_in_minute"),
    }
    return fact_totals.groupBy("host_ip", "log_day").agg(
        *(
            expr(f"coalesce({agg_expr} FILTER (WHERE fact = '{fact}'), 0) AS {name}")
            for name, (agg_expr, fact) in metrics.items()
        )
    )
