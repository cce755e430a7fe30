"""Rules for the known attack patterns. They take logs as delivered and count each document once."""

from collections.abc import Collection
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lag,
    lit,
    unix_micros,
    unix_seconds,
)

from flowguard.functions.times import utc_minute
from flowguard.operators.allow_list import ALLOW_LIST_FIELDS, AllowList
from flowguard.operators.cleaning import deduplicate_documents, all_not_null
from flowguard.operators.joins import Lookup
from flowguard.operators.ordered import compute_exact_quantiles
from flowguard.operators.sessions import assign_bursts
from flowguard.sources.scratch import materialize

# The well-known ports of FTP, SSH, Telnet, SMB, SQL Server, MySQL, RDP, PostgreSQL and VNC.
LOGIN_PORTS = (21, 22, 23, 445, 1433, 3306, 3389, 5432, 5900)


def detect_vertical_scans(
    logs: DataFrame, allow_list: AllowList, min_ports: int = 10
) -> DataFrame:
    """Minutes in which a source tries at least ``min_ports`` ports of one destination."""
    return (
        _untrusted_connections(logs, allow_list, "session_iflow_bytes")
        .groupBy("source_ip", "destination_ip", utc_minute("ts").alias("minute_start"))
        .agg(
            expr("count(DISTINCT destination_port) AS ports"),
            expr("count(*) AS flows"),
            expr("min(destination_port) AS lowest_port"),
            expr("max(destination_port) AS highest_port"),
            expr("coalesce(sum(session_iflow_bytes), 0) AS total_bytes"),
        )
        .filter(col("ports") >= min_ports)
    )


def detect_horizontal_scans(
    logs: DataFrame,
    allow_list: AllowList,
    gap: timedelta = timedelta(seconds=60),
    min_targets: int = 10,
) -> DataFrame:
    """Sweeps of any length in which a source tries one port on at least ``min_targets`` destinations."""
    keys = ["source_ip", "destination_port"]
    connections = materialize(_untrusted_connections(logs, allow_list).drop("doc_id"))
    return (
        assign_bursts(connections, keys, gap, min_events=min_targets)
        .groupBy(*keys, col("burst_start").alias("first_ts"))
        .agg(
            expr("max(ts) AS last_ts"),
            expr("count(DISTINCT destination_ip) AS targets"),
            expr("count(*) AS flows"),
        )
        .filter(col("targets") >= min_targets)
    )


def detect_brute_force_logins(
    logs: DataFrame,
    allow_list: AllowList,
    ports: Collection[int] = LOGIN_PORTS,
    gap: timedelta = timedelta(minutes=10),
    min_attempts: int = 5,
) -> DataFrame:
    """Runs of at least ``min_attempts`` connections from a source to one login service, as in password guessing.

    ``largest_bytes`` tells whether one of the attempts went on to move data.
    """
    keys = ["source_ip", "destination_ip", "destination_port"]
    to_services = logs.filter(col("destination_port").isin(*ports))
    attempts = materialize(
        _untrusted_connections(to_services, allow_list, "session_iflow_bytes").drop(
            "doc_id"
        )
    )
    return (
        assign_bursts(attempts, keys, gap, min_events=min_attempts)
        .groupBy(*keys, col("burst_start").alias("first_ts"))
        .agg(
            expr("max(ts) AS last_ts"),
            expr("count(*) AS attempts"),
            expr("max(session_iflow_bytes) AS largest_bytes"),
        )
    )


def detect_beaconing(
    logs: DataFrame,
    allow_list: AllowList,
    min_beats: int = 10,
    max_jitter: float = 0.2,
    min_period: timedelta = timedelta(seconds=5),
) -> DataFrame:
    """How regularly each recurring connection comes back; malware that calls home keeps a steadier beat than people.

    A beat is a connection's first flow in a second. ``jitter`` is the deviation of the pauses between beats, as a
    share of their mean. A connection that beats faster than ``min_period`` is busy and not ``is_periodic``.
    """
    keys = ["source_ip", "destination_ip", "destination_port"]
    untrusted = allow_list.suppress(logs.filter(all_not_null(["ts", *keys])))
    # A connection has at most one row per second here, however many flows it had.
    beats = untrusted.groupBy(*keys, unix_seconds("ts")).agg(
        F.min(unix_micros("ts")).alias("micros")
    )
    pause = col("micros") - lag("micros").over(
        Window.partitionBy(*keys).orderBy("micros")
    )
    is_periodic = (col("jitter") <= max_jitter) & (
        col("period_seconds") >= min_period.total_seconds()
    )
    return (
        beats.withColumn("pause", pause / 1_000_000)
        .groupBy(*keys)
        .agg(
            expr("count(*) AS beats"),
            expr("avg(pause) AS period_seconds"),
            expr("stddev_pop(pause) / avg(pause) AS jitter"),
        )
        .filter(col("beats") >= min_beats)
        .withColumn("is_periodic", is_periodic)
    )


def detect_destination_spikes(
    logs: DataFrame, min_flows: int = 20, rate_factor: int = 5, prior_minutes: int = 10
) -> DataFrame:
    """Minutes in which a destination gets ``rate_factor`` times its rate of the minutes just before."""
    arrivals = logs.filter(all_not_null(["destination_ip", "ts"]))
    per_minute = (
        deduplicate_documents(
            arrivals, "ts", "source_ip", "destination_ip", "session_iflow_pkts"
        )
        .groupBy("destination_ip", utc_minute("ts").alias("minute_start"))
        .agg(
            expr("count(*) AS flows"),
            expr("count(DISTINCT source_ip) AS sources"),
            expr("coalesce(sum(session_iflow_pkts), 0) AS total_packets"),
        )
    )
    # A destination has at most one row per minute here, however many flows it got.
    timeline = Window.partitionBy("destination_ip").orderBy(
        unix_seconds("minute_start")
    )
    prior_flows = coalesce(
        F.sum("flows").over(timeline.rangeBetween(-60 * prior_minutes, -1)), lit(0)
    )
    return (
        per_minute.withColumn("prior_flows", prior_flows)
        .filter(col("flows") >= min_flows)
        .filter(col("flows") * prior_minutes >= col("prior_flows") * rate_factor)
        .select(
            "destination_ip",
            "minute_start",
            "flows",
            "prior_flows",
            "sources",
            "total_packets",
        )
    )


def detect_unseen_pairs(logs: DataFrame, baseline: DataFrame) -> DataFrame:
    """Source and destination pairs that the baseline never had, and whether either end is itself new."""
    pair = ["source_ip", "destination_ip"]
    live = (
        deduplicate_documents(logs.filter(all_not_null(pair)), "ts", *pair)
        .groupBy(*pair)
        .agg(
            expr("count(*) AS flows"),
            expr("min(ts) AS first_ts"),
            expr("max(ts) AS last_ts"),
        )
    )
    # An anti-join would be pushed below the aggregate, where a busy pair still has all of its rows.
    known = baseline.select(*pair).distinct().withColumn("known", lit(True))
    unseen = materialize(
        live.join(known, pair, "left").filter("known IS NULL").drop("known")
    )

    flagged = unseen
    for side in ("source", "destination"):
        hosts = (
            baseline.select(f"{side}_ip")
            .distinct()
            .withColumn(f"new_{side}", lit(False))
        )
        flagged = Lookup(hosts, [f"{side}_ip"]).attach(flagged, key_source=unseen)
    return flagged.fillna(True)


def unusual_transfers(
    logs: DataFrame, min_transfers: int = 5, size_factor: float = 100
) -> DataFrame:
    """Transfers of more than ``size_factor`` times the exact median of their source."""
    sent = logs.filter("source_ip IS NOT NULL AND session_iflow_bytes > 0")
    transfers = materialize(
        deduplicate_documents(
            sent, "ts", "source_ip", "destination_ip", "session_iflow_bytes"
        )
    )
    medians = compute_exact_quantiles(
        transfers, "session_iflow_bytes", {"median_bytes": 0.5}, ["source_ip"]
    )
    regulars = medians.filter(col("value_count") >= min_transfers)
    usual = Lookup(
        regulars.withColumnRenamed("value_count", "source_transfers"), ["source_ip"]
    )
    return usual.attach(transfers, "inner").filter(
        col("session_iflow_bytes") > col("median_bytes") * size_factor
    )


def _untrusted_connections(
    logs: DataFrame, allow_list: AllowList, *extra_columns: str
) -> DataFrame:
    columns = ["ts", *ALLOW_LIST_FIELDS]
    return deduplicate_documents(
        allow_list.suppress(logs.filter(all_not_null(columns))),
        *columns,
        *extra_columns,
    )
