"""Sessionize a scan-ordered stream of scored records into one alert per burst of anomalies from a source IP."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    expr,
    lag,
    lit,
    unix_micros,
    when,
)

from flowguard.clock import micros_in
from flowguard.operators.allow_list import ALLOW_LIST_FIELDS, AllowList
from flowguard.operators.voting import has_majority_vote
from flowguard.schemas import TABLE_SCHEMAS
from flowguard.sources.scratch import materialize
from flowguard.sources.tables import KeyedTable, Table
from flowguard.streaming.jobs import MicroBatch, StreamFolders
from flowguard.streaming.ordering import OrderedJob

_ALERT_SCHEMA = "source_ip string, first_scan timestamp, last_scan timestamp, scans bigint, anomalies bigint"


class IncidentAlertStream(OrderedJob):
    """Upserts an alert into ``alerts`` when it opens and whenever new anomalies extend it.

    Spark's session windows would emit an alert only after it closes, so open alerts are kept in a small state table
    instead. They are evicted once event time advances more than ``gap`` past their last scan.
    """

    source_schema = TABLE_SCHEMAS["scored_flows"]
    output_mode = "update"
    arrival_time = event_time = "scan_time"

    def __init__(
        self,
        spark: SparkSession,
        folders: StreamFolders,
        allow_list: AllowList,
        gap: timedelta = timedelta(hours=2),
    ):
        super().__init__(spark, folders)
        self._allow_list = allow_list
        self._gap_micros = micros_in(gap)
        self.alerts = KeyedTable(
            spark,
            f"{folders.output}/alerts",
            ["source_ip", "first_scan"],
            _ALERT_SCHEMA,
        )
        self.open_alerts = Table(
            spark, f"{folders.checkpoint}/open-alerts", schema=_ALERT_SCHEMA
        )

    def takes_part(self) -> Column:
        return has_majority_vote()

    def is_too_late(self, max_event_time: datetime) -> Column:
        return col("scan_time") < max_event_time

    def stream(self, source_df: DataFrame) -> DataFrame:
        # The watermark delay keeps the current scan's records in state, since a scan may span micro-batches.
        df = source_df.withWatermark("scan_time", "1 second")
        # Emit each record only in its first micro-batch. Unlike dropDuplicates, this aggregation deduplicates
        # before the shuffle. current_timestamp() is fixed per micro-batch, even when Spark replays it.
        grouped = df.withColumn("seen_at", current_timestamp()).groupBy(
            "doc_id", "scan_time", *ALLOW_LIST_FIELDS
        )
        return (
            grouped.agg(expr("min(seen_at) = max(seen_at) AS is_first"))
            .filter("is_first")
            .drop("is_first")
        )

    def measures(self) -> dict[str, Column]:
        return {"latest_scan": F.max(unix_micros("scan_time"))}

    def write(self, batch: MicroBatch) -> None:
        if self.open_alerts.log.find(batch.name):
            return
        merged_df = materialize(
            self._extend_alerts(self._allow_list.suppress(batch.rows))
        )
        self.alerts.upsert(merged_df.filter("has_grown").drop("has_grown"), batch.name)
        is_open = (
            unix_micros("last_scan") >= batch.measured["latest_scan"] - self._gap_micros
        )
        self.open_alerts.replace(
            merged_df.filter(is_open).drop("has_grown"), batch.name
        )

    def _extend_alerts(self, anomalies_df: DataFrame) -> DataFrame:
        """Count new anomalies per source IP and scan, then sessionize them together with the open alerts."""
        counts_df = anomalies_df.groupBy("source_ip", "scan_time").count()
        intervals_df = (
            self.open_alerts.read()
            .withColumn("is_new", lit(False))
            .union(
                counts_df.selectExpr(
                    "source_ip", "scan_time", "scan_time", "1L", "count", "true"
                )
            )
        )
        source_window = Window.partitionBy("source_ip").orderBy("first_scan", "is_new")
        idle_micros = unix_micros("first_scan") - lag(unix_micros("last_scan")).over(
            source_window
        )
        session_start = when(col("pause") <= self._gap_micros, None).otherwise(
            col("first_scan")
        )
        return (
            intervals_df.withColumn("pause", idle_micros)
            .withColumn("first_scan", F.max(session_start).over(source_window))
            .groupBy("source_ip", "first_scan")
            .agg(
                expr("max(last_scan) AS last_scan"),
                expr("sum(scans) - count_if(pause = 0) AS scans"),
                expr("sum(anomalies) AS anomalies"),
                expr("bool_or(is_new) AS has_grown"),
            )
        )
