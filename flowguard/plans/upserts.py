"""Upserts of analyst verdicts and later scans into the published indexes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, max_by, when

from flowguard.functions.times import utc_day
from flowguard.operators.feedback import (
    invalid_events,
    get_latest_verdicts,
    valid_events,
)
from flowguard.operators.joins import Lookup
from flowguard.operators.voting import add_votes
from flowguard.sources.scratch import materialize
from flowguard.sources.tables import Table


def create_anomaly_index(anomalies: DataFrame, index_path: str) -> Table:
    """Write published anomalies to an index, partitioned by batch date, that verdicts can be merged into."""
    index = Table(anomalies.sparkSession, index_path, partition_by=["batch_date"])
    index.replace(
        anomalies.withColumn("batch_date", utc_day("batch_timestamp")).hint(
            "rebalance", "batch_date"
        )
    )
    return index


def apply_verdicts(
    index: Table, events: DataFrame, quarantine_table: Table
) -> DataFrame:
    """Apply each anomaly's latest verdict if it is newer than any stored one, and return the updated ``doc_id``s.

    A document has one row per scan that reported it, each compared using its own feedback timestamp. Only affected
    batch date partitions are rewritten, in a single commit that fails if the index was modified concurrently.
    ``quarantine_table`` is overwritten with the events that are invalid or match no anomaly, with a ``reason``.
    """
    version = len(index.log.commits())
    anomalies = index.read()
    latest = get_latest_verdicts(events).selectExpr(
        "doc_id", "user_feedback AS verdict", "feedback_timestamp AS given"
    )
    latest = Lookup(latest, ["doc_id"])
    is_newer = expr(
        "given IS NOT NULL AND (feedback_timestamp IS NULL OR feedback_timestamp < given)"
    )
    matched = materialize(
        latest.attach(
            anomalies.select("doc_id", "batch_date", "feedback_timestamp"), "inner"
        )
    )

    matched_ids = Lookup(matched.select("doc_id"), ["doc_id"], is_stored=True)
    unmatched = matched_ids.attach(valid_events(events), "left_anti").withColumn(
        "reason", lit("unknown_document")
    )
    quarantine_table.replace(invalid_events(events).unionByName(unmatched).distinct())

    updates = matched.filter(is_newer)
    affected_dates = [
        row.batch_date for row in updates.select("batch_date").distinct().collect()
    ]
    if affected_dates:
        affected_rows = latest.attach(
            anomalies.filter(col("batch_date").isin(affected_dates))
        )
        new_values = {
            "user_feedback": col("verdict"),
            "feedback_timestamp": col("given"),
            "reviewed": lit(True),
        }
        update_exprs = {
            name: when(is_newer, value).otherwise(col(name))
            for name, value in new_values.items()
        }
        index.replace_partitions(
            affected_rows.withColumns(update_exprs).select(*anomalies.columns),
            after=version,
        )
    return updates.select("doc_id").distinct()


class CurrentRecords:
    """Index of each document's latest scan record, with ``first_scan_time`` and ``scan_count``.

    Loads are idempotent and may overlap or arrive out of order. Each load inserts only new (document, scan) pairs
    and is compared only with loads whose scan times overlap its own, so its cost does not grow with the
    history. Later scans supersede earlier ones at read time (merge-on-read).
    """

    def __init__(self, spark: SparkSession, index_dir: str):
        self._scans = Table(spark, f"{index_dir}/records")

    def merge(self, scored: DataFrame) -> None:
        """Upsert the scored records in a single commit."""
        self._scans.insert_missing(
            add_votes(scored), ["doc_id", "scan_time"], "scan_time", has_copies=True
        )

    def read(self) -> DataFrame:
        """Return the latest record for each document. Filters on ``doc_id`` are pushed down to the file scan."""
        scans = self._scans.read()
        latest_values = (
            max_by(name, "scan_time").alias(name)
            for name in scans.columns
            if name != "doc_id"
        )
        return scans.groupBy("doc_id").agg(
            *latest_values,
            F.min("scan_time").alias("first_scan_time"),
            count("*").alias("scan_count"),
        )
