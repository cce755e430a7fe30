"""Streaming jobs that ingest log records and hit files into document stores."""

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_micros

from flowguard.clock import from_micros
from flowguard.functions.arrival import ON_TIME, arrival_route
from flowguard.parallel import run_concurrently
from flowguard.schemas import LOGGED_TYPES, TABLE_SCHEMAS
from flowguard.session import temporary_settings
from flowguard.sources import hits
from flowguard.sources.frames import repartition_by_key
from flowguard.sources.log_store import document_store, with_event_day
from flowguard.sources.tables import KeyedTable, Table
from flowguard.streaming.jobs import (
    OrderIndependentStreamJob,
    MicroBatch,
    StreamFolders,
)

# Spark's default open cost of 4 MB per file would limit each task to a few dozen hit files.
_SMALL_FILE_SETTINGS = {"spark.sql.files.openCostInBytes": "32k"}


class LogIngestStream(OrderIndependentStreamJob):
    """Appends on-time documents to ``store`` and quarantines the rest, with their ``route``, in ``set_aside``.

    Duplicates can arrive arbitrarily late, so no watermark could bound the deduplication state. The stream is
    stateless instead: duplicates share ``ingested_at``, so it looks them up in the few commits covering that time.
    """

    source_schema = TABLE_SCHEMAS["flow_logs"]

    def __init__(self, spark: SparkSession, folders: StreamFolders):
        super().__init__(spark, folders)
        self.store = document_store(spark, f"{folders.output}/store")
        schema = f"{TABLE_SCHEMAS['flow_logs']}, route string"
        self.set_aside = Table(
            spark, f"{folders.output}/set-aside", partition_by=["route"], schema=schema
        )

    def stream(self, source_df: DataFrame) -> DataFrame:
        return source_df.withColumn("route", arrival_route())

    def measures(self) -> dict[str, Column]:
        ingested_micros = unix_micros("ingested_at")
        return {"earliest": F.min(ingested_micros), "latest": F.max(ingested_micros)}

    def write(self, batch: MicroBatch) -> None:
        time_range = (
            from_micros(batch.measured["earliest"]),
            from_micros(batch.measured["latest"]),
        )
        is_on_time = col("route") == ON_TIME
        repartitioned_df = repartition_by_key(
            batch.rows, "doc_id", batch.measured["rows"]
        )
        dfs_by_table = {
            self.store: with_event_day(
                repartitioned_df.filter(is_on_time).drop("route")
            ),
            self.set_aside: repartitioned_df.filter(~is_on_time),
        }
        inserts = (
            partial(
                table.insert_missing,
                df,
                ["doc_id"],
                "ingested_at",
                batch.name,
                time_range,
                has_copies=True,
            )
            for table, df in dfs_by_table.items()
        )
        run_concurrently(self.spark, *inserts)

    def routed_documents(self) -> DataFrame:
        """Return all ingested documents with their ``route``."""
        on_time_df = (
            self.store.read().drop("event_day").withColumn("route", lit(ON_TIME))
        )
        return on_time_df.unionByName(self.set_aside.read())


class HitFileStream(OrderIndependentStreamJob):
    """Upserts each document's first hit, by file and position, into ``flows`` regardless of file arrival order.

    Each document's current first hit is kept in streaming state, so a micro-batch updates only its own documents.
    """

    source_schema = "value string"
    source_format = "text"
    output_mode = "update"

    def __init__(self, spark: SparkSession, folders: StreamFolders):
        super().__init__(spark, folders)
        fields_ddl = ", ".join(
            f"{name} {dtype}" for name, dtype in LOGGED_TYPES.items()
        )
        schema = f"file_id bigint, file_path string, hit_position int, doc_id string, index_name string, {fields_ddl}"
        self.flows = KeyedTable(spark, f"{folders.output}/flows", ["doc_id"], schema)
        schema = "file_id bigint, file_path string, body string, file_status string"
        self.unreadable = Table(spark, f"{folders.output}/unreadable", schema=schema)

    def run(
        self, interval: timedelta | None = None, files_per_batch: int | None = None
    ) -> None:
        with temporary_settings(self.spark, _SMALL_FILE_SETTINGS):
            super().run(interval, files_per_batch)

    def source_options(self) -> dict[str, str]:
        return hits.WHOLE_FILE_OPTIONS

    def stream(self, source_df: DataFrame) -> DataFrame:
        return hits.first_hits(hits.file_contents(hits.number_files(source_df)))

    def write(self, batch: MicroBatch) -> None:
        run_concurrently(
            self.spark,
            partial(
                self.unreadable.append, hits.unreadable_files_in(batch.rows), batch.name
            ),
            partial(self.flows.upsert, hits.hits_in(batch.rows), batch.name),
        )
