"""Base classes and helpers for streaming jobs: file sources, checkpointing and idempotent writes."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import timedelta
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession

from flowguard.session import (
    UNSORTED_WRITE_SETTINGS,
    is_single_machine,
    temporary_settings,
)
from flowguard.sources.frames import write_with_metrics
from flowguard.sources.scratch import new_table_path, scratch_scope

# RocksDB keeps state on executor disks, restored from the checkpoint, so state can exceed executor memory.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# A changelog is cheaper to write than a snapshot, but must be replayed on every restart.
_LONG_RUN_SETTINGS = {
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true"
}
# On a local disk, the default checkpoint file manager spawns several processes per file rename.
_LOCAL_DISK_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}
_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
# By default Spark starts a task for every new file, up to 10,000, only to look up its size.
_LISTING_PARALLELISM_SETTING = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)


@dataclass(frozen=True)
class StreamFolders:
    """The source, output and checkpoint directories of a streaming job."""

    source: str
    output: str
    checkpoint: str

    @classmethod
    def under(cls, root: str) -> "StreamFolders":
        """Build all three paths as subdirectories of ``root``."""
        return cls(f"{root}/source", f"{root}/output", f"{root}/checkpoint")


@dataclass(frozen=True)
class MicroBatch:
    """A materialized micro-batch. Its name stays the same when Spark replays it after a restart."""

    name: str
    rows: DataFrame
    measured: Mapping[str, Any]


class StreamJob(ABC):
    """Base class for streaming jobs that commit each micro-batch under its name for exactly-once semantics."""

    source_schema: str
    source_format = "parquet"
    output_mode = "append"
    state_partitions: int | None = None

    def __init__(self, spark: SparkSession, folders: StreamFolders):
        self.spark = spark
        self.folders = folders

    @abstractmethod
    def stream(self, source_df: DataFrame) -> DataFrame:
        """Apply the job's streaming transformation to the source DataFrame."""

    @abstractmethod
    def write(self, batch: MicroBatch) -> None:
        """Write a non-empty micro-batch. Implementations must be idempotent."""

    def measures(self) -> dict[str, Column]:
        """Return aggregate expressions for the micro-batch metrics that ``write`` needs."""
        return {}

    def source_options(self) -> dict[str, str]:
        """Return the reader options for the source directory."""
        return {"recursiveFileLookup": "true"}

    @abstractmethod
    def run(self, interval: timedelta | None = None) -> None:
        """Process all available files and stop, or keep polling if a trigger ``interval`` is given."""

    def _read(self, folder: str, **options: str) -> DataFrame:
        return self.spark.readStream.load(
            folder,
            self.source_format,
            self.source_schema,
            **self.source_options(),
            **options,
        )

    def _run_stream(
        self, folder: str, interval: timedelta | None = None, **options: str
    ) -> None:
        stream_df = self.stream(self._read(folder, **options))
        checkpoint_dir = f"{self.folders.checkpoint}/stream"
        run_stream(
            stream_df,
            self._store_and_write,
            checkpoint_dir,
            self.output_mode,
            interval,
            self.state_partitions,
        )

    def _store_and_write(self, df: DataFrame, batch_name: str) -> None:
        # Materialize the batch so stateful operators run only once and downstream batch code can use
        # adaptive query execution, which Spark disables for stateful streams.
        with scratch_scope(self.spark):
            path = new_table_path(self.spark)
            metrics = write_with_metrics(
                df, lambda observed_df: observed_df.write.parquet(path), self.measures()
            )
            if metrics["rows"]:
                self.write(
                    MicroBatch(
                        batch_name,
                        self.spark.read.schema(df.schema).parquet(path),
                        metrics,
                    )
                )


class OrderIndependentStreamJob(StreamJob):
    """A streaming job with no watermark, whose result does not depend on file arrival order."""

    def run(
        self, interval: timedelta | None = None, files_per_batch: int | None = None
    ) -> None:
        """Like ``StreamJob.run``; ``files_per_batch`` caps the micro-batch size to process a backlog incrementally."""
        rate_limit_options = (
            {"maxFilesPerTrigger": str(files_per_batch)} if files_per_batch else {}
        )
        self._run_stream(self.folders.source, interval, **rate_limit_options)


def run_stream(
    df: DataFrame,
    write_fn: Callable[[DataFrame, str], None],
    checkpoint_dir: str,
    output_mode: str = "append",
    interval: timedelta | None = None,
    state_partitions: int | None = None,
) -> None:
    """Pass each available micro-batch and its name to ``write_fn``. With an ``interval``, run indefinitely."""
    trigger = (
        {"processingTime": f"{interval.total_seconds()} seconds"}
        if interval
        else {"availableNow": True}
    )
    partition_settings = (
        {_SHUFFLE_PARTITIONS_SETTING: str(state_partitions)} if state_partitions else {}
    )
    with temporary_settings(
        df.sparkSession,
        _get_default_stream_settings(df.sparkSession, keeps_running=bool(interval)),
    ):
        # The query copies the config at startup, so batch code in ``write_fn`` keeps the session's shuffle partitions.
        with temporary_settings(df.sparkSession, partition_settings):
            query = (
                df.writeStream.foreachBatch(
                    lambda batch_df, batch_id: write_fn(batch_df, f"batch-{batch_id}")
                )
                .outputMode(output_mode)
                .option("checkpointLocation", checkpoint_dir)
                .trigger(**trigger)
                .start()
            )
        try:
            query.awaitTermination()
        finally:
            query.stop()


def _get_default_stream_settings(
    spark: SparkSession, keeps_running: bool
) -> dict[str, str]:
    """Return defaults for unset configs, capping listing (and single-machine shuffle) tasks at the core count."""
    sc = spark.sparkContext
    session_conf = spark.conf.getAll
    defaults = (
        _STATE_STORE_SETTINGS
        | UNSORTED_WRITE_SETTINGS
        | (_LONG_RUN_SETTINGS if keeps_running else {})
    )
    capped_settings = [_LISTING_PARALLELISM_SETTING]
    if is_single_machine(sc.master):
        defaults |= _LOCAL_DISK_SETTINGS
        capped_settings.append(_SHUFFLE_PARTITIONS_SETTING)
    task_counts = {
        name: str(min(int(spark.conf.get(name)), sc.defaultParallelism))
        for name in capped_settings
    }
    return {
        name: value for name, value in defaults.items() if name not in session_conf
    } | task_counts
