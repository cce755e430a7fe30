"""Intermediate tables materialized to shared storage so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession

from flowguard.errors import FlowGuardError
from flowguard.session import is_single_machine
from flowguard.sources import files
from flowguard.sources.frames import write_with_metrics

_scope_folder: ContextVar[str | None] = ContextVar("scratch_scope_folder", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a single-machine session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_single_machine(sc.master):
        raise FlowGuardError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="flowguard-"))
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a new unique path under the shared directory."""
    return f"{get_shared_folder(spark)}/flowguard/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Store tables materialized inside the block in a temporary directory that is deleted on exit.

    DataFrames built on those tables must not be used after the block.
    """
    scratch_dir = new_folder(spark, "scratch")
    token = _scope_folder.set(scratch_dir)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        file_system, hadoop_path = files.resolve_hadoop_path(spark, scratch_dir)
        file_system.delete(hadoop_path, True)


def new_table_path(spark: SparkSession) -> str:
    """Return a unique path for an intermediate table, inside the active scratch scope if there is one."""
    scratch_dir = _scope_folder.get()
    return (
        f"{scratch_dir}/{uuid.uuid4().hex}"
        if scratch_dir
        else new_folder(spark, "table")
    )


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to Parquet and read it back, computing it once and truncating its lineage."""
    spark = df.sparkSession
    path = new_table_path(spark)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_with_metrics(
    df: DataFrame, **metric_exprs: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like ``materialize``, but also return the row count (``rows``) and the given metrics."""
    spark = df.sparkSession
    path = new_table_path(spark)
    metrics = write_with_metrics(
        df, lambda observed_df: observed_df.write.parquet(path), metric_exprs
    )
    return spark.read.schema(df.schema).parquet(path), metrics


def checkpoint(df: DataFrame) -> DataFrame:
    """Like ``materialize``, but preserve partitioning and row order."""
    spark = df.sparkSession
    checkpoint_dir = get_shared_folder(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return df.checkpoint()
