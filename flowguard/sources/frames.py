"""Helpers for creating, validating, writing and repartitioning DataFrames."""

import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from flowguard.errors import MissingColumnsError

_ROWS_PER_TASK = 250_000


def to_struct_type(schema: StructType | str) -> StructType:
    """Return the schema as a ``StructType``, parsing it if it is a DDL string."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame. Arrow embeds the rows in the query plan, so reading them needs no Python worker."""
    struct_type = to_struct_type(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def require_columns(
    df: DataFrame, required: Iterable[str], input_name: str = "the input"
) -> DataFrame:
    """Return the DataFrame unchanged, or raise ``MissingColumnsError`` listing the missing required columns."""
    existing_columns = set(df.columns)
    missing_columns = [name for name in required if name not in existing_columns]
    if missing_columns:
        raise MissingColumnsError(input_name, missing_columns)
    return df


def write_with_metrics(
    df: DataFrame,
    write_fn: Callable[[DataFrame], None],
    metric_exprs: Mapping[str, Column] | None = None,
) -> dict[str, Any]:
    """Run a write and return its row count (``rows``) and the given metrics without a second pass over the data."""
    observation = Observation()
    agg_exprs = {"rows": count(lit(1)), **(metric_exprs or {})}
    write_fn(
        df.observe(observation, *(expr.alias(name) for name, expr in agg_exprs.items()))
    )
    return observation.get


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan of a few small files, which may have fewer row groups than there are cores.

    Use this before expensive per-row work. Larger inputs are returned unchanged to avoid a shuffle.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    is_small = (
        df.rdd.getNumPartitions() <= parallelism and len(df.inputFiles()) < parallelism
    )
    return df.repartition(parallelism) if is_small else df


def repartition_by_key(df: DataFrame, key: str, rows: int) -> DataFrame:
    """Repartition by a nearly unique key, scaling the partition count with the estimated number of ``rows``.

    Map-side aggregation on such a key would barely reduce the data and would hold a whole input split in memory.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(
        parallelism * max(math.ceil(rows / (parallelism * _ROWS_PER_TASK)), 1), key
    )
