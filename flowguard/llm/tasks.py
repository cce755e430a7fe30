"""Helpers for running NumPy and Arrow code in Spark tasks on bounded chunks of text."""

import io
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator
from importlib import resources
from importlib.resources.abc import Traversable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from flowguard.llm.arrays import to_byte_rows, run_starts
from flowguard.llm.documents import expand_struct
from flowguard.sources import files
from flowguard.sources.scratch import new_folder

# Small enough for the arrays built from one chunk of text to fit in the CPU cache.
CHUNK_BYTES = 2**18

_contexts_with_library = weakref.WeakSet()


def chunk_slices(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> list[slice]:
    """Return contiguous row slices of roughly ``chunk_bytes`` each. A single text is never split."""
    if not len(texts):
        return []
    starts = run_starts(to_byte_rows(texts).offsets[:-1] // chunk_bytes).tolist()
    return [slice(start, end) for start, end in zip(starts, [*starts[1:], len(texts)])]


def chunk_batches(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into chunks with roughly ``chunk_bytes`` of ``text`` each."""
    return (
        batch[rows]
        for batch in batches
        for rows in chunk_slices(batch["text"], chunk_bytes)
    )


def coalesce_arrays(
    arrays: Iterable[np.ndarray], min_size: int
) -> Iterator[np.ndarray]:
    """Concatenate consecutive arrays into arrays of at least ``min_size`` values. The last may be smaller."""
    buffer, count = [], 0
    for array in arrays:
        buffer.append(array)
        count += len(array)
        if count >= min_size:
            combined = np.concatenate(buffer)
            buffer = []
            count = 0
            yield combined
    if count:
        yield np.concatenate(buffer)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with this library available on the workers."""
    _ship_library(df.sparkSession)
    return df.mapInArrow(
        lambda batches: func(_release_memory_per_batch(batches)), schema
    )


def map_groups(
    df: DataFrame, keys: list[str], func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Run ``applyInArrow`` with this library available on the workers. The caller must bound the group sizes."""
    _ship_library(df.sparkSession)
    return df.groupBy(*keys).applyInArrow(func, schema)


def with_computed_columns(
    df: DataFrame,
    input_col: Column,
    func: Callable[[pa.Array], dict[str, pa.Array | np.ndarray]],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns that ``func`` computes from a string or binary column. Only that column is sent to Python."""
    _ship_library(df.sparkSession)

    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in _release_memory_per_batch(batches):
            for rows in chunk_slices(values, chunk_bytes):
                yield pa.record_batch(func(values[rows])).to_struct_array()

    # Mark the UDF as nondeterministic so that a filter on its result does not evaluate it a second time.
    return expand_struct(df, arrow_udf(compute, schema).asNondeterministic()(input_col))


def _release_memory_per_batch[Batch](batches: Iterable[Batch]) -> Iterator[Batch]:
    """Release unused memory after each batch. Allocators would otherwise retain it, even while the worker is idle."""
    for batch in batches:
        yield batch
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()


def _ship_library(spark: SparkSession) -> None:
    """Make this library importable in Python workers that do not have it installed."""
    if spark.sparkContext in _contexts_with_library:
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, source in _iter_source_files(
            resources.files("flowguard"), "flowguard"
        ):
            archive.writestr(name, source)
    path = f"{new_folder(spark, 'library')}.zip"
    files.write_bytes(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)
    _contexts_with_library.add(spark.sparkContext)


def _iter_source_files(
    directory: Traversable, prefix: str
) -> Iterator[tuple[str, bytes]]:
    for entry in directory.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()
