"""Small-file I/O and directory listings for any Hadoop-compatible file system."""

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession

from flowguard.errors import MissingInputError


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def resolve_local_path(spark: SparkSession, path: str) -> str | None:
    """Return the local file system path, or None if the path is on a non-local file system."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    uri = fs.makeQualified(hadoop_path).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def require_inputs(spark: SparkSession, *paths: str) -> None:
    """Check that all paths exist, raising ``MissingInputError`` with every missing path otherwise."""
    missing_paths = [path for path in paths if not exists(spark, path)]
    if missing_paths:
        raise MissingInputError(f"input not found: {', '.join(missing_paths)}")


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a directory's non-hidden entries, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def copy_folder(spark: SparkSession, folder: str, path: str) -> None:
    """Copy a directory of small files to ``path``, which must not already exist."""
    if exists(spark, path):
        raise FileExistsError(path)
    copy = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").copy
    delete_source = False
    if not copy(
        *resolve_hadoop_path(spark, folder),
        *resolve_hadoop_path(spark, path),
        delete_source,
        spark._jsc.hadoopConfiguration(),
    ):
        raise OSError(f"could not copy {folder} to {path}")


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read the contents of a small file as bytes."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file atomically, raising ``FileExistsError`` if it already exists."""
    temp_path = f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
    fs, hadoop_path = resolve_hadoop_path(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    publish_path(spark, temp_path, path)


def read_json(spark: SparkSession, path: str) -> Any:
    """Read and parse a small JSON file."""
    return json.loads(read_bytes(spark, path))


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    """Serialize a value to JSON and write it with the same guarantees as ``write_bytes``."""
    write_bytes(spark, path, json.dumps(content).encode())


def publish_path(spark: SparkSession, draft: str, path: str) -> None:
    """Rename a staged file or directory to its final path, which must not already exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path) or not fs.rename(
        resolve_hadoop_path(spark, draft)[1], hadoop_path
    ):
        raise FileExistsError(path)
