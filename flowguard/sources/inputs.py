"""Readers for job input tables."""

from pyspark.sql import DataFrame, SparkSession

from flowguard.errors import MissingInputError
from flowguard.schemas import TABLE_SCHEMAS
from flowguard.sources import files
from flowguard.sources.commits import FOLDER_COLUMN
from flowguard.sources.records import build_schema_with_aliases, normalize_flows
from flowguard.sources.tables import Table


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of the named table in a data directory."""
    return f"{data_dir.rstrip('/')}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a known table from a data directory using its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def read_checked_table(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    """Like ``read_table``, but omit missing columns instead of null-filling them, so jobs can report them."""
    stored_columns = set(open_input(spark, table_path(data_dir, table_name)).columns)
    df = read_table(spark, data_dir, table_name)
    return df.select(*(column for column in df.columns if column in stored_columns))


def has_input(spark: SparkSession, path: str) -> bool:
    """Return whether input exists at the path. A table whose first write never committed counts as missing."""
    if Table(spark, path).exists():
        return True
    return files.exists(spark, path) and not any(
        name.startswith(f"{FOLDER_COLUMN}=") for name in files.list_names(spark, path)
    )


def open_input(
    spark: SparkSession,
    path: str,
    schema: str | None = None,
    json_schema: str | None = None,
) -> DataFrame:
    """Read the input at the path, detecting its format and defaulting to its stored columns.

    Supports tables committed by a job, ``.json`` files with a single array of records, ``.jsonl`` files with
    one record per line, and otherwise plain Parquet. Plain files are read with ``schema`` if provided. For JSON,
    ``json_schema`` takes precedence; passing either avoids an extra pass for schema inference.
    """
    if not has_input(spark, path):
        raise MissingInputError(f"input not found: {path}")
    if path.endswith((".json", ".jsonl")):
        reader = spark.read.options(multiLine=path.endswith(".json"), mode="FAILFAST")
        ddl = json_schema or schema
        return (
            normalize_flows(reader.json(path, build_schema_with_aliases(ddl)))
            if ddl
            else reader.json(path)
        )
    table = Table(spark, path)
    if table.exists():
        return table.read()
    return (spark.read.schema(schema) if schema else spark.read).parquet(path)
