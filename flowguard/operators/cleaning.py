"""Deduplication, null handling and default values."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, count, expr, inline, try_divide

from flowguard.schemas import CRITICAL_FIELDS

UNKNOWN = "unknown"


def deduplicate_documents(logs: DataFrame, *columns: str) -> DataFrame:
    """Return one row per document with ``doc_id`` and the given columns, or all columns if none are given.

    Duplicate deliveries of a document are identical in every column, so ``distinct`` is sufficient.
    """
    return (logs.select("doc_id", *columns) if columns else logs).distinct()


def count_deliveries(logs: DataFrame) -> DataFrame:
    """Deduplicate documents and add each one's occurrence count as ``deliveries``."""
    return logs.groupBy(*logs.columns).agg(count("*").alias("deliveries"))


def all_not_null(fields: Iterable[str] = CRITICAL_FIELDS) -> Column:
    """Return a predicate that is true when all fields are non-null."""
    return expr(" AND ".join(f"{name} IS NOT NULL" for name in fields))


def missing_fields(fields: Iterable[str] = CRITICAL_FIELDS) -> Column:
    """Return a column with the comma-separated names of the null fields."""
    name_exprs = ", ".join(f"IF({name} IS NULL, '{name}', NULL)" for name in fields)
    return expr(f"concat_ws(',', {name_exprs})")


def null_counts(fields: Iterable[str] = CRITICAL_FIELDS) -> dict[str, Column]:
    """Return a null count aggregate expression for each field."""
    return {name: expr(f"count_if({name} IS NULL)") for name in fields}


def null_profile(
    df: DataFrame, fields: Sequence[str], group_columns: Sequence[str] = ()
) -> DataFrame:
    """Compute the null count and null rate, with one row per group and field."""
    struct_exprs = ", ".join(
        f"struct('{name}' AS column_name, count(*) AS row_count, count_if({name} IS NULL) AS null_count)"
        for name in fields
    )
    counts = df.groupBy(*group_columns).agg(expr(f"array({struct_exprs}) AS fields"))
    profile = counts.select(*group_columns, inline("fields"))
    return profile.withColumn("null_share", try_divide("null_count", "row_count"))


def with_defaults(df: DataFrame, defaults: Mapping[str, Column]) -> DataFrame:
    """Fill nulls in each named column with its default, adding any columns that are missing."""
    existing_columns = set(df.columns)
    return df.withColumns(
        {
            name: coalesce(name, default) if name in existing_columns else default
            for name, default in defaults.items()
        }
    )


def fill_unknown(df: DataFrame) -> DataFrame:
    """Fill nulls in string columns with ``unknown``. Columns of other types are unchanged."""
    return df.fillna(UNKNOWN)
