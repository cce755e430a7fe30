"""Data quality checks and schema discovery for imported hit files, run before they are scanned."""

from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    isnotnull,
    isnull,
    lit,
    struct,
)
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    NumericType,
    TimestampNTZType,
    TimestampType,
)

from flowguard.clock import as_utc
from flowguard.functions import json_values
from flowguard.functions.times import format_iso_time
from flowguard.schemas import DOTTED_NAMES, NUMERIC_FIELDS
from flowguard.sources import hits
from flowguard.sources.frames import create_local_dataframe
from flowguard.sources.scratch import materialize_with_metrics


def inspect_entries(hit_files: DataFrame) -> DataFrame:
    """Return quality flags per entry, plus one row per file without entries. Unreadable files keep their ``body``."""
    normalized = hit_files.withColumn("text", json_values.with_short_numbers("body"))
    entries = hits.file_entries(normalized, "text").withColumn(
        "has_source", isnotnull("source")
    )
    checks = {
        "untimed": isnull(hits.typed_field("ts")),
        "mistyped": reduce(
            or_, (~json_values.is_integer(name) for name in NUMERIC_FIELDS)
        ),
    }
    return (
        hits.with_raw_fields(entries, ["ts", *NUMERIC_FIELDS])
        .withColumns(checks)
        .drop("ts", *NUMERIC_FIELDS)
    )


def summarize_findings(findings: DataFrame) -> DataFrame:
    """Return each file's status and entry counts: total, missing source, invalid timestamp or type, and duplicate."""
    file_stats = findings.groupBy(*hits.FILE_KEY).agg(
        expr("max(file_status) AS file_status"),
        expr("count(hit_position) AS entries"),
        expr("count(hit_position) - count_if(has_source) AS without_source"),
        expr("count_if(has_source AND untimed) AS bad_time"),
        expr("count_if(mistyped) AS wrong_type"),
    )
    # Every entry after a document's first is a duplicate, so counting first occurrences per file is enough.
    first_file = F.min(struct(*hits.FILE_KEY)).alias("file")
    first_occurrences = (
        findings.filter("hit_position IS NOT NULL")
        .groupBy("doc_id")
        .agg(first_file)
        .select("file.*")
    )
    new_doc_counts = first_occurrences.groupBy(*hits.FILE_KEY).agg(
        count("*").alias("debuts")
    )
    return file_stats.join(new_doc_counts, list(hits.FILE_KEY), "left").selectExpr(
        "* EXCEPT (debuts)", "entries - coalesce(debuts, 0) AS repeated"
    )


def coerce_numbers(hit_files: DataFrame) -> DataFrame:
    """Cast each hit's numeric fields to double. Missing or invalid values become 0 and are counted in ``defaulted``."""
    raw = hits.with_raw_fields(hits.raw_hits(hit_files), NUMERIC_FIELDS)
    return raw.withColumns(
        {name: json_values.as_number(name) for name in NUMERIC_FIELDS}
    ).selectExpr(
        *hits.FILE_KEY,
        "hit_position",
        *(f"coalesce({name}, 0D) AS {name}" for name in NUMERIC_FIELDS),
        f"{' + '.join(f'int({name} IS NULL)' for name in NUMERIC_FIELDS)} AS defaulted",
    )


def file_watermarks(hit_files: DataFrame, window_end: datetime) -> DataFrame:
    """Compute each readable file's watermark: its latest event time, falling back to the end of the pull window."""
    entries = hits.file_entries(hit_files).filter(
        ~col("file_status").isin(*hits.UNREADABLE_STATUSES)
    )
    event_times = hits.with_raw_fields(entries, ["ts"]).select(
        *hits.FILE_KEY, hits.typed_field("ts").alias("ts")
    )
    watermark = coalesce(F.max("ts"), lit(as_utc(window_end)))
    return event_times.groupBy(*hits.FILE_KEY).agg(
        expr("count(ts) AS timed_hits"),
        format_iso_time(watermark, fraction_digits=3).alias("next_mark"),
        expr("count(ts) = 0 AS used_fallback"),
    )


def discover_fields(hit_files: DataFrame) -> DataFrame:
    """List every field in the hits, including nested fields, with its observed JSON types and hit count.

    Hits are grouped by schema first, so only one hit per distinct schema needs to be flattened.
    """
    current_level = (
        hits.raw_hits(hit_files)
        .groupBy(expr("unhex(sha2(schema_of_variant(source), 256)) AS shape"))
        .agg(expr("count(*) AS hits"), expr("any_value(source) AS value"))
        .selectExpr("*", "string(NULL) AS path")
    )
    leaves_by_level, has_objects = [], True
    while has_objects:
        exploded = current_level.selectExpr(
            "shape",
            "hits",
            "path",
            "explode(cast(value AS map<string, variant>)) AS (key, value)",
        )
        with_paths = exploded.selectExpr(
            "shape", "hits", "concat_ws('.', path, key) AS path", "value"
        )
        fields, metrics = materialize_with_metrics(
            with_paths.withColumn("kind", json_values.json_kind("value")),
            objects=expr("count_if(kind = 'object')"),
        )
        leaves_by_level.append(
            fields.filter("kind NOT IN ('object', 'null')").drop("value")
        )
        current_level = fields.filter("kind = 'object'")
        has_objects = metrics["objects"] > 0

    field_name = expr(
        f"IF(path = '{DOTTED_NAMES['ts']}', 'ts', replace(path, '.', '_')) AS field_name"
    )
    grouped_fields = reduce(DataFrame.union, leaves_by_level).groupBy(
        "shape", "hits", field_name
    )
    json_kinds = ("array", "boolean", "number", "text")
    kind_flags = grouped_fields.agg(
        *(expr(f"bool_or(kind = '{kind}') AS is_{kind}") for kind in json_kinds)
    )
    kinds_sql = ", ".join(
        f"IF(bool_or(is_{kind}), '{kind}', NULL)" for kind in json_kinds
    )
    return kind_flags.groupBy("field_name").agg(
        expr(f"concat_ws(',', {kinds_sql}) AS log_kinds"),
        expr("sum(hits) AS hit_count"),
    )


def compare_field_sets(hit_files: DataFrame, corpus: DataFrame) -> DataFrame:
    """Compare the fields found in the hits with the schema of the training corpus."""
    columns = [(field.name, _column_kind(field.dataType)) for field in corpus.schema]
    corpus_fields = create_local_dataframe(
        corpus.sparkSession, columns, "field_name string, corpus_kind string"
    )
    return corpus_fields.join(
        discover_fields(hit_files), "field_name", "full"
    ).selectExpr(
        "field_name",
        """CASE WHEN hit_count IS NULL THEN 'corpus_only' WHEN corpus_kind IS NULL THEN 'logs_only'
                ELSE 'both' END AS presence""",
        "corpus_kind",
        "log_kinds",
        "coalesce(hit_count, 0) AS hit_count",
    )


def _column_kind(data_type: DataType) -> str:
    if isinstance(data_type, NumericType | BooleanType):
        return "number"
    return (
        "time"
        if isinstance(data_type, TimestampType | TimestampNTZType | DateType)
        else "text"
    )
