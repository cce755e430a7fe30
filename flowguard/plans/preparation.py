"""Jobs that turn raw logs and hit files into clean, reusable tables."""

import logging
from functools import partial

from pyspark.sql import DataFrame

from flowguard.operators import hit_checks, sketches, traffic
from flowguard.operators.cleaning import (
    count_deliveries,
    deduplicate_documents,
    all_not_null,
    missing_fields,
    null_counts,
)
from flowguard.operators.encoding import FEATURE_NAMES, feature_matrix
from flowguard.parallel import run_concurrently
from flowguard.schemas import LOGGED_FIELDS
from flowguard.sources import hits
from flowguard.sources.log_store import with_event_day
from flowguard.sources.scratch import materialize, scratch_scope
from flowguard.sources.tables import Table

logger = logging.getLogger(__name__)


def flatten_hit_files(hit_files: DataFrame, output_dir: str) -> DataFrame:
    """Write all hits to a flat table partitioned by event day, quarantine unreadable files, and return the table."""
    spark = hit_files.sparkSession
    flows_table = Table(spark, f"{output_dir}/flows", partition_by=["event_day"])
    with scratch_scope(spark):
        contents = materialize(hits.file_contents(hit_files))
        run_concurrently(
            spark,
            partial(flows_table.replace, with_event_day(hits.hits_in(contents))),
            partial(
                Table(spark, f"{output_dir}/unreadable").replace,
                hits.unreadable_files_in(contents),
            ),
        )
    return flows_table.read().drop("event_day")


def audit_hit_files(hit_files: DataFrame, output_dir: str) -> DataFrame:
    """Write audit findings for every file, quarantine unreadable files, and return the findings."""
    spark = hit_files.sparkSession
    audit_table = Table(spark, f"{output_dir}/audit")
    quarantine_table = Table(spark, f"{output_dir}/quarantine")
    with scratch_scope(spark):
        findings = materialize(hit_checks.inspect_entries(hit_files))
        run_concurrently(
            spark,
            partial(audit_table.replace, hit_checks.summarize_findings(findings)),
            partial(quarantine_table.replace, hits.unreadable_files_in(findings)),
        )
    return audit_table.read()


def deduplicate(logs: DataFrame, output_dir: str) -> DataFrame:
    """Write deduplicated documents with all their columns and a ``deliveries`` count, and return the table."""
    output_table = Table(logs.sparkSession, output_dir)
    output_table.replace(count_deliveries(logs))
    return output_table.read()


def quarantine_incomplete_flows(
    flows: DataFrame, valid_table: Table, quarantine_table: Table
) -> dict[str, int]:
    """Write the scorable flows and quarantine the rest with their ``missing_fields``.

    Returns the ``loaded`` and ``kept`` row counts and the null count of each critical field.
    """
    valid_commit, quarantine_commit = run_concurrently(
        flows.sparkSession,
        partial(valid_table.replace, flows.filter(all_not_null())),
        partial(
            quarantine_table.replace,
            flows.filter(~all_not_null()).withColumn(
                "missing_fields", missing_fields()
            ),
        ),
    )
    null_totals = (
        quarantine_table.read()
        .agg(*(count.alias(name) for name, count in null_counts().items()))
        .first()
    )
    counts = {
        "loaded": valid_commit.info["rows"] + quarantine_commit.info["rows"],
        "kept": valid_commit.info["rows"],
    }
    logger.info("rows %s; missing values %s", counts, null_totals.asDict())
    return {**counts, **null_totals.asDict()}


def materialize_distinct_documents(logs: DataFrame) -> DataFrame:
    """Materialize deduplicated document IDs and logged fields in a scratch table for reuse in feature engineering."""
    return materialize(deduplicate_documents(logs, *LOGGED_FIELDS))


def write_feature_matrix(logs: DataFrame, output_dir: str) -> DataFrame:
    """Write the feature matrix with the ordered feature names in its schema metadata, and return the table."""
    matrix_table = Table(logs.sparkSession, output_dir)
    with scratch_scope(logs.sparkSession):
        vectors = feature_matrix(materialize_distinct_documents(logs)).select(
            "doc_id", "features"
        )
        matrix_table.replace(
            vectors.withMetadata("features", {"feature_names": list(FEATURE_NAMES)})
        )
    return matrix_table.read()


def update_host_profiles(logs: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite host profile partitions only for the days present in the logs, and return the table."""
    profiles_table = Table(logs.sparkSession, output_dir, partition_by=["log_day"])
    profiles_table.replace_partitions(traffic.build_host_profiles(logs))
    return profiles_table.read()


def update_fanout_sketches(logs: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite fan-out sketch partitions only for the days present in the logs, and return the table."""
    sketches_table = Table(logs.sparkSession, output_dir, partition_by=["log_day"])
    sketches_table.replace_partitions(sketches.build_daily_fanout_sketches(logs))
    return sketches_table.read()
