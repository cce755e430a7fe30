"""Queries that ingest logs from the log store into cleaned tables."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from flowguard.functions.arrival import EARLY, ON_TIME, arrival_route
from flowguard.functions.times import parse_iso_time
from flowguard.plans import backfill, importing, preparation
from flowguard.queries.common import (
    REFERENCE_TIME,
    SQL_REFERENCE_TIME,
    SQL_IS_COMPLETE,
    SQL_DISTINCT_DOCUMENTS,
    sql_iso_time,
    open_tracking_log,
)
from flowguard.schemas import CRITICAL_FIELDS, LOGGED_FIELDS
from flowguard.sources import log_store, records
from flowguard.sources.frames import (
    create_local_dataframe,
    require_columns,
    repartition_small_scan,
)
from flowguard.sources.inputs import read_checked_table, read_table
from flowguard.sources.scratch import new_folder
from flowguard.sources.tables import Table
from flowguard.sources.tracking import TrackingLog

_SUMMARY = (
    "doc_id",
    "index_name",
    "ts",
    "source_ip",
    "destination_ip",
    "destination_port",
)
_SCHEDULE = [
    datetime(2025, 6, 2, 0, 10, tzinfo=UTC) + timedelta(hours=12 * run)
    for run in range(7)
]
_STOPPED_RUN = 4
_RANGE = (datetime(2025, 6, 2, 12, tzinfo=UTC), datetime(2025, 6, 4, 12, tzinfo=UTC))

_SQL_SUMMARY = ", ".join(_SUMMARY)
_SQL_LIVE_DOCUMENTS = (
    f"(FROM {SQL_DISTINCT_DOCUMENTS} WHERE starts_with(index_name, 'logs-'))"
)
_SQL_WINDOWS = f"""(
    SELECT job_name, date_trunc('millisecond', max({sql_iso_time("last_run_time")})) AS mark,
           coalesce(mark, {SQL_REFERENCE_TIME} - INTERVAL 10 MINUTE) AS window_start,
           {SQL_REFERENCE_TIME} - INTERVAL 10 SECOND AS window_end
    FROM etl_tracking GROUP BY job_name)"""


def import_new_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the next incremental import and return its documents with the import window and next watermark."""
    work_dir = new_folder(spark, "import")
    logs = read_table(spark, data_dir, "flow_logs")
    batch = importing.import_new_logs(
        logs,
        open_tracking_log(spark, data_dir, work_dir),
        f"{work_dir}/hits",
        REFERENCE_TIME,
    )
    imported_logs = batch.read(spark) if batch else logs.limit(0)
    timestamps = (
        (batch.window.start, batch.window.end, batch.next_mark)
        if batch
        else (None, None, None)
    )
    named_timestamps = zip(
        ("window_start", "window_end", "next_mark"), timestamps, strict=True
    )
    return imported_logs.select(
        *_SUMMARY,
        *(lit(ts).cast("timestamp").alias(name) for name, ts in named_timestamps),
    )


IMPORT_NEW_LOGS_SQL = f"""
    WITH pull AS (
        SELECT coalesce(max(window_start), {SQL_REFERENCE_TIME} - INTERVAL 10 MINUTE) AS window_start,
               {SQL_REFERENCE_TIME} - INTERVAL 10 SECOND AS window_end
        FROM {_SQL_WINDOWS} WHERE job_name = 'log-import')
    SELECT {_SQL_SUMMARY}, window_start, window_end, date_trunc('millisecond', max(ts) OVER ()) AS next_mark
    FROM {_SQL_LIVE_DOCUMENTS} JOIN pull ON ts >= window_start AND ts < window_end"""


def import_time_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the validation set by importing the documents in each fixed 15-minute block."""
    output_dir = new_folder(spark, "time-blocks")
    logs = read_table(spark, data_dir, "flow_logs")
    blocks = read_table(spark, data_dir, "time_blocks")
    importing.import_time_blocks(logs, blocks, output_dir)
    return importing.read_time_blocks(spark, output_dir).select("block_id", *_SUMMARY)


IMPORT_TIME_BLOCKS_SQL = f"""
    SELECT block_id, {_SQL_SUMMARY}
    FROM {_SQL_LIVE_DOCUMENTS} JOIN time_blocks ON ts BETWEEN block_start AND block_start + INTERVAL 15 MINUTE"""


def import_schedule_with_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate seven imports into one store, twelve hours apart.

    The fourth run stops before committing its watermark and is retried.
    """
    work_dir = new_folder(spark, "import-schedule")
    logs = read_table(spark, data_dir, "flow_logs")
    tracking = TrackingLog(spark, f"{work_dir}/tracking")
    store = log_store.document_store(spark, f"{work_dir}/store")
    runs = []
    for run_number, run_time in enumerate(_SCHEDULE, start=1):
        if run_number == _STOPPED_RUN:
            importing.store_new_logs(logs, tracking, store, run_time)
        run = importing.merge_new_logs(logs, tracking, store, run_time)
        runs.append(
            (
                run_number,
                run.window.start,
                run.window.end,
                run.next_mark,
                run.fetched,
                run.added,
                run.stored,
            )
        )
    schema = """run_number int, window_start timestamp, window_end timestamp, next_mark timestamp,
        fetched bigint, added bigint, stored bigint"""
    return create_local_dataframe(spark, runs, schema)


IMPORT_SCHEDULE_WITH_RESTART_SQL = f"""
    WITH RECURSIVE runs(run_number, clock, window_start, next_mark) AS (
        SELECT 0, first_clock - INTERVAL 12 HOUR, first_clock, first_clock - INTERVAL 10 MINUTE
        FROM (SELECT TIMESTAMPTZ '{_SCHEDULE[0].isoformat()}' AS first_clock)
        UNION ALL
        SELECT run_number + 1, now, next_mark, coalesce((
            SELECT date_trunc('millisecond', max(ts)) FROM {_SQL_LIVE_DOCUMENTS}
            WHERE ingested_at <= now AND ts >= next_mark AND ts < now - INTERVAL 10 SECOND
        ), now - INTERVAL 10 SECOND)
        FROM (SELECT *, clock + INTERVAL 12 HOUR AS now FROM runs WHERE run_number < {len(_SCHEDULE)})),
    pulls AS (
        SELECT run_number, run_number = min(run_number) OVER (PARTITION BY doc_id) AS is_new
        FROM runs JOIN {_SQL_LIVE_DOCUMENTS}
          ON ingested_at <= clock AND ts >= window_start AND ts < clock - INTERVAL 10 SECOND)
    SELECT run_number, window_start, clock - INTERVAL 10 SECOND AS window_end, next_mark,
           count(is_new) AS fetched, count(*) FILTER (is_new) AS added,
           CAST(sum(count(*) FILTER (is_new)) OVER (ORDER BY run_number) AS BIGINT) AS stored
    FROM runs LEFT JOIN pulls USING (run_number) WHERE run_number > 0
    GROUP BY run_number, window_start, clock, next_mark"""


def late_log_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load on-time and early documents into a store, backfill late arrivals and report hourly counts."""
    work_dir = new_folder(spark, "backfill")
    logs = read_table(spark, data_dir, "flow_logs")
    store = log_store.document_store(spark, f"{work_dir}/store")
    backfill.insert_new_documents(
        logs.filter(arrival_route().isin(ON_TIME, EARLY)), store
    )
    return backfill.backfill(
        logs, store, Table(spark, f"{work_dir}/stale-minutes"), "late-logs"
    )


LATE_LOG_BACKFILL_SQL = f"""
    SELECT to_timestamp(floor(epoch(ts) / 3600) * 3600) AS hour_start,
           count(*) FILTER (NOT late) AS stored_before, count(*) FILTER (late) AS inserted,
           count(*) AS stored_after,
           count(DISTINCT (source_ip, date_trunc('minute', ts))) FILTER (late AND source_ip IS NOT NULL)
               AS stale_groups
    FROM (SELECT *, ingested_at > ts + INTERVAL 10 SECOND AS late FROM {SQL_DISTINCT_DOCUMENTS})
    WHERE ts IS NOT NULL GROUP BY ALL"""


def import_margin_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count late-arriving documents per feed at the import's arrival margin and at wider margins."""
    return backfill.count_late_documents_by_margin(
        read_table(spark, data_dir, "flow_logs")
    )


IMPORT_MARGIN_LOSSES_SQL = rf"""
    SELECT regexp_replace(index_name, '-\d{{4}}\.\d\d\.\d\d$', '') AS feed, margin_seconds,
           count(*) FILTER (ingested_at > ts + to_seconds(margin_seconds)) AS late_documents, count(*) AS documents,
           late_documents / documents AS late_share
    FROM (SELECT *, unnest([10, 60, 600, 3600]) AS margin_seconds FROM {SQL_DISTINCT_DOCUMENTS} WHERE ts IS NOT NULL)
    GROUP BY feed, margin_seconds"""


def import_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each import job's next window and the number of pending documents in it."""
    logs = read_table(spark, data_dir, "flow_logs")
    tracking = read_table(spark, data_dir, "etl_tracking")
    return importing.import_backlog(logs, tracking, REFERENCE_TIME)


IMPORT_BACKLOG_SQL = f"""
    SELECT job_name, window_start, window_end, mark IS NULL AS used_fallback,
           window_start >= window_end AS is_empty, count(doc_id) AS waiting
    FROM {_SQL_WINDOWS} LEFT JOIN {_SQL_LIVE_DOCUMENTS} ON ts >= window_start AND ts < window_end
    WHERE starts_with(job_name, 'log-import') GROUP BY ALL"""


def read_log_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the logs by index and day, then read a two-day range from indexes matching a wildcard pattern."""
    archive = log_store.archive_logs(
        read_table(spark, data_dir, "flow_logs"), new_folder(spark, "archive")
    )
    logs_in_range = log_store.select_range(
        archive.read(), log_store.DEFAULT_INDEX_PATTERN, *_RANGE
    )
    return logs_in_range.select(*_SUMMARY, "session_iflow_bytes", "message")


READ_LOG_RANGE_SQL = f"""
    SELECT {_SQL_SUMMARY}, session_iflow_bytes, message FROM flow_logs
    WHERE starts_with(index_name, 'logs-')
      AND ts >= TIMESTAMPTZ '{_RANGE[0].isoformat()}' AND ts < TIMESTAMPTZ '{_RANGE[1].isoformat()}'"""


def flow_records_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the logs as flat JSON records with dotted field names and read them back losslessly."""
    path = new_folder(spark, "records")
    columns = ["doc_id", *LOGGED_FIELDS]
    flows = repartition_small_scan(
        require_columns(
            read_checked_table(spark, data_dir, "flow_logs"), columns
        ).select(*columns)
    )
    records.write_records(flows, path)
    raw_records = records.read_raw_records(spark, path, flows.schema, required=columns)
    timestamp_cols = [col("ts").alias("ts_text"), parse_iso_time(col("ts")).alias("ts")]
    return raw_records.select("doc_id", *timestamp_cols, *LOGGED_FIELDS[1:])


FLOW_RECORDS_ROUNDTRIP_SQL = f"""
    SELECT doc_id, strftime(timezone('UTC', ts), '%Y-%m-%dT%H:%M:%S.%fZ') AS ts_text, {", ".join(LOGGED_FIELDS)}
    FROM flow_logs"""


def dedupe_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate documents and count how many times each was delivered."""
    deduplicated = preparation.deduplicate(
        read_table(spark, data_dir, "flow_logs"), new_folder(spark, "documents")
    )
    return deduplicated.select(*_SUMMARY, "deliveries")


DEDUPE_DOCUMENTS_SQL = (
    f"SELECT {_SQL_SUMMARY}, count(*) AS deliveries FROM flow_logs GROUP BY ALL"
)


def drop_incomplete_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine log rows that cannot be scored, and report each row's outcome and missing critical fields."""
    work_dir = new_folder(spark, "complete-flows")
    valid_table = Table(spark, f"{work_dir}/kept")
    quarantine_table = Table(spark, f"{work_dir}/dropped")
    preparation.quarantine_incomplete_flows(
        read_table(spark, data_dir, "flow_logs"), valid_table, quarantine_table
    )
    scorable = valid_table.read().selectExpr(
        "doc_id", "index_name", "'kept' AS outcome", "'' AS missing_fields"
    )
    return scorable.union(
        quarantine_table.read().selectExpr(
            "doc_id", "index_name", "'dropped'", "missing_fields"
        )
    )


DROP_INCOMPLETE_FLOWS_SQL = f"""
    SELECT doc_id, index_name, IF({SQL_IS_COMPLETE}, 'kept', 'dropped') AS outcome,
           concat_ws(',', {", ".join(f"IF({name} IS NULL, '{name}', NULL)" for name in CRITICAL_FIELDS)})
               AS missing_fields
    FROM flow_logs"""
