"""Reference time, input loaders and SQL fragments shared by the predefined queries."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from flowguard.operators.allow_list import AllowList
from flowguard.schemas import CRITICAL_FIELDS, NUMERIC_FIELDS
from flowguard.sources.hits import read_hit_files
from flowguard.sources.inputs import read_table, table_path
from flowguard.sources.tracking import TrackingLog

# Fixed run time passed to the scheduled jobs. The jobs themselves accept any clock.
REFERENCE_TIME = datetime(2025, 6, 5, tzinfo=UTC)


def load_allow_list(spark: SparkSession, data_dir: str) -> AllowList:
    """Load the allow list from ``data_dir``."""
    return AllowList(read_table(spark, data_dir, "allow_list"))


def load_hit_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the hit files from ``data_dir``."""
    return read_hit_files(spark, table_path(data_dir, "hit_files"))


def open_tracking_log(spark: SparkSession, data_dir: str, work_dir: str) -> TrackingLog:
    """Open a tracking log in ``work_dir``, seeded with the tracking history in ``data_dir``."""
    return TrackingLog(
        spark, f"{work_dir}/tracking", read_table(spark, data_dir, "etl_tracking")
    )


def sql_iso_time(text: str) -> str:
    """Return DuckDB SQL that parses a strict ISO 8601 string as a timestamp."""
    pattern = (
        r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,9})?(Z|[+-]\d\d:\d\d)?"
    )
    with_timezone = (
        rf"{text} || IF(regexp_matches({text}, '(Z|[+-]\d\d:\d\d)$'), '', 'Z')"
    )
    truncated = rf"regexp_replace({with_timezone}, '(\.\d{{6}})\d+', '\1')"
    return f"IF(regexp_full_match({text}, '{pattern}'), TRY_CAST({truncated} AS TIMESTAMPTZ), NULL)"


def sql_utc_day(timestamp: str) -> str:
    """Return DuckDB SQL for the UTC date of a timestamp."""
    return f"CAST(timezone('UTC', {timestamp}) AS DATE)"


def sql_is_allow_listed(field: str) -> str:
    """Return DuckDB SQL that checks whether a flow's field value is on the allow list."""
    entries = f"SELECT field_value FROM allow_list WHERE field_name = '{field}'"
    return f"coalesce(CAST({field} AS VARCHAR) IN ({entries}), false)"


def sql_ip_to_int(address: str) -> str:
    """Return DuckDB SQL that converts an IPv4 address to an integer, or null if it is invalid."""
    octet = r"(25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
    parts = " + ".join(
        f"TRY_CAST(split_part({address}, '.', {i}) AS BIGINT) * {256 ** (4 - i)}"
        for i in (1, 2, 3, 4)
    )
    return (
        rf"IF(regexp_full_match({address}, '{octet}(\.{octet}){{3}}'), {parts}, NULL)"
    )


def sql_unpivot_numeric_fields(table: str) -> str:
    """Return DuckDB SQL that unpivots the numeric fields into rows of ``ts``, ``column_name`` and ``value``."""
    return " UNION ALL ".join(
        f"SELECT ts, '{name}' AS column_name, CAST({name} AS BIGINT) AS value FROM {table}"
        for name in NUMERIC_FIELDS
    )


def sql_unpivot_allow_list_fields(table: str) -> str:
    """Return DuckDB SQL that unpivots the three allow-list fields into ``field_name`` and ``field_value``.

    The original columns are retained.
    """
    return " UNION ALL ".join(
        f"SELECT *, '{name}' AS field_name, CAST({name} AS VARCHAR) AS field_value FROM {table}"
        for name in ("destination_port", "source_ip", "destination_ip")
    )


def sql_minute_behaviour(flows: str, session_col: str = "session_id") -> str:
    """Return DuckDB SQL that computes behavioural features per source and minute."""
    return f"""
        SELECT source_ip, date_trunc('minute', ts) AS minute_start,
               count({session_col}) AS flow_count_per_minute,
               count(DISTINCT destination_port) AS unique_dst_ports,
               IF(count(destination_port) = 0, NULL, entropy(destination_port) * ln(2)) AS port_entropy
        FROM {flows} WHERE source_ip IS NOT NULL AND ts IS NOT NULL GROUP BY ALL"""


SQL_REFERENCE_TIME = f"TIMESTAMPTZ '{REFERENCE_TIME.isoformat()}'"
SQL_DISTINCT_DOCUMENTS = "(SELECT DISTINCT * FROM flow_logs)"
SQL_IS_COMPLETE = " AND ".join(f"{name} IS NOT NULL" for name in CRITICAL_FIELDS)
SQL_IS_ALLOW_LISTED = f"({sql_is_allow_listed('destination_port')} OR {sql_is_allow_listed('source_ip')} OR {sql_is_allow_listed('destination_ip')})"
SQL_HAS_MAJORITY_VOTE = "rf_pred + log_pred + gbt_pred >= 2"
SQL_IS_ANOMALY = f"({SQL_HAS_MAJORITY_VOTE} AND NOT {SQL_IS_ALLOW_LISTED})"
SQL_MODEL_SCORE = "(rf_score + log_score + gbt_score) / 3"
SQL_HAS_VERDICT = "coalesce(user_feedback IN ('correct', 'incorrect'), false)"
SQL_VERDICTS = f"(SELECT DISTINCT * FROM feedback_events WHERE {SQL_HAS_VERDICT} AND feedback_timestamp IS NOT NULL)"
