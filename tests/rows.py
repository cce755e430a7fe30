"""Builders for small test inputs. All addresses, messages and feedback in the tests are synthetic."""

from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from flowguard.models.classifiers import TrainingSettings
from flowguard.schemas import TABLE_SCHEMAS
from flowguard.sources.inputs import table_path

BASE_TIME = datetime(2025, 6, 3, 12, tzinfo=UTC)
SMALL_MODEL_SETTINGS = TrainingSettings(
    forest_trees=10,
    forest_depth=5,
    logistic_iterations=10,
    boosted_trees=3,
    boosted_depth=3,
)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}


def timestamp_at(seconds: float) -> datetime:
    """Return ``BASE_TIME`` offset by the given number of seconds."""
    return BASE_TIME + timedelta(seconds=seconds)


def make_flow(doc_id: str = "doc", **overrides) -> dict:
    """Build a fully populated log row that was ingested on time, with optional field overrides."""
    ts = overrides.get("ts", BASE_TIME)
    return {
        "doc_id": doc_id,
        "index_name": "logs-router",
        "ingested_at": (ts or BASE_TIME) + timedelta(seconds=1),
        "ts": ts,
        "source_ip": "10.0.0.1",
        "destination_ip": "10.0.1.1",
        "source_port": 50000,
        "destination_port": 8080,
        "network_transport": "tcp",
        "session_iflow_bytes": 900,
        "session_iflow_pkts": 8,
        "event_action": "flow_open",
        "flow_duration": 40,
        "tcp_flags": "ACK",
        "agent_version": "1.0",
        "fleet_action_type": "IDLE",
        "message": "ok",
        "session_id": 1,
        **overrides,
    }


def make_scored_flow(doc_id: str = "doc", votes: int = 3, **overrides) -> dict:
    """Build a scored flow for which ``votes`` classifiers predict an anomaly."""
    predictions = {}
    for i, classifier in enumerate(("rf", "log", "gbt")):
        predictions |= {
            f"{classifier}_pred": int(i < votes),
            f"{classifier}_score": 0.9 if i < votes else 0.1,
        }
    return make_flow(
        doc_id,
        **{
            "scan_time": timestamp_at(3600),
            "isoforest_score": 0.1,
            **predictions,
            **overrides,
        },
    )


def make_arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with the named table's schema. Extra keys are ignored and missing keys become null."""
    columns = (column.split() for column in TABLE_SCHEMAS[table_name].split(","))
    return pa.Table.from_pylist(
        list(rows),
        pa.schema([(column, _ARROW_TYPES[data_type]) for column, data_type in columns]),
    )


def make_dataframe(
    spark: SparkSession, table_name: str, rows: Iterable[dict]
) -> DataFrame:
    """Build a DataFrame with the named table's schema using ``make_arrow_table``."""
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def write_tables(data_dir: Path, **tables: Iterable[dict]) -> str:
    """Write each table as Parquet and return the data directory."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for table_name, rows in tables.items():
        pq.write_table(
            make_arrow_table(table_name, rows), table_path(str(data_dir), table_name)
        )
    return str(data_dir)


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read a table from the data directory as a list of dicts."""
    return pq.read_table(table_path(data_dir, table_name)).to_pylist()


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect a DataFrame as a list of dicts with timezone-aware timestamps."""
    return df.toArrow().to_pylist()


def values(df: DataFrame, *columns: str) -> list:
    """Collect values for one column or tuples for multiple columns, sorted with nulls first."""
    rows = [tuple(row.values()) for row in collect_dicts(df.select(*columns))]
    rows.sort(key=lambda row: [(value is not None, value) for value in row])
    return rows if len(columns) > 1 else [row[0] for row in rows]
