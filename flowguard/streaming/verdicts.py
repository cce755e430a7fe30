"""Maintain the latest verdict for each document from a stream of analyst feedback events."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, expr

from flowguard.functions.verdicts import is_confirmed, is_false_alarm
from flowguard.operators.feedback import invalid_reason, get_latest_events
from flowguard.parallel import run_concurrently
from flowguard.schemas import TABLE_SCHEMAS
from flowguard.sources.frames import to_struct_type
from flowguard.sources.tables import KeyedTable
from flowguard.streaming.jobs import (
    OrderIndependentStreamJob,
    MicroBatch,
    StreamFolders,
)

_VERDICT_SCHEMA = """doc_id string, feedback_id bigint, user_feedback string, feedback_timestamp timestamp,
    first_verdict_at timestamp, label int, was_disputed boolean"""
_INVALID_SCHEMA = f"{TABLE_SCHEMAS['feedback_events']}, reason string"


class VerdictStream(OrderIndependentStreamJob):
    """Upserts ``verdicts`` by document and quarantines events that fail validation in ``invalid``.

    Late events are never dropped, so the state holds one small row per reviewed document and never expires. In
    exchange, a micro-batch updates only its own documents, regardless of the size of the verdict table.
    """

    source_schema = TABLE_SCHEMAS["feedback_events"]
    output_mode = "update"

    def __init__(self, spark: SparkSession, folders: StreamFolders):
        super().__init__(spark, folders)
        self.verdicts = KeyedTable(
            spark, f"{folders.output}/verdicts", ["doc_id"], _VERDICT_SCHEMA
        )
        self.invalid = KeyedTable(
            spark, f"{folders.output}/invalid", ["feedback_id"], _INVALID_SCHEMA
        )

    def stream(self, source_df: DataFrame) -> DataFrame:
        # Aggregate valid events to one row per document; this grouping key keeps each invalid event in its own row.
        invalid_id = expr("IF(reason IS NULL, NULL, feedback_id) AS invalid_id")
        return get_latest_events(
            source_df.withColumn("reason", invalid_reason()).groupBy(
                "doc_id", "reason", invalid_id
            ),
            F.min("feedback_timestamp").alias("first_verdict_at"),
            (bool_or(is_confirmed()) & bool_or(is_false_alarm())).alias("was_disputed"),
        )

    def write(self, batch: MicroBatch) -> None:
        verdicts_df = batch.rows.filter("reason IS NULL").to(
            to_struct_type(_VERDICT_SCHEMA)
        )
        invalid_df = batch.rows.filter("reason IS NOT NULL").to(
            to_struct_type(_INVALID_SCHEMA)
        )
        run_concurrently(
            self.spark,
            partial(self.invalid.upsert, invalid_df, batch.name),
            partial(self.verdicts.upsert, verdicts_df, batch.name),
        )
