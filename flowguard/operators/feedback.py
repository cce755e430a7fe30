"""Validation, deduplication and labelling of analyst feedback events."""

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import expr, isnotnull, isnull, when

from flowguard.functions.verdicts import is_judged, verdict_label


def invalid_reason() -> Column:
    """Return the reason an event is not a valid verdict, or null if it is valid."""
    return when(~is_judged(), "not_a_verdict").when(
        isnull("feedback_timestamp"), "no_time"
    )


def invalid_events(events: DataFrame) -> DataFrame:
    """Return the events that are not valid verdicts, with a ``reason`` column."""
    return events.withColumn("reason", invalid_reason()).filter("reason IS NOT NULL")


def valid_events(events: DataFrame) -> DataFrame:
    """Return the events that have both a verdict and a timestamp."""
    return events.filter(is_judged() & isnotnull("feedback_timestamp"))


def get_latest_events(grouped_events: GroupedData, *aggregates: Column) -> DataFrame:
    """Return each group's latest event with its ``label`` and the given aggregates, breaking ties by highest ID."""
    latest_event = expr(
        "max(struct(feedback_timestamp, feedback_id, user_feedback)) AS newest"
    )
    aggregated = grouped_events.agg(latest_event, *aggregates)
    return aggregated.selectExpr("* EXCEPT (newest)", "newest.*").withColumn(
        "label", verdict_label()
    )


def get_latest_verdicts(events: DataFrame, *aggregates: Column) -> DataFrame:
    """Return each document's latest verdict, with the given aggregates computed over all its verdicts."""
    return get_latest_events(valid_events(events).groupBy("doc_id"), *aggregates)


def attach_feedback(logs: DataFrame, events: DataFrame) -> DataFrame:
    """Deduplicate logs by ``doc_id`` and join each document's latest verdict, ``label`` and ``verdict_count``."""
    verdicts = get_latest_verdicts(
        events, expr("count(DISTINCT feedback_id) AS verdict_count")
    )
    # Deduplicating on the join key lets the join reuse the same partitioning.
    joined = logs.dropDuplicates(["doc_id"]).join(
        verdicts.drop("feedback_id"), "doc_id", "left"
    )
    return joined.fillna({"verdict_count": 0})
