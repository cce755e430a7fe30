"""Backfill of a document store with late-arriving logs that the incremental import missed."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    regexp_replace,
    struct,
)

from flowguard.clock import ARRIVAL_MARGIN, micros_in
from flowguard.functions.arrival import arrival_delay
from flowguard.functions.times import utc_hour, utc_minute
from flowguard.operators.cleaning import deduplicate_documents
from flowguard.sources.commits import Commit
from flowguard.sources.log_store import with_event_day
from flowguard.sources.tables import Table

CANDIDATE_MARGINS = (
    ARRIVAL_MARGIN,
    timedelta(minutes=1),
    timedelta(minutes=10),
    timedelta(hours=1),
)


def insert_new_documents(
    logs: DataFrame, store: Table, run_name: str | None = None
) -> Commit:
    """Insert timestamped documents that are missing from the store, leaving existing documents unchanged."""
    valid_logs = with_event_day(logs.filter("ts IS NOT NULL"))
    return store.insert_missing(valid_logs, ["doc_id"], "ts", run_name, has_copies=True)


def backfill(
    logs: DataFrame, store: Table, stale_minutes: Table, run_name: str
) -> DataFrame:
    """Insert missing documents and record the (source, minute) groups whose features become stale.

    Returns counts per event hour of documents stored before, inserted and stored after, and of stale groups.
    Idempotent per ``run_name``: a rerun resumes an interrupted run and is otherwise a no-op.
    """
    inserted = store.rows_of(insert_new_documents(logs, store, run_name))
    groups = inserted.filter("source_ip IS NOT NULL").select(
        "source_ip", utc_minute("ts").alias("minute_start")
    )
    stale_groups = stale_minutes.rows_of(
        stale_minutes.append(groups.distinct(), run_name)
    )

    tagged_rows = (
        store.read()
        .select(utc_hour("ts").alias("hour_start"), lit("stored").alias("kind"))
        .union(inserted.select(utc_hour("ts"), lit("inserted")))
        .union(stale_groups.select(utc_hour("minute_start"), lit("stale")))
    )
    return tagged_rows.groupBy("hour_start").agg(
        expr(
            "count_if(kind = 'stored') - count_if(kind = 'inserted') AS stored_before"
        ),
        expr("count_if(kind = 'inserted') AS inserted"),
        expr("count_if(kind = 'stored') AS stored_after"),
        expr("count_if(kind = 'stale') AS stale_groups"),
    )


def count_late_documents_by_margin(
    logs: DataFrame, margins: Sequence[timedelta] = CANDIDATE_MARGINS
) -> DataFrame:
    """Count, per feed and margin, the documents an import may miss because their arrival delay exceeds the margin.

    A feed is an index name without its date suffix. A wider margin misses fewer documents but delays every alert.
    """
    feed = regexp_replace("index_name", r"-[0-9]{4}\.[0-9]{2}\.[0-9]{2}\z", "").alias(
        "feed"
    )
    delays = deduplicate_documents(
        logs.filter("ts IS NOT NULL").withColumn("delay", arrival_delay()),
        "index_name",
        "delay",
    )
    late_counts = (
        struct(
            lit(margin // timedelta(seconds=1)).alias("margin_seconds"),
            count_if(col("delay") > micros_in(margin)).alias("late_documents"),
        )
        for margin in margins
    )
    by_feed = delays.groupBy(feed).agg(
        count("*").alias("documents"), array(*late_counts).alias("margins")
    )
    by_margin = by_feed.select("feed", inline("margins"), "documents")
    return by_margin.withColumn("late_share", expr("late_documents / documents"))
