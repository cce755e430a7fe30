"""Sessionization of events into bursts separated by inactivity gaps."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, timestamp_micros, unix_micros, when

from flowguard.clock import micros_in
from flowguard.functions.times import floor_time
from flowguard.operators.joins import Lookup


def assign_bursts(
    events: DataFrame,
    keys: Sequence[str],
    gap: timedelta,
    time_col: str = "ts",
    min_events: int = 1,
) -> DataFrame:
    """Add ``burst_start``. Inactivity longer than ``gap`` starts a new burst; keys and timestamps must be non-null.

    Events are pre-aggregated into time buckets of width ``gap``, so a bucket never spans two bursts. Only buckets
    are sorted, so the cost per key scales with its time span rather than its event count. Bursts with fewer
    than ``min_events`` events are dropped. ``events`` is read more than once.
    """
    if gap <= timedelta(0):
        raise ValueError("the gap between bursts must be positive")
    bucketed_events = events.withColumn("_cell", floor_time(time_col, gap))
    event_micros = unix_micros(time_col)
    buckets = bucketed_events.groupBy(*keys, "_cell").agg(
        F.min(event_micros).alias("opened"),
        F.max(event_micros).alias("closed"),
        count("*").alias("events"),
    )

    key_window = Window.partitionBy(*keys).orderBy("_cell")
    is_within_gap = col("opened") - lag("closed").over(key_window) <= micros_in(gap)
    burst_starts = buckets.withColumn(
        "start", when(is_within_gap, None).otherwise(col("opened"))
    )
    bursts = burst_starts.withColumn(
        "burst_start", timestamp_micros(F.max("start").over(key_window))
    )
    burst_sizes = bursts.withColumn(
        "size", F.sum("events").over(Window.partitionBy(*keys, "burst_start"))
    )
    valid_bursts = burst_sizes.filter(col("size") >= min_events).select(
        *keys, "_cell", "burst_start"
    )
    return (
        Lookup(valid_bursts, [*keys, "_cell"])
        .attach(bucketed_events, "inner")
        .drop("_cell")
    )
