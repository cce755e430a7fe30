"""Approximate aggregations using mergeable, bounded-size sketches, for when exact results are too expensive."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    map_from_arrays,
    percentile_approx,
    when,
    xxhash64,
)

from flowguard.functions.times import utc_day
from flowguard.operators.allow_list import unpivot_fields
from flowguard.operators.distributions import unpivot_columns
from flowguard.operators.joins import Lookup

# A quantile's relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000

# 2**14 registers give a standard error of 0.8%; a sketch takes at most 8 KiB, and far less at low cardinality.
_HLL_PRECISION_BITS = 14

# A single task merges all partial sketches of a group, so cap the task count. Very large inputs get longer tasks.
_MAX_SKETCHES = 20_000


def find_heavy_hitters(flows: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find the ports and addresses in at least ``min_share`` of the flows; none below half that share is returned."""
    # The sketch's error is at most 3.5 / max_tracked of the rows, which at this size is under a tenth of min_share.
    max_tracked = math.ceil(40 / min_share)
    top_k = math.ceil(2 / min_share)
    top_per_field = (
        unpivot_fields(flows.coalesce(_MAX_SKETCHES))
        .groupBy("field_name")
        .agg(
            expr(f"approx_top_k(field_value, {top_k}, {max_tracked}) AS top"),
            expr("count(*) AS field_rows"),
        )
    )
    estimates = top_per_field.selectExpr(
        "field_name", "inline(top) AS (field_value, approx_flows)", "field_rows"
    )
    return estimates.filter(
        col("approx_flows") >= col("field_rows") * (0.75 * min_share)
    )


def compute_approx_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    group_cols: Sequence[str],
    percentiles: Sequence[int] = (25, 50, 75, 95, 99),
) -> DataFrame:
    """Compute approximate percentiles per group and column, with a rank error of at most 0.01%."""
    probabilities = [percentile / 100 for percentile in percentiles]
    summaries = (
        unpivot_columns(df.coalesce(_MAX_SKETCHES), columns, group_cols)
        .groupBy(*group_cols, "column_name")
        .agg(
            count("*").alias("value_count"),
            percentile_approx("value", probabilities, _QUANTILE_ACCURACY).alias(
                "estimates"
            ),
        )
    )
    by_percentile = explode(map_from_arrays(lit(list(percentiles)), "estimates"))
    estimates = summaries.select(
        "*", by_percentile.alias("percent_point", "approx_value")
    )
    return estimates.select(
        *group_cols, "column_name", "percent_point", "value_count", "approx_value"
    )


def compute_outlier_thresholds(
    scored: DataFrame, contamination: float = 0.01
) -> DataFrame:
    """Compute each scan day's threshold as the approximate ``contamination`` quantile of isolation forest scores."""
    scores = scored.select(utc_day("scan_time").alias("scan_day"), "isoforest_score")
    cutoff = percentile_approx("isoforest_score", contamination, _QUANTILE_ACCURACY)
    cutoffs = Lookup(
        scores.coalesce(_MAX_SKETCHES).groupBy("scan_day").agg(cutoff.alias("cutoff")),
        ["scan_day"],
    )
    return (
        cutoffs.attach(scores)
        .groupBy("scan_day")
        .agg(
            expr("count(*) AS records"),
            expr("max(cutoff) AS cutoff"),
            expr("count_if(isoforest_score < cutoff) AS below_cutoff"),
            expr("count_if(isoforest_score < 0) AS below_zero"),
        )
    )


def build_daily_fanout_sketches(flows: DataFrame) -> DataFrame:
    """Count flows and build HyperLogLog sketches of destination ports and addresses per source and UTC day."""
    # Hash the address first: the sketch ignores empty strings, which count as a regular address here.
    destination_hash = when(isnotnull("destination_ip"), xxhash64("destination_ip"))
    return (
        flows.filter("source_ip IS NOT NULL")
        .groupBy("source_ip", utc_day("ts").alias("log_day"))
        .agg(
            count("*").alias("flows"),
            hll_sketch_agg("destination_port", _HLL_PRECISION_BITS).alias("ports"),
            hll_sketch_agg(destination_hash, _HLL_PRECISION_BITS).alias("destinations"),
        )
    )


def merge_fanout_sketches(daily_sketches: DataFrame) -> DataFrame:
    """Merge daily sketches into each source's total flows and approximate distinct port and destination counts."""
    return daily_sketches.groupBy("source_ip").agg(
        F.sum("flows").alias("flows"),
        hll_sketch_estimate(hll_union_agg("ports")).alias("approx_ports"),
        hll_sketch_estimate(hll_union_agg("destinations")).alias("approx_destinations"),
    )
