"""Schema and distribution comparisons between two datasets, computed without sampling."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, expr, inline, lit
from pyspark.sql.types import IntegralType, NumericType

from flowguard.functions.times import utc_day
from flowguard.operators.joins import Lookup
from flowguard.operators.ordered import compute_exact_quantiles, running_totals
from flowguard.parallel import run_concurrently
from flowguard.sources.frames import create_local_dataframe
from flowguard.sources.scratch import materialize

_QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def unpivot_columns(
    frame: DataFrame, columns: Sequence[str], id_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` into ``column_name`` and ``value`` rows, dropping null values."""
    return frame.unpivot(
        list(id_columns), list(columns), "column_name", "value"
    ).filter("value IS NOT NULL")


def shared_numeric_columns(left: DataFrame, right: DataFrame) -> list[str]:
    """Return the names of the columns that are numeric in both DataFrames."""
    numeric_columns = [
        [f.name for f in df.schema if isinstance(f.dataType, NumericType)]
        for df in (left, right)
    ]
    return [name for name in numeric_columns[0] if name in numeric_columns[1]]


def compare_columns(corpus: DataFrame, logs: DataFrame) -> DataFrame:
    """Compare the two schemas, returning each column's ``presence`` and its type in each dataset."""
    corpus_types = dict(corpus.dtypes)
    log_types = dict(logs.dtypes)
    presence = {
        (True, True): "both",
        (True, False): "corpus_only",
        (False, True): "logs_only",
    }
    rows = [
        (
            name,
            presence[name in corpus_types, name in log_types],
            corpus_types.get(name),
            log_types.get(name),
        )
        for name in sorted(corpus_types | log_types)
    ]
    schema = "column_name string, presence string, corpus_type string, log_type string"
    return create_local_dataframe(corpus.sparkSession, rows, schema)


def describe(frame: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute counts, mean, sample standard deviation, min, max and exact quartiles for each column."""
    stats_sql = ", ".join(
        f"""struct('{name}' AS column_name, count({name}) AS value_count, count_if({name} IS NULL) AS null_count,
                   avg(double({name})) AS mean_value, stddev_samp({name}) AS std_value,
                   double(min({name})) AS min_value, double(max({name})) AS max_value)"""
        for name in columns
    )
    stats = frame.agg(expr(f"array({stats_sql}) AS moments")).select(inline("moments"))
    quartiles = compute_exact_quantiles(
        unpivot_columns(frame, columns), "value", _QUARTILES, ["column_name"]
    )
    summary = stats.join(quartiles.drop("value_count"), "column_name", "left")
    return summary.select(*stats.columns[:-1], *_QUARTILES, "max_value")


def histograms(frame: DataFrame, columns: Sequence[str], bins: int = 50) -> DataFrame:
    """Compute an equal-width histogram between each column's min and max, including empty bins."""
    values = unpivot_columns(frame, columns)
    bounds = values.groupBy("column_name").agg(
        expr("min(value) AS low"), expr("max(value) AS high")
    )
    # One row per column, so it is safe to collect and to broadcast.
    ranges = create_local_dataframe(frame.sparkSession, bounds.collect(), bounds.schema)

    if isinstance(values.schema["value"].dataType, IntegralType):
        # Integer division bins boundary values exactly. Fall back to decimals on 64-bit overflow.
        bigint_sql = f"try_multiply(try_subtract(bigint(value), low), {bins}) DIV try_subtract(bigint(high), low)"
        decimal_sql = f"(cast(value AS decimal(20)) - low) * {bins} DIV (cast(high AS decimal(20)) - low)"
        bin_index_sql = f"coalesce({bigint_sql}, {decimal_sql})"
    else:
        bin_index_sql = f"floor({bins} * (value - low) / (high - low))"
    bin_number = expr(
        f"IF(low = high, 0, int(least({bin_index_sql}, {bins - 1}))) AS bin_number"
    )
    counts = (
        values.join(broadcast(ranges), "column_name")
        .groupBy("column_name", bin_number)
        .agg(count("*").alias("value_count"))
    )

    all_bins = ranges.selectExpr(
        "*", f"explode(sequence(0, IF(low = high, 0, {bins - 1}))) AS bin_number"
    )
    return all_bins.join(counts, ["column_name", "bin_number"], "left").selectExpr(
        "column_name",
        "bin_number",
        f"low + bin_number * (double(high) - low) / {bins} AS bin_start",
        f"(double(high) - low) / {bins} AS bin_width",
        "coalesce(value_count, 0) AS value_count",
    )


def daily_ks_distance(
    corpus: DataFrame, logs: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov distance between the corpus and each UTC day of logs, per column.

    A day's empirical CDF only changes at that day's values, so the maximum difference occurs at or just before
    one of them. The corpus CDF is therefore computed once and joined on those values, not replicated per day.
    """
    dated_logs = logs.filter("ts IS NOT NULL").withColumn("log_day", utc_day("ts"))
    keys = ["column_name", "value"]
    daily_counts = materialize(
        unpivot_columns(dated_logs, columns, ["log_day"])
        .groupBy("log_day", *keys)
        .agg(count("*").alias("log"))
    )
    corpus_values = unpivot_columns(corpus, columns).withColumn("corpus", lit(1))
    all_values = corpus_values.unionByName(
        daily_counts.select(*keys, lit(0).alias("corpus"))
    )
    corpus_counts = all_values.groupBy(*keys).agg(F.sum("corpus").alias("corpus"))

    corpus_cdf, daily_cdfs = run_concurrently(
        logs.sparkSession,
        partial(running_totals, corpus_counts, "value", ["corpus"], ["column_name"]),
        partial(
            running_totals, daily_counts, "value", ["log"], ["log_day", "column_name"]
        ),
    )
    diff_at_value = "abs(corpus_running / corpus_total - log_running / log_total)"
    diff_before_value = "abs((corpus_running - corpus) / corpus_total - (log_running - log) / log_total)"
    return (
        daily_cdfs.join(corpus_cdf.filter("corpus_total > 0"), keys)
        .groupBy("log_day", "column_name")
        .agg(
            expr("max(corpus_total) AS corpus_values"),
            expr("max(log_total) AS log_values"),
            expr(f"max(greatest({diff_at_value}, {diff_before_value})) AS ks_distance"),
        )
    )


def daily_category_shift(
    corpus: DataFrame, logs: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Compute the total variation distance between the corpus and each UTC day of logs, per categorical column.

    The distance is one minus the overlap of the two distributions, so only values present that day are needed.
    ``unseen_share`` is the fraction of the day's values that never occur in the corpus.
    """
    dated = logs.filter("ts IS NOT NULL").withColumn("log_day", utc_day("ts"))
    corpus_shares, daily_shares = run_concurrently(
        logs.sparkSession,
        partial(_value_shares, corpus, columns),
        partial(_value_shares, dated, columns, ["log_day"]),
    )
    corpus_shares = corpus_shares.selectExpr(
        "column_name", "value", "share AS corpus_share"
    )
    return (
        daily_shares.join(corpus_shares, ["column_name", "value"], "left")
        .groupBy("log_day", "column_name")
        .agg(
            expr("sum(count) AS log_values"),
            expr("count(*) AS distinct_values"),
            expr(
                "sum(IF(corpus_share IS NULL, count, 0)) / sum(count) AS unseen_share"
            ),
            expr("sum(greatest(share - coalesce(corpus_share, 0), 0)) AS distance"),
        )
    )


def _value_shares(
    frame: DataFrame, columns: Sequence[str], groups: Sequence[str] = ()
) -> DataFrame:
    """Compute each value's ``count`` and relative frequency (``share``) per group and column."""
    keys = [*groups, "column_name"]
    counts = materialize(
        unpivot_columns(frame, columns, groups).groupBy(*keys, "value").count()
    )
    totals = Lookup(counts.groupBy(*keys).agg(F.sum("count").alias("total")), keys)
    return totals.attach(counts).withColumn("share", expr("count / total"))
