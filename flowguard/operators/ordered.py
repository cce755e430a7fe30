"""Exact running totals, ranks and quantiles that do not require a whole group to fit in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnotnull, lit, spark_partition_id

from flowguard.sources.scratch import materialize_with_metrics


def running_totals(
    frame: DataFrame,
    order: Column | str,
    amounts: Sequence[str],
    groups: Sequence[str] = (),
) -> DataFrame:
    """Add the inclusive cumulative sum ``<amount>_running`` and the group total ``<amount>_total`` for each amount.

    Group columns must be non-null, and ``order`` must be unique within a group. Rows are range-partitioned into
    slices; each slice is summed independently and offset by the total of the preceding slices.
    """
    partitioned = frame.repartitionByRange(*groups, order)
    # Range bounds are sampled, so the slices must be materialized to stay consistent across both reads.
    sliced, metrics = materialize_with_metrics(
        partitioned.withColumns({"_slice": spark_partition_id(), "_table": lit(0)}),
        last_slice=F.max("_slice"),
    )
    slice_window = Window.partitionBy(*groups, "_slice")
    if metrics["last_slice"]:
        with_offsets = sliced.join(
            _compute_slice_offsets(sliced, amounts, groups), [*groups, "_slice"]
        )
    else:
        totals = {f"{a}_total": F.sum(a).over(slice_window) for a in amounts}
        with_offsets = sliced.withColumns(
            {**{f"{a}_running": lit(0) for a in amounts}, **totals}
        )

    running_window = slice_window.orderBy(order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_sums = {
        f"{a}_running": col(f"{a}_running") + F.sum(a).over(running_window)
        for a in amounts
    }
    return with_offsets.withColumns(running_sums).drop("_slice", "_table")


def add_row_numbers(
    frame: DataFrame, order: Column | str, output_col: str
) -> DataFrame:
    """Add zero-based row numbers as ``output_col``, sorted by ``order``, which must be unique."""
    ranked = running_totals(frame.withColumn("_one", lit(1)), order, ["_one"])
    return ranked.selectExpr(*frame.columns, f"_one_running - 1 AS {output_col}")


def compute_exact_quantiles(
    frame: DataFrame,
    value_col: str,
    probabilities: Mapping[str, float],
    groups: Sequence[str] = (),
) -> DataFrame:
    """Compute ``value_count`` and the named quantiles per group, using linear interpolation and ignoring nulls."""
    frequencies = (
        frame.filter(isnotnull(value_col))
        .groupBy(*groups, value_col)
        .agg(count("*").alias("n"))
    )
    ranked = running_totals(frequencies, value_col, ["n"], groups)

    def value_at_sql(position: str) -> str:
        return f"max(IF({position} BETWEEN n_running - n AND n_running - 1, double({value_col}), NULL))"

    def quantile_sql(probability: float) -> str:
        position = f"{probability}D * (n_total - 1)"
        lower = value_at_sql(f"floor({position})")
        upper = value_at_sql(f"ceil({position})")
        return f"{lower} + ({upper} - {lower}) * max({position} % 1)"

    quantiles = (
        expr(f"{quantile_sql(probability)} AS {name}")
        for name, probability in probabilities.items()
    )
    return ranked.groupBy(*groups).agg(F.sum("n").alias("value_count"), *quantiles)


def get_top_n_per_group(
    frame: DataFrame, groups: Sequence[str], order: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a one-based row number in ``place``.

    Spark also applies the row number filter before the shuffle, so a large group is not sent to a single task.
    """
    row_number = F.row_number().over(Window.partitionBy(*groups).orderBy(*order))
    return frame.withColumn("place", row_number).filter(col("place") <= limit)


def _compute_slice_offsets(
    sliced: DataFrame, amounts: Sequence[str], groups: Sequence[str]
) -> DataFrame:
    """Compute the offset (the sum of the preceding slices) and the group total for each group and slice."""
    group_window = Window.partitionBy(*groups, "_table")
    running_window = group_window.orderBy("_slice")
    slice_sums = sliced.groupBy(*groups, "_table", "_slice").agg(
        *(F.sum(a).alias(a) for a in amounts)
    )
    return slice_sums.select(
        *groups,
        "_slice",
        *(
            (F.sum(a).over(running_window) - col(a)).alias(f"{a}_running")
            for a in amounts
        ),
        *(F.sum(a).over(group_window).alias(f"{a}_total") for a in amounts),
    )
