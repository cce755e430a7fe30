"""Reports on published anomalies and analyst feedback."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, expr

from flowguard.functions.times import utc_day
from flowguard.functions.verdicts import is_confirmed, is_false_alarm, is_judged
from flowguard.operators.ordered import running_totals, get_top_n_per_group


def build_review_queue(anomalies: DataFrame, daily_limit: int = 20) -> DataFrame:
    """Return each day's highest-scoring anomalies without a verdict, at most one per source."""
    display_struct = (
        "struct(doc_id, source_ip, destination_ip, destination_port, model_score)"
    )
    top_per_source = (
        anomalies.filter(~is_judged())
        .groupBy(utc_day("batch_timestamp").alias("batch_day"), "source_ip")
        .agg(
            expr(f"min_by({display_struct}, struct(0D - model_score, doc_id)) AS best"),
            expr("count(*) AS open"),
        )
        .selectExpr("batch_day", "best.*", "open AS open_from_source")
    )
    queue = get_top_n_per_group(
        top_per_source, ["batch_day"], [desc("model_score"), "doc_id"], daily_limit
    )
    return queue.select("batch_day", "place", *top_per_source.columns[1:])


def compute_dashboard_totals(anomalies: DataFrame) -> DataFrame:
    """Aggregate anomalies and their review status by day and destination port, with subtotals and a grand total."""
    per_source = anomalies.groupBy(
        utc_day("batch_timestamp").alias("day"), "destination_port", "source_ip"
    ).agg(
        count("*").alias("anomalies"),
        count_if(is_confirmed()).alias("confirmed"),
        count_if(is_false_alarm()).alias("false_alarms"),
        F.sum("model_score").alias("score"),
    )
    totals = per_source.cube("day", "destination_port").agg(
        expr("array('day_port', 'day', 'port', 'all')[int(grouping_id())] AS grain"),
        expr("sum(anomalies) AS anomalies"),
        expr("sum(confirmed) AS confirmed"),
        expr("sum(false_alarms) AS false_alarms"),
        expr("sum(anomalies - confirmed - false_alarms) AS unjudged"),
        expr("count(DISTINCT source_ip) AS sources"),
        expr("sum(score) / sum(anomalies) AS mean_score"),
    )
    return totals.selectExpr(
        "grain",
        "coalesce(string(day), 'all') AS day_text",
        "coalesce(string(destination_port), 'all') AS port_text",
        "* EXCEPT (grain, day, destination_port)",
    )


def compute_precision_trend(
    anomalies: DataFrame, margin: float = 0.1, lookback_days: int = 7
) -> DataFrame:
    """Compute the daily precision of anomalies with a verdict and flag drops larger than ``margin``.

    Each day is compared with the pooled precision of the previous ``lookback_days`` days, using exact fractions.
    """
    daily_counts = anomalies.groupBy(utc_day("batch_timestamp").alias("day")).agg(
        count("*").alias("published"),
        count_if(is_judged()).alias("judged"),
        count_if(is_confirmed()).alias("confirmed"),
    )
    # Explode each day's counts onto the following days to avoid an unpartitioned window.
    rolling_counts = (
        daily_counts.selectExpr("*", f"explode(sequence(0, {lookback_days})) AS age")
        .groupBy(expr("date_add(day, age) AS batch_day"))
        .agg(
            *(
                expr(f"sum({c}) FILTER (WHERE age = 0) AS {c}")
                for c in ("published", "judged", "confirmed")
            ),
            *(
                expr(f"sum({c}) FILTER (WHERE age > 0) AS prior_{c}")
                for c in ("judged", "confirmed")
            ),
        )
    )
    max_drop = Fraction(str(margin))
    scaled_drop = "cast(prior_confirmed AS decimal(18)) * judged - cast(confirmed AS decimal(18)) * prior_judged"
    scale = "cast(judged AS decimal(18)) * prior_judged"
    return rolling_counts.filter("published IS NOT NULL").selectExpr(
        "* EXCEPT (prior_judged, prior_confirmed)",
        "try_divide(confirmed, judged) AS day_precision",
        "try_divide(prior_confirmed, prior_judged) AS prior_precision",
        f"(({scaled_drop}) * {max_drop.denominator} > {scale} * {max_drop.numerator}) <=> true AS needs_retraining",
    )


def compute_threshold_curve(anomalies: DataFrame) -> DataFrame:
    """Compute precision, recall and F1 at every ``model_score`` threshold, using anomalies with a verdict."""
    per_score = (
        anomalies.filter(is_judged())
        .groupBy(col("model_score").alias("threshold"))
        .agg(
            count_if(is_confirmed()).alias("confirmed"),
            count_if(is_false_alarm()).alias("rejected"),
        )
    )
    curve = running_totals(
        per_score, desc("threshold"), ["confirmed", "rejected"]
    ).selectExpr(
        "threshold",
        "confirmed_running AS tp",
        "rejected_running AS fp",
        "confirmed_total AS positives",
        "confirmed_running + rejected_running + confirmed_total AS f1_divisor",
    )
    # Two steps of long division give 28 decimal places, enough to distinguish any ratios of row counts.
    scaled_tp = f"cast(tp AS decimal(18)) * {10**14}"
    exact_f1 = f"{scaled_tp} DIV f1_divisor, {scaled_tp} % f1_divisor * {10**14} DIV f1_divisor"
    best_threshold = curve.agg(
        expr(f"max_by(threshold, struct({exact_f1}, threshold))")
    ).first()[0]
    return curve.selectExpr(
        "threshold",
        "tp",
        "fp",
        "tp / (tp + fp) AS precision_rate",
        "tp / greatest(positives, 1) AS recall_rate",
        "2 * tp / f1_divisor AS f1",
    ).withColumn("is_best", col("threshold").eqNullSafe(best_threshold))
