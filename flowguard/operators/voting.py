"""Anomaly detection by majority vote of the three classifiers, and reports on the voting results."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, when

from flowguard.operators.allow_list import AllowList
from flowguard.operators.sessions import assign_bursts
from flowguard.sources.scratch import materialize

# Column prefixes for the random forest, logistic regression and gradient-boosted trees.
CLASSIFIER_NAMES = ("rf", "log", "gbt")
PREDICTION_COLUMNS = tuple(f"{classifier}_pred" for classifier in CLASSIFIER_NAMES)
SCORE_COLUMNS = tuple(f"{classifier}_score" for classifier in CLASSIFIER_NAMES)
MAJORITY_THRESHOLD = 2

_VOTE_COUNT_SQL = " + ".join(PREDICTION_COLUMNS)


def has_majority_vote() -> Column:
    """Return whether a majority of the classifiers predict that the record is anomalous."""
    return expr(f"{_VOTE_COUNT_SQL} >= {MAJORITY_THRESHOLD}")


def add_votes(scored: DataFrame) -> DataFrame:
    """Add ``votes``, the number of positive predictions, and ``model_score``, the mean probability."""
    mean_score = expr(f"({' + '.join(SCORE_COLUMNS)}) / {len(SCORE_COLUMNS)}")
    return scored.withColumns(
        {"votes": expr(_VOTE_COUNT_SQL), "model_score": mean_score}
    )


def filter_by_majority_vote(scored: DataFrame) -> DataFrame:
    """Return records with a majority vote, with ``dissenter`` naming the classifier that disagreed, if any."""
    dissenter = expr(
        f"CASE {' '.join(f'WHEN {name}_pred = 0 THEN {name!r}' for name in CLASSIFIER_NAMES)} END"
    )
    return add_votes(scored.filter(has_majority_vote())).withColumn(
        "dissenter", dissenter
    )


def select_anomalies(scored: DataFrame, allow_list: AllowList) -> DataFrame:
    """Return records with a majority vote that are not suppressed by the allow list."""
    return allow_list.suppress(scored.filter(has_majority_vote()))


def flag_anomalies(scored: DataFrame, allow_list: AllowList) -> DataFrame:
    """Add ``votes``, ``model_score``, ``is_listed`` and ``is_anomaly`` to every record."""
    return allow_list.flag(add_votes(scored)).withColumn(
        "is_anomaly", has_majority_vote() & ~col("is_listed")
    )


def scan_funnel(scored: DataFrame, allow_list: AllowList) -> DataFrame:
    """Count the documents evaluated, voted anomalous, suppressed and reported in each scan.

    A suppressed document is attributed to the first allow-list field that matches.
    """
    outcome = (
        when(~has_majority_vote(), None)
        .when(col("listed_destination_port"), "by_port")
        .when(col("listed_source_ip"), "by_source")
        .when(col("listed_destination_ip"), "by_destination")
        .otherwise("anomalies")
    )
    outcomes = (
        allow_list.flag_fields(scored)
        .select("scan_time", "doc_id", outcome.alias("outcome"))
        .distinct()
    )
    outcome_names = ("by_port", "by_source", "by_destination", "anomalies")
    return outcomes.groupBy("scan_time").agg(
        expr("count(*) AS evaluated"),
        expr("count(outcome) AS voted"),
        *(expr(f"count_if(outcome = '{name}') AS {name}") for name in outcome_names),
    )


def compute_model_agreement(scored: DataFrame) -> DataFrame:
    """Count the records for each combination of the four models' predictions."""
    combinations = (
        add_votes(scored)
        .groupBy(*PREDICTION_COLUMNS, expr("isoforest_score < 0 AS forest_outlier"))
        .agg(
            count("*").alias("records"),
            (count("*") / max(scored.count(), 1)).alias("record_share"),
            avg("model_score").alias("mean_score"),
        )
    )
    return combinations.withColumn("is_voted", has_majority_vote())


def group_incidents(
    scored: DataFrame, allow_list: AllowList, gap: timedelta = timedelta(minutes=5)
) -> DataFrame:
    """Return one row per burst of anomalies from a source, using only each document's latest scan."""
    latest_scans = scored.groupBy("doc_id").agg(F.max("scan_time").alias("scan_time"))
    anomalies = add_votes(
        select_anomalies(scored.filter("ts IS NOT NULL"), allow_list)
    ).select(
        "doc_id",
        "scan_time",
        "ts",
        "source_ip",
        "destination_ip",
        "destination_port",
        "model_score",
    )
    current_anomalies = materialize(
        anomalies.distinct().join(latest_scans, ["doc_id", "scan_time"])
    )
    return (
        assign_bursts(current_anomalies, ["source_ip"], gap)
        .groupBy("source_ip", col("burst_start").alias("first_ts"))
        .agg(
            expr("max(ts) AS last_ts"),
            expr("count(*) AS anomalies"),
            expr("count(DISTINCT destination_ip) AS targets"),
            expr("count(DISTINCT destination_port) AS ports"),
            expr("max(model_score) AS top_score"),
        )
    )
