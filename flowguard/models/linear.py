"""Linear analysis of the numeric features: logistic regression coefficients and PCA."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, expr, stddev_samp

from flowguard.models.classifiers import training_partitions
from flowguard.operators.cleaning import all_not_null
from flowguard.sources.frames import create_local_dataframe
from flowguard.sources.scratch import checkpoint, materialize_with_metrics

_WEIGHT_SCHEMA = "feature_name string, feature_mean double, feature_std double, coefficient double, objective double"
_AXIS_SCHEMA = """component int, feature_name string, feature_mean double, feature_std double, loading double,
    explained_variance_share double"""


@dataclass(frozen=True)
class Standardized:
    """Rows with no null features, along with each feature's mean and sample standard deviation."""

    rows: DataFrame
    count: int
    positives: int
    features: Sequence[str]
    means: Sequence[float]
    deviations: Sequence[float]

    @classmethod
    def of(
        cls,
        labelled_df: DataFrame,
        features: Sequence[str],
        extra_columns: Sequence[str] = (),
    ) -> "Standardized":
        """Materialize the rows with no null features and compute their statistics in the same pass."""
        cast_exprs = (f"double({name}) AS {name}" for name in features)
        complete_df, metrics = materialize_with_metrics(
            labelled_df.filter(all_not_null(features)).selectExpr(
                *extra_columns, "label", *cast_exprs
            ),
            positives=expr("count_if(label = 1)"),
            **{f"mean_{name}": avg(name) for name in features},
            **{f"std_{name}": stddev_samp(name) for name in features},
        )
        means, stddevs = (
            [metrics[f"{stat}_{name}"] for name in features] for stat in ("mean", "std")
        )
        return cls(
            complete_df, metrics["rows"], metrics["positives"], features, means, stddevs
        )

    def scaling(self) -> list[tuple[str, float, float]]:
        """Return each feature's name, mean and standard deviation."""
        return list(zip(self.features, self.means, self.deviations, strict=True))

    def vectors(self) -> DataFrame:
        """Return ``label`` and the standardized ``features`` vector for Spark ML."""
        values = expr(f"array({', '.join(self._scaled())})")
        return self.rows.select("label", array_to_vector(values).alias("features"))

    def weighted_sum(self, weights: Sequence[float]) -> Column:
        """Return the dot product of a row's standardized features and ``weights``."""
        terms = (
            f"{float(weight)}D * {value}"
            for weight, value in zip(weights, self._scaled(), strict=True)
        )
        return expr(" + ".join(terms))

    def _scaled(self) -> list[str]:
        return [
            f"(({name} - {mean}D) / {std}D)" if std else "0D"
            for name, mean, std in self.scaling()
        ]


def logistic_weights(
    labelled_df: DataFrame, features: Sequence[str], max_iterations: int = 3000
) -> DataFrame:
    """Fit an L2-regularized logistic regression on standardized features and return its coefficients.

    The objective is the summed log loss plus half the sum of squared weights. The result has one row per feature
    and one for the intercept, and is empty unless both classes are present.
    """
    spark = labelled_df.sparkSession
    data = Standardized.of(labelled_df, features)
    if not 0 < data.positives < data.count:
        return create_local_dataframe(spark, [], _WEIGHT_SCHEMA)
    regression = LogisticRegression(
        maxIter=max_iterations, regParam=1 / data.count, standardization=False
    )
    model = regression.fit(
        checkpoint(data.vectors().repartition(training_partitions(spark)))
    )
    weights = model.coefficients.toArray()

    margins = data.rows.select(
        "label", (data.weighted_sum(weights) + model.intercept).alias("margin")
    )
    loss = margins.agg(
        expr("sum(greatest(margin, 0) - label * margin + log1p(exp(-abs(margin))))")
    ).first()[0]
    objective = loss + float(weights @ weights) / 2
    rows = [
        (*stats, float(weight), objective)
        for stats, weight in zip(data.scaling(), weights, strict=True)
    ]
    return create_local_dataframe(
        spark,
        [*rows, ("intercept", None, None, model.intercept, objective)],
        _WEIGHT_SCHEMA,
    )


def principal_components(
    labelled_df: DataFrame, key: str, features: Sequence[str], num_components: int = 2
) -> tuple[DataFrame, DataFrame]:
    """Run PCA on rows with no null features and return their projections (``pc1``, ``pc2``, ...) and the loadings.

    Each component's sign is chosen so that its largest-magnitude loading is positive. Both DataFrames are empty
    unless there are more rows than components.
    """
    spark = labelled_df.sparkSession
    data = Standardized.of(labelled_df, features, [key])
    pc_columns = [f"pc{component}" for component in range(1, num_components + 1)]
    if data.count <= num_components:
        empty_df = data.rows.limit(0).selectExpr(
            key, "label", *(f"0D AS {name}" for name in pc_columns)
        )
        return empty_df, create_local_dataframe(spark, [], _AXIS_SCHEMA)

    model = PCA(k=num_components, inputCol="features", outputCol="projected").fit(
        data.vectors()
    )
    axes = [
        axis * np.sign(axis[np.abs(axis).argmax()]) for axis in model.pc.toArray().T
    ]
    loadings = [
        (component, *stats, float(loading), float(variance_ratio))
        for component, (axis, variance_ratio) in enumerate(
            zip(axes, model.explainedVariance, strict=True), start=1
        )
        for stats, loading in zip(data.scaling(), axis, strict=True)
    ]
    projections = (
        data.weighted_sum(axis).alias(name)
        for name, axis in zip(pc_columns, axes, strict=True)
    )
    return data.rows.select(key, "label", *projections), create_local_dataframe(
        spark, loadings, _AXIS_SCHEMA
    )
