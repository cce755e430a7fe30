"""Spark ML training and scoring for the three classifiers in the voting ensemble."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    LogisticRegressionModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from flowguard.errors import FlowGuardError
from flowguard.functions.hashing import DEFAULT_SEED
from flowguard.models.tree_classifiers import BoostedTrees, RandomForest, TreeClassifier
from flowguard.operators.encoding import FEATURE_NAMES
from flowguard.parallel import run_concurrently
from flowguard.sources.scratch import checkpoint

logger = logging.getLogger(__name__)

MODEL_COLUMN_PREFIXES = {
    "random_forest": "rf",
    "logistic_regression": "log",
    "boosted_trees": "gbt",
}
MODEL_NAMES = tuple(MODEL_COLUMN_PREFIXES)
MODEL_TYPES = {
    "random_forest": RandomForest,
    "logistic_regression": LogisticRegressionModel,
    "boosted_trees": BoostedTrees,
}

Classifier = Model | TreeClassifier

_INPUTS_EXPR = "array_append(features, isoforest_score)"
_VECTOR_COLUMN = "model_vector"
_PROBABILITY_COLUMN = "model_probability"

TRAINING_PARTITIONS_SETTING = "spark.flowguard.trainingPartitions"

# At or above this many rows per partition, fitting a single model saturates the cores.
_BUSY_PARTITION_ROWS = 100_000


@dataclass(frozen=True)
class TrainingSettings:
    """Hyperparameters for the three classifiers. Tree depths are capped to keep models small on any dataset size."""

    forest_trees: int = 100
    forest_depth: int = 15
    logistic_iterations: int = 3000
    boosted_trees: int = 100
    boosted_depth: int = 6
    boosting_step: float = 0.3
    split_candidates: int = 64
    seed: int = DEFAULT_SEED

    def estimators(self, row_count: int) -> dict[str, Estimator]:
        """Build the estimators for a training set of ``row_count`` rows."""
        tree_params = {
            "featuresCol": _VECTOR_COLUMN,
            "maxBins": self.split_candidates,
            "seed": self.seed,
        }
        return {
            "random_forest": RandomForestClassifier(
                numTrees=self.forest_trees,
                maxDepth=self.forest_depth,
                cacheNodeIds=True,
                **tree_params,
            ),
            # Spark averages the loss, so 1 / row_count is a unit L2 penalty on the summed loss.
            "logistic_regression": LogisticRegression(
                featuresCol=_VECTOR_COLUMN,
                maxIter=self.logistic_iterations,
                regParam=1 / row_count,
            ),
            "boosted_trees": GBTClassifier(
                maxIter=self.boosted_trees,
                maxDepth=self.boosted_depth,
                stepSize=self.boosting_step,
                **tree_params,
            ),
        }


INITIAL_TRAINING = TrainingSettings()
RETRAINING = TrainingSettings(logistic_iterations=1000)


def fit_classifiers(
    train_df: DataFrame, key: str, settings: TrainingSettings
) -> dict[str, Classifier]:
    """Fit all models on ``features``, ``isoforest_score`` and ``label``. Models that fail are logged and skipped."""
    row_count = train_df.count()
    if not row_count:
        raise FlowGuardError("there are no rows to train on")
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": 2}}
    label = col("label").cast("double").alias("label", metadata=label_metadata)
    spark = train_df.sparkSession
    estimators = settings.estimators(row_count)
    num_partitions = training_partitions(spark)
    # Bagging depends on partitioning and row order. Fixing both by key makes training reproducible for the same
    # rows and partition count.
    sorted_df = train_df.repartition(num_partitions, key).sortWithinPartitions(key)
    prepared_df = checkpoint(_with_vector(sorted_df).select(_VECTOR_COLUMN, label))

    def try_fit(name: str, estimator: Estimator) -> Classifier | None:
        try:
            model = _without_summary(estimator.fit(prepared_df), spark)
            model_type = MODEL_TYPES[name]
            return (
                model_type.of(spark, model)
                if issubclass(model_type, TreeClassifier)
                else model
            )
        except Exception:
            logger.exception("training %s failed", name)
            return None

    # Each fit caches its own copy of the data on executors with free cores and runs all its iterations there. Run
    # large fits sequentially so that their caches neither evict each other nor concentrate on a few executors.
    fit_tasks = [partial(try_fit, *entry) for entry in estimators.items()]
    fitted = (
        [task() for task in fit_tasks]
        if row_count >= num_partitions * _BUSY_PARTITION_ROWS
        else run_concurrently(spark, *fit_tasks)
    )
    models = {
        name: model
        for name, model in zip(estimators, fitted, strict=True)
        if model is not None
    }
    if not models:
        raise FlowGuardError("none of the classifiers could be trained")
    return models


def classify(
    features_df: DataFrame, classifiers: Mapping[str, Classifier]
) -> DataFrame:
    """Add each model's anomaly probability as ``<prefix>_score``, and ``<prefix>_pred`` (1 if above 0.5, else 0)."""
    temp_columns = {
        name: f"{_PROBABILITY_COLUMN}_{MODEL_COLUMN_PREFIXES[name]}"
        for name in classifiers
    }
    tree_models = {
        name: model
        for name, model in classifiers.items()
        if isinstance(model, TreeClassifier)
    }
    # Score the tree models in a single projection so that their inputs are transferred to Python only once.
    scored = features_df.withColumns(
        {
            temp_columns[name]: model.probability(expr(_INPUTS_EXPR))
            for name, model in tree_models.items()
        }
    )
    scored, output_columns = _with_vector(scored), {}
    for name, model in classifiers.items():
        score = col(temp_columns[name])
        if name not in tree_models:
            # Request only the probability column so that the model is evaluated once per row.
            model.setRawPredictionCol("").setPredictionCol("").setProbabilityCol(
                temp_columns[name]
            )
            scored = model.transform(scored).withColumn(
                temp_columns[name], vector_to_array(score)[1]
            )
        output_columns |= {
            f"{MODEL_COLUMN_PREFIXES[name]}_score": score,
            f"{MODEL_COLUMN_PREFIXES[name]}_pred": (score > 0.5).cast("int"),
        }
    return scored.withColumns(output_columns).drop(
        _VECTOR_COLUMN, *temp_columns.values()
    )


def training_partitions(spark: SparkSession) -> int:
    """Return the training partition count: ``spark.flowguard.trainingPartitions``, defaulting to one per core."""
    return int(
        spark.conf.get(
            TRAINING_PARTITIONS_SETTING, str(spark.sparkContext.defaultParallelism)
        )
    )


def _without_summary(model: Model, spark: SparkSession) -> Model:
    """Drop the training summary. It references the session, which is not serializable once it has observed a write."""
    if getattr(model, "hasSummary", False):
        model._java_obj.setSummary(spark._jvm.scala.Option.empty())
    return model


def _with_vector(features_df: DataFrame) -> DataFrame:
    vector = array_to_vector(expr(_INPUTS_EXPR))
    vector_metadata = {"ml_attr": {"num_attrs": len(FEATURE_NAMES) + 1}}
    return features_df.select(
        "*", vector.alias(_VECTOR_COLUMN, metadata=vector_metadata)
    )
