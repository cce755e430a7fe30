"""Unsupervised outlier detection on flows, using only an isolation forest."""

from pyspark.sql import DataFrame

from flowguard.models.isolation_forest import calibrate_on, fit_and_score, fit_on_flows
from flowguard.models.versions import ModelVersion
from flowguard.operators.encoding import add_feature_vector, feature_matrix
from flowguard.operators.features import FeatureTables
from flowguard.plans.corpus import corpus_examples
from flowguard.plans.preparation import materialize_distinct_documents
from flowguard.sources.scratch import scratch_scope


def fit_and_save_log_forest(logs: DataFrame, model_dir: str) -> None:
    """Fit an isolation forest on the scorable documents in the logs and save it as a table of nodes."""
    with scratch_scope(logs.sparkSession):
        flows = materialize_distinct_documents(logs)
        forest = fit_on_flows(flows, "doc_id", FeatureTables.of(flows))
    forest.save(logs.sparkSession, model_dir)


def score_within_batch(logs: DataFrame) -> DataFrame:
    """Score each scorable document with an isolation forest fitted on the same batch."""
    flows = materialize_distinct_documents(logs)
    feature_tables = FeatureTables.of(flows)
    matrix = feature_matrix(flows, feature_tables).select("doc_id", "features")
    return calibrate_on(
        fit_on_flows(flows, "doc_id", feature_tables), matrix, keep_features=False
    )[1]


def fit_and_save_corpus_forest(labelled: DataFrame, model_dir: str) -> DataFrame:
    """Fit a forest and its threshold on the corpus, save them with the vocabulary, and return the training rows."""
    examples, vocabulary = corpus_examples(labelled)
    forest, matrix = fit_and_score(add_feature_vector(examples), "example_id")
    ModelVersion("forest-only", forest, vocabulary.codes, classifiers={}).save(
        model_dir
    )
    return matrix


def score_against_corpus(logs: DataFrame, model: ModelVersion) -> DataFrame:
    """Score each scorable document with a saved forest, so that scores are comparable across batches."""
    flows = materialize_distinct_documents(logs)
    return model.forest.score(
        feature_matrix(flows, FeatureTables.of(flows, model.vocabulary))
    )
