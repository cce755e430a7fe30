"""Model training, scoring, explanation and promotion queries. Each query trains the models it needs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from flowguard.models import linear
from flowguard.models.classifiers import INITIAL_TRAINING, RETRAINING
from flowguard.models.isolation_forest import read_nodes
from flowguard.models.registry import INITIAL_VERSION, Registry
from flowguard.models.versions import ModelVersion
from flowguard.operators.cleaning import deduplicate_documents
from flowguard.operators.encoding import NUMERIC_INPUTS
from flowguard.operators.voting import PREDICTION_COLUMNS, SCORE_COLUMNS, add_votes
from flowguard.plans import (
    corpus,
    feedback_loop,
    importing,
    outliers,
    promotion,
    scanning,
    training,
)
from flowguard.plans.detection_run import DetectionRun
from flowguard.queries.common import REFERENCE_TIME, load_allow_list, open_tracking_log
from flowguard.queries.review import ANOMALY_INDEX_FILE
from flowguard.schemas import LOGGED_FIELDS
from flowguard.sources.frames import create_local_dataframe
from flowguard.sources.inputs import read_table, table_path
from flowguard.sources.scratch import new_folder
from flowguard.sources.tables import Table

_OUTLYINGNESS = ("isoforest_score", "isoforest_score < 0 AS is_outlier")
_SCORED_EXAMPLES = f"""origin string, record_id string, label int, subset string,
    {", ".join(f"{name} int" for name in PREDICTION_COLUMNS)}, {", ".join(f"{name} double" for name in SCORE_COLUMNS)}"""
_RATES = [
    f"{role}_{metric}"
    for role in ("candidate", "deployed")
    for metric in ("accuracy", "precision", "recall", "f1")
]
_DECISIONS = f"""run_id string, model_name string, {", ".join(f"{name} double" for name in _RATES)},
    promoted boolean, run_status string"""


def _deploy_initial_models(spark: SparkSession, data_dir: str) -> Registry:
    labelled = read_table(spark, data_dir, "labelled_flows")
    return training.train_detectors(
        labelled, new_folder(spark, "registry"), INITIAL_TRAINING
    )


def _retrain(
    spark: SparkSession, data_dir: str, labelled: DataFrame | None = None
) -> tuple[Registry, str | None]:
    registry = Registry(spark, new_folder(spark, "registry"))
    feedback_path = table_path(data_dir, "anomaly_docs")
    return registry, training.retrain_from_feedback(
        spark, feedback_path, registry.root, REFERENCE_TIME, labelled, RETRAINING
    )


def _score_examples_or_empty(registry: Registry, run_id: str | None) -> DataFrame:
    return (
        training.score_examples(registry, run_id)
        if run_id
        else create_local_dataframe(registry.spark, [], _SCORED_EXAMPLES)
    )


def _read_decisions_or_empty(registry: Registry, run_id: str | None) -> DataFrame:
    return (
        promotion.read_decisions(registry, run_id)
        if run_id
        else create_local_dataframe(registry.spark, [], _DECISIONS)
    )


def isolation_forest_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an isolation forest on the live logs, save it, and return its node table."""
    model_dir = new_folder(spark, "forest")
    outliers.fit_and_save_log_forest(
        read_table(spark, data_dir, "flow_logs"), model_dir
    )
    return read_nodes(spark, model_dir)


def isolation_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an unsupervised outlier score for each flow relative to its batch."""
    scored_df = outliers.score_within_batch(read_table(spark, data_dir, "flow_logs"))
    return scored_df.selectExpr("doc_id", "mean_path", "raw_score", *_OUTLYINGNESS)


def isolation_scores_saved_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the corpus and the live logs on the same scale, using a saved forest fitted on the corpus."""
    model_dir = new_folder(spark, "forest")
    features_df = outliers.fit_and_save_corpus_forest(
        read_table(spark, data_dir, "labelled_flows"), model_dir
    )
    model_version = ModelVersion.load(spark, model_dir)
    corpus_scores_df = model_version.forest.score(features_df).selectExpr(
        "'corpus' AS data_set", "record_id", "label", *_OUTLYINGNESS
    )
    log_scores_df = outliers.score_against_corpus(
        read_table(spark, data_dir, "flow_logs"), model_version
    )
    return corpus_scores_df.union(
        log_scores_df.selectExpr("'logs'", "doc_id", "NULL", *_OUTLYINGNESS)
    )


def logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logistic regression coefficients for the standardized numeric features."""
    features_df, _ = corpus.engineer_corpus(
        read_table(spark, data_dir, "labelled_flows")
    )
    return linear.logistic_weights(features_df, NUMERIC_INPUTS)


def pca_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the labelled flows onto their first two principal components and save the components."""
    features_df, _ = corpus.engineer_corpus(
        read_table(spark, data_dir, "labelled_flows")
    )
    projected_df, components_df = linear.principal_components(
        features_df, "flow_id", NUMERIC_INPUTS
    )
    Table(spark, new_folder(spark, "principal-axes")).replace(components_df)
    return projected_df


def train_detectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and deploy the models, and return their predictions for the corpus's train and test splits."""
    scored_df = training.score_examples(
        _deploy_initial_models(spark, data_dir), INITIAL_VERSION
    )
    return scored_df.selectExpr(
        "bigint(record_id) AS flow_id",
        "label",
        "subset",
        *PREDICTION_COLUMNS,
        *SCORE_COLUMNS,
    )


def batch_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan the hit files with the deployed models, and return every evaluated flow."""
    model_dir = _deploy_initial_models(spark, data_dir).root
    allow_list = load_allow_list(spark, data_dir)
    hit_files_path = table_path(data_dir, "hit_files")
    output_dir = new_folder(spark, "scan")
    scan = scanning.scan_hit_files(
        spark, hit_files_path, model_dir, output_dir, allow_list, REFERENCE_TIME
    )
    flow_columns = ("doc_id", "ts", "flow_count_per_minute", "unique_dst_ports")
    prediction_columns = (
        "isoforest_score",
        *PREDICTION_COLUMNS,
        *SCORE_COLUMNS,
        "model_score",
    )
    return scan.evaluated(spark).select(
        *flow_columns, *prediction_columns, "is_listed", "is_anomaly"
    )


def scan_time_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import and scan the validation dataset, and return the deployed models' predictions per fixed time block."""
    work_dir = new_folder(spark, "block-scan")
    logs_df = read_table(spark, data_dir, "flow_logs")
    blocks_dir = f"{work_dir}/blocks"
    output_dir = f"{work_dir}/scans"
    importing.import_time_blocks(
        logs_df, read_table(spark, data_dir, "time_blocks"), blocks_dir
    )
    model_dir = _deploy_initial_models(spark, data_dir).root
    allow_list = load_allow_list(spark, data_dir)
    scan = scanning.scan_time_blocks(
        spark, blocks_dir, model_dir, output_dir, allow_list, REFERENCE_TIME
    )
    block_docs_df = importing.read_time_blocks(spark, blocks_dir).select(
        "block_id", "doc_id"
    )
    prediction_columns = ("votes", "model_score", "is_listed", "is_anomaly")
    return block_docs_df.join(scan.evaluated(spark), "doc_id").select(
        "block_id", "doc_id", "ts", *prediction_columns
    )


def detection_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scheduled job, simulating a restart after the import step, and return the evaluated index."""
    work_dir = new_folder(spark, "detection")
    job = DetectionRun(
        logs=read_table(spark, data_dir, "flow_logs"),
        tracking=open_tracking_log(spark, data_dir, work_dir),
        allow_list=load_allow_list(spark, data_dir),
        model_dir=f"{work_dir}/registry",
        work_dir=work_dir,
        corpus=read_table(spark, data_dir, "labelled_flows"),
        training=INITIAL_TRAINING,
    )
    job.import_logs(REFERENCE_TIME)
    job.run(REFERENCE_TIME)

    alert_count = (
        job.alerts.read().agg(expr("coalesce(sum(anomaly_count), 0)")).first()[0]
    )
    reported_df = job.indexes.anomalies.records.read().selectExpr(
        "doc_id", "true AS reported"
    )
    return (
        job.indexes.evaluated.records.read()
        .join(reported_df, "doc_id", "left")
        .selectExpr(
            "doc_id",
            "ts",
            "batch_timestamp",
            "votes",
            "model_score",
            "is_listed",
            "reported IS NOT NULL AS is_anomaly",
            f"{alert_count}L AS alert_count",
        )
    )


def explain_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan the live logs and attribute each anomaly's score increase to the twelve contributing factors."""
    registry = _deploy_initial_models(spark, data_dir)
    allow_list = load_allow_list(spark, data_dir)
    flows_df = deduplicate_documents(
        read_table(spark, data_dir, "flow_logs"), *LOGGED_FIELDS
    )
    scan = scanning.scan_flows(
        flows_df, registry.root, new_folder(spark, "scan"), allow_list, REFERENCE_TIME
    )
    return scanning.explain_scan(
        scan,
        registry,
        registry.table(INITIAL_VERSION, "examples").read().filter("label = 0"),
    )


def retrain_from_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train candidate models on analyst feedback, and return their predictions for the reviewed anomalies."""
    scored_df = _score_examples_or_empty(*_retrain(spark, data_dir))
    return scored_df.selectExpr(
        "record_id AS doc_id", "label", "subset", *PREDICTION_COLUMNS, *SCORE_COLUMNS
    )


def retrain_on_corpus_and_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train candidate models on the corpus combined with analyst feedback, and return their votes on both."""
    scored_df = _score_examples_or_empty(
        *_retrain(spark, data_dir, read_table(spark, data_dir, "labelled_flows"))
    )
    return add_votes(scored_df).select(
        "origin", "record_id", "label", "subset", "votes", "model_score"
    )


def rescore_open_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore the unreviewed anomalies with models retrained on the reviewed ones."""
    schema = "doc_id string, old_score double, new_score double, votes int, still_anomalous boolean"
    rescored_table = Table(spark, new_folder(spark, "rescored"), schema=schema)
    registry, run_id = _retrain(spark, data_dir)
    if run_id:
        training.rescore_open_anomalies(
            read_table(spark, data_dir, "anomaly_docs"),
            registry,
            run_id,
            rescored_table,
        )
    return rescored_table.read().drop("model_version")


def feedback_loop_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export feedback, retrain and promote, then return each model's metric comparison and serving version."""
    registry = _deploy_initial_models(spark, data_dir)
    tracking_log = open_tracking_log(spark, data_dir, registry.root)
    run_id = feedback_loop.run_feedback_loop(
        spark,
        data_dir,
        ANOMALY_INDEX_FILE,
        tracking_log,
        registry.root,
        REFERENCE_TIME,
        settings=RETRAINING,
    )
    row_count_columns = (
        lit(registry.table(run_id, table).read().count() if run_id else 0)
        .cast("bigint")
        .alias(name)
        for name, table in (
            ("usable_rows", "examples"),
            ("validation_rows", "validation"),
        )
    )
    metric_columns = (name for name in _RATES if not name.endswith("accuracy"))
    serving_versions_df = create_local_dataframe(
        spark,
        registry.serving_versions().items(),
        "model_name string, serving_version string",
    )
    decisions_df = _read_decisions_or_empty(registry, run_id).join(
        serving_versions_df, "model_name"
    )
    return decisions_df.select(
        "model_name",
        "run_id",
        *row_count_columns,
        *metric_columns,
        "promoted",
        "run_status",
        "serving_version",
    )


def validation_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix and metrics for each candidate and deployed model in each run."""
    predictions_df = read_table(spark, data_dir, "validation_predictions")
    return promotion.record_validation_metrics(
        predictions_df, new_folder(spark, "metrics")
    )


VALIDATION_METRICS_SQL = """
    SELECT run_id, model_name, model_role,
           count(*) FILTER (label = 1 AND said = 1) AS tp, count(*) FILTER (label = 0 AND said = 1) AS fp,
           count(*) FILTER (label = 1 AND said = 0) AS fn, count(*) FILTER (label = 0 AND said = 0) AS tn,
           (tp + tn) / count(*) AS accuracy, IF(tp = 0, 0, tp / (tp + fp)) AS precision_rate,
           IF(tp = 0, 0, tp / (tp + fn)) AS recall_rate, IF(tp = 0, 0, 2 * tp / (2 * tp + fp + fn)) AS f1
    FROM (SELECT *, 'candidate' AS model_role, candidate_pred AS said FROM validation_predictions
          UNION ALL SELECT *, 'deployed', deployed_pred FROM validation_predictions WHERE deployed_pred IS NOT NULL)
    GROUP BY run_id, model_name, model_role"""


def evaluate_and_promote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promote or reject the latest candidate in the input run log, based on its stored predictions."""
    registry = Registry(spark, new_folder(spark, "registry"))
    registry.run_log.append(read_table(spark, data_dir, "training_runs"))
    predictions_df = read_table(spark, data_dir, "validation_predictions")
    return _read_decisions_or_empty(
        registry,
        promotion.evaluate_and_promote(
            spark, registry.root, REFERENCE_TIME, predictions_df
        ),
    )


EVALUATE_AND_PROMOTE_SQL = f"""
    WITH states AS (
        FROM training_runs QUALIFY row_number() OVER (
            PARTITION BY run_id ORDER BY logged_at DESC, run_status <> 'accepted', run_status <> 'rejected') = 1),
    metrics AS (
        FROM ({VALIDATION_METRICS_SQL}) WHERE run_id = (SELECT max(run_id) FROM states WHERE run_status = 'candidate')),
    compared AS (
        SELECT c.run_id, model_name, c.accuracy AS candidate_accuracy, c.precision_rate AS candidate_precision,
               c.recall_rate AS candidate_recall, c.f1 AS candidate_f1,
               coalesce(d.accuracy, -1) AS deployed_accuracy, coalesce(d.precision_rate, -1) AS deployed_precision,
               coalesce(d.recall_rate, -1) AS deployed_recall, coalesce(d.f1, -1) AS deployed_f1,
               candidate_f1 > deployed_f1 AND candidate_precision >= deployed_precision
                   AND candidate_recall >= deployed_recall AS promoted
        FROM (FROM metrics WHERE model_role = 'candidate') c
        LEFT JOIN (FROM metrics WHERE model_role = 'deployed') d USING (model_name))
    SELECT *, IF(bool_or(promoted) OVER (), 'accepted', 'rejected') AS run_status FROM compared"""
