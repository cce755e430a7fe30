"""Run the jobs from the command line: ``python -m flowguard COMMAND --data FOLDER --work FOLDER``.

``--data`` contains the input tables. ``--work`` contains all job outputs, and is where downstream commands
read the results of earlier ones.
"""

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id

from flowguard.errors import FlowGuardError, MissingInputError
from flowguard.models.classifiers import MODEL_NAMES
from flowguard.models.registry import Registry
from flowguard.operators.allow_list import AllowList
from flowguard.plans import (
    alerting,
    corpus,
    feedback_loop,
    importing,
    promotion,
    publishing,
    realism,
    scanning,
    training,
    upserts,
)
from flowguard.plans.detection_run import DetectionRun
from flowguard.queries.catalog import discover_queries
from flowguard.session import build_session
from flowguard.sources import files
from flowguard.sources.inputs import open_input, read_table, table_path
from flowguard.sources.log_store import DEFAULT_INDEX_PATTERN
from flowguard.sources.records import normalize_flows
from flowguard.sources.scratch import materialize, scratch_scope
from flowguard.sources.tables import Table
from flowguard.sources.tracking import TrackingLog
from flowguard.streaming.jobs import StreamFolders
from flowguard.streaming.scan import ScanStream

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Site:
    """Resolves inputs and output directories from the command-line options."""

    spark: SparkSession
    options: argparse.Namespace

    def folder(self, name: str) -> str:
        """Return the path of a directory under ``--work``."""
        return f"{self.options.work.rstrip('/')}/{name}"

    def table(self, name: str) -> DataFrame:
        """Read a table from ``--data``."""
        files.require_inputs(self.spark, table_path(self.options.data, name))
        return read_table(self.spark, self.options.data, name)

    def allow_list(self) -> AllowList:
        """Load the allow list from ``--data``."""
        return AllowList(self.table("allow_list"))

    def tracking(self) -> TrackingLog:
        """Return the watermark log, continuing from the history under ``--data`` if present."""
        has_history = files.exists(
            self.spark, table_path(self.options.data, "etl_tracking")
        )
        return TrackingLog(
            self.spark,
            self.folder("tracking"),
            self.table("etl_tracking") if has_history else None,
        )

    def labelled(self) -> DataFrame:
        """Read labelled flows from ``--corpus``, falling back to ``--data``. Add ``flow_id`` if it is missing."""
        path = self.options.corpus or table_path(self.options.data, "labelled_flows")
        flows = normalize_flows(open_input(self.spark, path))
        if "flow_id" not in flows.columns:
            flows = materialize(
                flows.withColumn("flow_id", monotonically_increasing_id())
            )
        return flows

    def links(self) -> alerting.DashboardLinks:
        """Return the dashboard links to include in alerts."""
        return alerting.DashboardLinks(
            self.options.review_link, self.options.search_link
        )


def import_logs(site: Site) -> object:
    """Import new logs since the last run and advance the watermark."""
    return importing.import_new_logs(
        site.table("flow_logs"),
        site.tracking(),
        site.folder("hits"),
        site.options.clock,
        index_pattern=site.options.index_pattern,
    )


def import_blocks(site: Site) -> None:
    """Import logs from the fixed time blocks as a validation dataset."""
    logs = site.table("flow_logs")
    blocks = site.table("time_blocks")
    importing.import_time_blocks(
        logs, blocks, site.folder("blocks"), index_pattern=site.options.index_pattern
    )


def prepare_corpus(site: Site) -> None:
    """Write the labelled flows with all engineered features as JSON records."""
    corpus.prepare_corpus(site.labelled(), site.folder("corpus"))


def compare_corpus(site: Site) -> object:
    """Write the report that compares the corpus with the live logs."""
    logs = site.table("flow_logs")
    report = realism.write_realism_report(
        site.labelled(), logs, site.allow_list(), site.folder("realism")
    )
    return sorted(table.root for table in report.values())


def train(site: Site) -> object:
    """Train a new version of the models on the corpus and deploy it."""
    return training.train_detectors(
        site.labelled(), site.folder("registry")
    ).serving_versions()


def deploy(site: Site) -> object:
    """Deploy or roll back to a saved --version, optionally limited to the given --models."""
    registry = Registry(site.spark, site.folder("registry"))
    saved_models = registry.classifiers_of(site.options.version)
    if not saved_models or not set(site.options.models or ()) <= set(saved_models):
        raise MissingInputError(
            f"models not found; version {site.options.version} has: {', '.join(saved_models) or 'none'}"
        )
    registry.deploy(site.options.version, site.options.models or saved_models)
    return registry.serving_versions()


def scan(site: Site) -> object:
    """Score the hit files at --input or under --data, or use --source to score the latest import."""
    scan_args = (
        site.folder("registry"),
        site.folder("scans"),
        site.allow_list(),
        site.options.clock,
    )
    if site.options.source == "logs":
        return scanning.scan_flows(
            importing.latest_batch(site.spark, site.folder("hits")).read(site.spark),
            *scan_args,
        )
    if site.options.source == "blocks":
        return scanning.scan_time_blocks(site.spark, site.folder("blocks"), *scan_args)
    path = site.options.input or table_path(site.options.data, "hit_files")
    return scanning.scan_hit_files(site.spark, path, *scan_args)


def publish(site: Site) -> object:
    """Publish the scored records at --input (default: the latest scan)."""
    path = (
        site.options.input
        or scanning.latest_scan(site.spark, site.folder("scans")).evaluated_path
    )
    return publishing.publish(
        site.spark, path, site.folder("indexes"), site.allow_list(), site.options.clock
    )


def alert(site: Site) -> int:
    """Raise an alert for each published scan that has anomalies and no alert yet."""
    alerts = alerting.AlertTable(site.spark, site.folder("alerts"), site.links())
    path = site.options.input or site.folder(f"indexes/{publishing.EVALUATED_INDEX}")
    return alerting.raise_alerts(site.spark, path, alerts, site.allow_list())


def detect(site: Site) -> object:
    """Import, scan, publish and alert, resuming any unfinished batch."""
    has_models = Registry(site.spark, site.folder("registry")).serving_versions()
    job = DetectionRun(
        logs=site.table("flow_logs"),
        tracking=site.tracking(),
        allow_list=site.allow_list(),
        model_dir=site.folder("registry"),
        work_dir=site.options.work,
        corpus=None if has_models else site.labelled(),
        index_pattern=site.options.index_pattern,
        links=site.links(),
    )
    return job.run(site.options.clock)


def watch(site: Site) -> None:
    """Scan Parquet log files arriving in --input as a stream, writing to the same indexes as batch scans."""
    input_dir = site.options.input or site.folder("feed")
    files.require_inputs(site.spark, input_dir)
    folders = StreamFolders(
        input_dir, site.options.work, site.folder("live-checkpoint")
    )
    stream = ScanStream(
        site.spark, folders, site.folder("registry"), site.allow_list(), site.links()
    )
    stream.run(site.options.every, site.options.step)


def apply_verdicts(site: Site) -> int:
    """Merge analysts' verdict events into the anomaly index."""
    index = publishing.Indexes(site.spark, site.folder("indexes")).anomalies
    unapplied_events = Table(site.spark, site.folder("unapplied-events"))
    return upserts.apply_verdicts(
        index.records, site.table("feedback_events"), unapplied_events
    ).count()


def export_feedback(site: Site) -> object:
    """Export new verdicts since the last export from the index at --input (default: the anomaly index)."""
    return feedback_loop.export_feedback(
        site.spark,
        *_feedback_index_location(site),
        site.tracking(),
        site.folder("registry/feedback"),
        site.options.clock,
    )


def retrain(site: Site) -> object:
    """Train candidate models on the feedback at --input (default: the latest export), plus --corpus if given."""
    path = (
        site.options.input
        or feedback_loop.latest_feedback(
            site.spark, site.folder("registry/feedback")
        ).root
    )
    labelled = site.labelled() if site.options.corpus else None
    return training.retrain_from_feedback(
        site.spark, path, site.folder("registry"), site.options.clock, labelled
    )


def promote(site: Site) -> object:
    """Evaluate the latest candidate run and promote the models that qualify."""
    return promotion.evaluate_and_promote(
        site.spark,
        site.folder("registry"),
        site.options.clock,
        min_validation_rows=site.options.min_validation_rows,
    )


def learn(site: Site) -> object:
    """Export verdicts, retrain and promote, resuming any unfinished run."""
    labelled = site.labelled() if site.options.corpus else None
    return feedback_loop.run_feedback_loop(
        site.spark,
        *_feedback_index_location(site),
        site.tracking(),
        site.folder("registry"),
        site.options.clock,
        labelled,
        min_validation_rows=site.options.min_validation_rows,
    )


def query(site: Site) -> str:
    """Run the predefined query --name and save its result, or list the queries if no name is given."""
    queries = discover_queries()
    if site.options.name is None:
        return "\n".join(
            f"{name}: {function.__doc__}" for name, function in queries.items()
        )
    result = Table(site.spark, site.folder(f"results/{site.options.name}"))
    result.replace(queries[site.options.name](site.spark, site.options.data))
    result.read().show()
    return result.root


COMMANDS: Sequence[Callable[[Site], object]] = (
    import_logs,
    import_blocks,
    prepare_corpus,
    compare_corpus,
    train,
    deploy,
    scan,
    publish,
    alert,
    detect,
    watch,
    apply_verdicts,
    export_feedback,
    retrain,
    promote,
    learn,
    query,
)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with a subparser for each command."""
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument("--data", required=True, help="folder of input tables")
    common_parser.add_argument(
        "--work", required=True, help="folder that the jobs write to"
    )
    common_parser.add_argument(
        "--clock",
        type=datetime.fromisoformat,
        default=datetime.now(UTC),
        help="default: now",
    )
    common_parser.add_argument(
        "--input", help="what to read instead of the command's usual input"
    )
    common_parser.add_argument("--corpus", help="labelled flows, as Parquet or JSON")
    common_parser.add_argument(
        "--index-pattern", default=DEFAULT_INDEX_PATTERN, help="log indexes to import"
    )
    common_parser.add_argument(
        "--review-link", default=alerting.EXAMPLE_LINKS.review, help="shown in alerts"
    )
    common_parser.add_argument(
        "--search-link", default=alerting.EXAMPLE_LINKS.search, help="shown in alerts"
    )

    parser = argparse.ArgumentParser(prog="flowguard", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"),
            help=command.__doc__,
            parents=[common_parser],
        )
        subparser.set_defaults(command=command)
        if command is scan:
            subparser.add_argument(
                "--source", choices=["files", "logs", "blocks"], default="files"
            )
        if command is watch:
            subparser.add_argument(
                "--step",
                type=_seconds,
                default="3600",
                help="seconds of a backlog per micro-batch",
            )
            subparser.add_argument(
                "--every",
                type=_seconds,
                help="keep running, with so many seconds between looks",
            )
        if command is deploy:
            subparser.add_argument(
                "--version",
                required=True,
                help="'initial', 'corpus-2', ... or a training run",
            )
            subparser.add_argument("--models", nargs="+", choices=MODEL_NAMES)
        if command in (promote, learn):
            subparser.add_argument(
                "--min-validation-rows",
                type=int,
                default=0,
                help="promote nothing on fewer",
            )
        if command is query:
            subparser.add_argument("--name", choices=discover_queries(), metavar="NAME")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("flowguard").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    try:
        with scratch_scope(spark):
            result = options.command(Site(spark, options))
    except FlowGuardError as error:
        logger.error("%s", error)
        return 1
    if result is not None:
        print(result)
    return 0


def _seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def _feedback_index_location(site: Site) -> tuple[str, str]:
    path = site.options.input or site.folder(f"indexes/{publishing.ANOMALY_INDEX}")
    folder, _, name = path.rstrip("/").rpartition("/")
    return folder or ".", name
