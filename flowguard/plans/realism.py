"""Report on whether the training corpus is representative of live traffic."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from flowguard.operators import distributions, traffic
from flowguard.operators.allow_list import AllowList
from flowguard.parallel import run_concurrently
from flowguard.sources.records import normalize_flows
from flowguard.sources.scratch import scratch_scope
from flowguard.sources.tables import Table


def for_both(
    corpus: DataFrame, logs: DataFrame, measure: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``measure`` to both datasets and union the results, with ``data_set`` as the first column."""
    corpus_stats, log_stats = run_concurrently(
        corpus.sparkSession, partial(measure, corpus), partial(measure, logs)
    )
    return corpus_stats.select(lit("corpus").alias("data_set"), "*").union(
        log_stats.select(lit("logs"), "*")
    )


def write_realism_report(
    corpus: DataFrame, logs: DataFrame, allow_list: AllowList, report_dir: str
) -> dict[str, Table]:
    """Write the report's tables and return them by name. Either input may be flat or nested under ``_source``."""
    spark = corpus.sparkSession
    corpus = normalize_flows(corpus)
    logs = normalize_flows(logs)
    sections: dict[str, Callable[[], DataFrame]] = {
        "columns": partial(distributions.compare_columns, corpus, logs),
        "top_values": partial(traffic.top_values, logs, allow_list.entries),
        "allow_list_usage": partial(allow_list.usage, logs),
    }
    if numeric_cols := distributions.shared_numeric_columns(corpus, logs):
        sections["statistics"] = partial(
            for_both,
            corpus,
            logs,
            partial(distributions.describe, columns=numeric_cols),
        )
        sections["histograms"] = partial(
            for_both,
            corpus,
            logs,
            partial(distributions.histograms, columns=numeric_cols),
        )
    if "label" in corpus.columns:
        sections["volume_by_label"] = partial(traffic.volume_by_label, corpus)
        sections["port_fanout"] = partial(traffic.port_fanout, corpus)

    tables = {name: Table(spark, f"{report_dir}/{name}") for name in sections}

    def write_section(name: str) -> None:
        tables[name].replace(sections[name]())

    with scratch_scope(spark):
        run_concurrently(spark, *(partial(write_section, name) for name in sections))
    return tables
