"""Shared fixtures for the Spark session and test data directories."""

import os

import pytest

from flowguard.models.classifiers import TRAINING_PARTITIONS_SETTING
from flowguard.operators.allow_list import AllowList
from flowguard.operators.joins import BROADCAST_LIMIT_SETTING
from flowguard.session import build_session
from flowguard.sources.inputs import read_table
from tests.odd_tables import write_edge_case_tables

# Disable broadcast joins and partition coalescing so that small inputs exercise the large-input code paths.
_LARGE_INPUT_SETTINGS = {
    BROADCAST_LIMIT_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        TRAINING_PARTITIONS_SETTING: "2",
        "spark.driver.memory": "4g",
        # The inputs are too small for the JVM's optimizing compiler to pay off.
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        # A half-hour UTC offset with daylight saving exposes results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def as_if_large(spark):
    for name, value in _LARGE_INPUT_SETTINGS.items():
        spark.conf.set(name, value)
    yield
    for name in _LARGE_INPUT_SETTINGS:
        spark.conf.unset(name)


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("odd-tables"))


@pytest.fixture(scope="session")
def allow_list(spark, odd_dir):
    return AllowList(read_table(spark, odd_dir, "allow_list"))
