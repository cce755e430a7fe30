"""Test the CLI commands, which share results through the work directory."""

import shutil

import pytest

from flowguard.cli import main
from flowguard.sources.tables import Table
from tests.rows import timestamp_at, values


@pytest.fixture
def run(spark, odd_dir, tmp_path):
    def run_command(name, *options, data=odd_dir):
        return main(
            [
                name,
                "--data",
                data,
                "--work",
                str(tmp_path),
                "--clock",
                "2025-06-05T00:00:00Z",
                *options,
            ]
        )

    return run_command


@pytest.mark.parametrize(
    "name", ["import-logs", "import-blocks", "prepare-corpus", "promote"]
)
def test_commands_without_upstream_dependencies_succeed(run, name):
    assert run(name) == 0


@pytest.mark.parametrize("name", ["publish", "retrain", "export-feedback", "watch"])
def test_missing_input_logs_error_without_raising(run, caplog, name):
    assert run(name) == 1
    assert "not found" in caplog.text or "no deployed" in caplog.text


def test_query_writes_result_table(spark, run, tmp_path, capsys):
    assert [run("query"), run("query", "--name", "scan_funnel")] == [0, 0]
    assert "scan_funnel: Per scan" in capsys.readouterr().out
    assert Table(spark, f"{tmp_path}/results/scan_funnel").row_count() > 0
