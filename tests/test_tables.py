"""Tests for commit-log-backed tables and scratch storage."""

from pathlib import Path
from unittest import mock
from urllib.parse import urlparse

import pytest

from flowguard.clock import to_micros
from flowguard.errors import FlowGuardError, MissingInputError
from flowguard.sources import files
from flowguard.sources.commits import CommitLog
from flowguard.sources.frames import create_local_dataframe
from flowguard.sources.scratch import materialize, scratch_scope, get_shared_folder
from flowguard.sources.tables import KeyedTable, Table
from tests.rows import timestamp_at, values
from tests.stops import stopped_at


def make_key_amount_df(spark, *rows):
    return create_local_dataframe(spark, rows, "key string, amount int")


def test_reading_unwritten_table_raises_unless_schema_is_given(spark, tmp_path):
    with pytest.raises(MissingInputError):
        Table(spark, str(tmp_path)).read()
    assert Table(spark, str(tmp_path), schema="key string").read().count() == 0


def test_named_write_is_idempotent(spark, tmp_path):
    for amount in (1, 2):
        Table(spark, str(tmp_path)).append(
            make_key_amount_df(spark, ("a", amount)), "batch 1/é"
        )
    assert values(Table(spark, str(tmp_path)).read(), "amount") == [1]


def test_interrupted_write_is_not_visible_and_can_be_retried(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.replace(make_key_amount_df(spark, ("a", 1)))
    with stopped_at(files, "write_json"):
        table.replace(make_key_amount_df(spark, ("a", 2)), "second")
    before_retry_df = table.read()
    table.replace(make_key_amount_df(spark, ("a", 3)), "second")
    assert (values(before_retry_df, "amount"), values(table.read(), "amount")) == (
        [1],
        [3],
    )


def test_long_commit_log_loads_from_few_markers_and_stale_readers_catch_up(
    spark, tmp_path
):
    writer = CommitLog(spark, str(tmp_path))
    reader = CommitLog(spark, str(tmp_path))
    written_commits = []
    for number in range(70):
        written_commits.append(writer.note(f"note/{number}", number=number))
        if number % 11 == 0:
            assert reader.commits() == written_commits
    with mock.patch.object(files, "read_json", wraps=files.read_json) as read_json_spy:
        assert CommitLog(spark, str(tmp_path)).commits() == written_commits
    assert read_json_spy.call_count == 3
    assert [commit.info["number"] for commit in written_commits] == list(range(70))


def test_commit_log_appends_after_single_commit_markers(spark, tmp_path):
    for number in range(1, 6):
        entry = {"name": str(number), "folder": f"commit={number}", "info": {}}
        files.write_json(spark, f"{tmp_path}/_commits/{number:010d}.json", entry)
    CommitLog(spark, str(tmp_path)).note("6")
    assert [
        commit.name for commit in CommitLog(spark, str(tmp_path)).commits()
    ] == list("123456")


def test_replace_partitions_preserves_other_partitions(spark, tmp_path):
    table = Table(spark, str(tmp_path), partition_by=["key"])
    table.append(make_key_amount_df(spark, ("007", 1), ("a/b", 2), (None, 3)))
    table.replace_partitions(make_key_amount_df(spark, ("a/b", 4), (None, 5)))
    table.append(make_key_amount_df(spark, ("a/b", 6)))
    table.replace_partitions(make_key_amount_df(spark))
    assert values(table.read(), "key", "amount") == [
        (None, 5),
        ("007", 1),
        ("a/b", 4),
        ("a/b", 6),
    ]
    assert table.row_count() == 4
    with pytest.raises(FlowGuardError, match="in the meantime"):
        table.replace_partitions(make_key_amount_df(spark, ("007", 7)), after=3)


def test_insert_missing_skips_existing_keys_before_and_after_compaction(
    spark, tmp_path
):
    table = Table(spark, str(tmp_path))

    def insert(*seconds):
        df = create_local_dataframe(
            spark,
            [(second, timestamp_at(second)) for second in seconds],
            "key int, ts timestamp",
        )
        return table.insert_missing(df, ["key"], "ts").info["rows"]

    assert [insert(1, 2), insert(), insert(2, 3), insert(9), insert(1, 9)] == [
        2,
        0,
        1,
        1,
        0,
    ]
    compaction_info = table.compact().info
    assert (compaction_info["earliest"], compaction_info["latest"]) == (
        to_micros(timestamp_at(1)),
        to_micros(timestamp_at(9)),
    )
    assert insert(3, 4) == 1
    assert values(table.read(), "key") == [1, 2, 3, 4, 9]


def test_keyed_table_returns_latest_row_per_key(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    table.upsert(make_key_amount_df(spark, ("a", 5), ("b", 5)), "z")
    table.upsert(make_key_amount_df(spark, ("b", None), ("c", 1)), "a")
    expected = [("a", 5), ("b", None), ("c", 1)]
    assert values(table.read(), "key", "amount") == expected
    assert values(
        table.read(matching=make_key_amount_df(spark, ("b", 0))), "key", "amount"
    ) == [("b", None)]
    table.compact()
    assert (values(table.read(), "key", "amount"), len(table.live_folders())) == (
        expected,
        1,
    )


def test_auto_compaction_after_many_upserts_preserves_rows(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    for amount in range(20):
        table.upsert(
            make_key_amount_df(spark, ("ab"[amount % 2], amount)), f"load-{amount}"
        )
    table.upsert(make_key_amount_df(spark, ("a", 0)), "load-0")
    assert values(table.read(), "key", "amount") == [("a", 18), ("b", 19)]
    assert (table.row_count(), len(table.live_folders())) == (2, 4)


def test_scratch_scope_removes_only_its_own_tables(spark):
    unscoped_df = materialize(spark.range(3))
    with scratch_scope(spark):
        scoped_file = Path(urlparse(materialize(spark.range(3)).inputFiles()[0]).path)
        assert scoped_file.is_relative_to(get_shared_folder(spark))
    assert not scoped_file.exists()
    assert unscoped_df.count() == 3


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    session = mock.Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = master
    with pytest.raises(FlowGuardError, match="spark.checkpoint.dir"):
        get_shared_folder(session)
