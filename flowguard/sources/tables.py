"""Parquet tables with atomic append, overwrite and upsert commits."""

from collections.abc import Mapping, Sequence
from datetime import datetime
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    max_by,
    struct,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.types import StringType, StructField, StructType

from flowguard.clock import to_micros
from flowguard.errors import FlowGuardError
from flowguard.operators.joins import Lookup
from flowguard.sources import files
from flowguard.sources.commits import FOLDER_COLUMN, Commit, CommitLog
from flowguard.sources.frames import (
    to_struct_type,
    create_local_dataframe,
    write_with_metrics,
)

_APPEND = "append"
_REPLACE = "replace"
_REPLACE_PARTITIONS = "replace_partitions"
_UPSERTS_BEFORE_COMPACTION = 16


class Table:
    """A Parquet table with atomic writes, which are also idempotent when given a commit name.

    ``schema`` applies until the first write; without it, reading an unwritten table raises an error.
    After that, the schema recorded in the latest commit is used, so no schema inference is needed.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        partition_by: Sequence[str] = (),
        schema: StructType | str | None = None,
    ):
        self.spark = spark
        self.log = CommitLog(spark, root)
        self.root = self.log.root
        self._partition_by = list(partition_by)
        self._initial_schema = schema

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self.log.latest() is not None

    def read(self) -> DataFrame:
        """Read a snapshot of the table. Later writes do not affect the returned DataFrame."""
        return self._scan(self.live_folders()).drop(FOLDER_COLUMN)

    def row_count(self) -> int:
        """Return the row count, using commit metadata unless a commit has been partially overwritten."""
        live_entries = self._live()
        if all(path == commit.path for commit, path in live_entries):
            return sum(commit.info["rows"] for commit, _ in live_entries)
        return self.read().count()

    def rows_of(self, commit: Commit) -> DataFrame:
        """Read the rows written by the given commit."""
        return self._scan([commit.path] if commit.info["rows"] else []).drop(
            FOLDER_COLUMN
        )

    def append(self, df: DataFrame, name: str | None = None) -> Commit:
        """Append rows to the table."""
        return self._write(df, name, _APPEND)

    def replace(self, df: DataFrame, name: str | None = None) -> Commit:
        """Overwrite the entire table."""
        return self._write(df, name, _REPLACE)

    def replace_partitions(
        self, df: DataFrame, name: str | None = None, after: int | None = None
    ) -> Commit:
        """Overwrite only the partitions present in ``df``, matching on the first partition column.

        ``after`` is the commit count of the snapshot ``df`` derives from. The write is rejected if it has changed.
        """
        if after is not None and after != len(self.log.commits()):
            raise FlowGuardError(
                f"{self.root} was written to in the meantime; run the job again"
            )
        if not self._partition_by:
            raise ValueError(f"{self.root} has no partitions to replace")
        return self._write(df, name, _REPLACE_PARTITIONS)

    def insert_missing(
        self,
        df: DataFrame,
        keys: Sequence[str],
        time_column: str,
        name: str | None = None,
        time_range: tuple[datetime, datetime] | None = None,
        has_copies: bool = False,
    ) -> Commit:
        """Append rows with new keys. Keys must be unique in ``df``; set ``has_copies`` to drop exact duplicates.

        ``time_column`` must be non-null and identical across all deliveries of a key. Each commit records its
        min and max timestamps, so only commits that overlap the new rows are scanned, not the whole table.
        Passing a ``time_range`` that covers the new rows avoids an extra pass to compute it.
        """
        if name is not None and (existing_commit := self.log.find(name)):
            return existing_commit
        micros = unix_micros(time_column)
        range_exprs = {"earliest": F.min(micros), "latest": F.max(micros)}
        if self.live_folders():
            bounds = (
                map(to_micros, time_range)
                if time_range
                else df.agg(*range_exprs.values()).first()
            )
            df = self._without_stored(df, keys, time_column, *bounds)
        return self._write(
            df.distinct() if has_copies else df, name, _APPEND, range_exprs
        )

    def compact(self) -> Commit:
        """Rewrite the table as a single commit so readers do not have to scan many small ones."""
        commit_infos = [commit.info for commit, _ in self._live()]
        range_exprs = {
            bound: lit(agg_fn(info[bound] for info in commit_infos))
            for bound, agg_fn in (("earliest", min), ("latest", max))
            if commit_infos and all(bound in info for info in commit_infos)
        }
        return self._write(
            self.read().hint("rebalance", *self._partition_by),
            None,
            _REPLACE,
            range_exprs,
        )

    def live_folders(self) -> list[str]:
        """Return the directories that ``read`` scans. Retention may delete any other data directory under the root."""
        return [path for _, path in self._live()]

    def _live(self) -> list[tuple[Commit, str]]:
        live_entries, overwritten = [], set()
        for commit in reversed(self.log.commits()):
            partitions = commit.info["partitions"]
            if not overwritten.isdisjoint(partitions):
                live_entries += [
                    (commit, f"{commit.path}/{name}")
                    for name in partitions
                    if name not in overwritten
                ]
            elif commit.info["rows"]:
                live_entries.append((commit, commit.path))
            if commit.info["mode"] == _REPLACE:
                break
            if commit.info["mode"] == _REPLACE_PARTITIONS:
                overwritten.update(partitions)
        return live_entries

    def _without_stored(
        self,
        df: DataFrame,
        keys: Sequence[str],
        time_column: str,
        min_micros: int | None,
        max_micros: int | None,
    ) -> DataFrame:
        if min_micros is None:
            return df
        overlapping_paths = [
            path
            for commit, path in self._live()
            if commit.info.get("earliest", min_micros) <= max_micros
            and commit.info.get("latest", max_micros) >= min_micros
        ]
        if not overlapping_paths:
            return df
        bounds = (timestamp_micros(lit(micros)) for micros in (min_micros, max_micros))
        existing_df = self._scan(overlapping_paths).filter(
            col(time_column).between(*bounds)
        )
        return Lookup(existing_df.select(*keys), keys, is_stored=True).attach(
            df, "left_anti"
        )

    def _schema(self) -> StructType:
        if self._initial_schema is not None and not self.exists():
            return to_struct_type(self._initial_schema)
        return StructType.fromJson(self.log.require_latest().info["schema"])

    def _scan(self, paths: list[str]) -> DataFrame:
        schema = StructType([*self._schema(), StructField(FOLDER_COLUMN, StringType())])
        if not paths:
            return create_local_dataframe(self.spark, [], schema)
        df = (
            self.spark.read.schema(schema).option("basePath", self.root).parquet(*paths)
        )
        return df.selectExpr(*(f"`{name}`" for name in schema.names))

    def _write(
        self,
        df: DataFrame,
        name: str | None,
        mode: str,
        metric_exprs: Mapping[str, Column] | None = None,
    ) -> Commit:
        def write_data_files(path: str) -> dict[str, Any]:
            metrics = write_with_metrics(
                df,
                lambda observed_df: observed_df.write.partitionBy(
                    self._partition_by
                ).parquet(path),
                metric_exprs,
            )
            partitions = (
                files.list_names(self.spark, path) if self._partition_by else []
            )
            return {
                **metrics,
                "mode": mode,
                "partitions": partitions,
                "schema": df.schema.jsonValue(),
            }

        return self.log.commit(name, write_data_files)


class KeyedTable(Table):
    """A merge-on-read table with one current row per key.

    Upserts write only changed rows, and reads select the latest row per key. To limit write amplification, the
    table is compacted only after many upserts have accumulated at least as many rows as the base commit.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        keys: Sequence[str],
        schema: StructType | str | None = None,
    ):
        super().__init__(spark, root, schema=schema)
        self.keys = list(keys)

    def read(
        self, matching: DataFrame | None = None, columns: Sequence[str] = ()
    ) -> DataFrame:
        """Read the latest row per key, optionally restricted to the keys in ``matching`` and the given ``columns``."""
        paths = self.live_folders()
        versions_df = self._scan(paths)
        columns = columns or versions_df.columns[:-1]
        if matching is not None:
            versions_df = versions_df.join(
                matching.select(*self.keys), self.keys, "left_semi"
            )
        if len(paths) <= 1:
            return versions_df.select(*columns)
        latest_row = max_by(struct(*columns), FOLDER_COLUMN)
        return (
            versions_df.groupBy(*self.keys)
            .agg(latest_row.alias("newest"))
            .select("newest.*")
        )

    def row_count(self) -> int:
        """Return the number of distinct keys."""
        return self.read(columns=self.keys).count()

    def upsert(self, df: DataFrame, name: str | None = None) -> Commit:
        """Insert or replace rows by key. Keys must be unique in ``df``."""
        commit = self.append(df, name)
        row_counts = [live_commit.info["rows"] for live_commit, _ in self._live()]
        if (
            len(row_counts) > _UPSERTS_BEFORE_COMPACTION
            and sum(row_counts[:-1]) >= row_counts[-1]
        ):
            self.compact()
        return commit
