"""Commit log for atomic writes, so that a restarted job can detect completed outputs.

Each write goes to a new directory and is committed only once its marker file exists. Data is never renamed,
overwritten or deleted, so an interrupted write leaves all previous commits readable, even on object stores.
A log supports only one writer at a time.

Markers are immutable and numbered consecutively. Every second marker lists the last two commits, every fourth the
last four, and so on, so loading even a long log reads only a few markers.
"""

import math
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from typing import Any
from urllib.parse import quote

from pyspark.sql import SparkSession

from flowguard.errors import MissingInputError
from flowguard.sources import files

FOLDER_COLUMN = "commit"

_MAX_COMMITS_PER_MARKER = 1024


@dataclass(frozen=True)
class Commit:
    """A completed write with its unique name, data directory and writer-supplied metadata."""

    name: str
    path: str
    info: dict[str, Any]


class CommitLog:
    """Append-only log of the commits under a root directory, oldest first."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._known: dict[str, Commit] = {}

    def commits(self) -> list[Commit]:
        """Return all commits, oldest first."""
        return list(self._catch_up().values())

    def latest(self) -> Commit | None:
        """Return the latest commit, or None if the log is empty."""
        return next(reversed(self._catch_up().values()), None)

    def require_latest(self) -> Commit:
        """Return the latest commit, or raise ``MissingInputError`` if the log is empty."""
        if latest := self.latest():
            return latest
        raise MissingInputError(f"input not found: {self.root}")

    def find(self, name: str) -> Commit | None:
        """Return the commit with the given name, or None if it does not exist."""
        return self._catch_up().get(name)

    def commit(
        self, name: str | None, write_fn: Callable[[str], dict[str, Any]]
    ) -> Commit:
        """Call ``write_fn`` with a new directory path and commit the metadata it returns.

        Named commits are idempotent: if ``name`` is already committed, skip the write and return that commit.
        """
        if name is not None and (existing_commit := self.find(name)):
            return existing_commit
        version = len(self._catch_up()) + 1
        attempt_id = uuid.uuid4().hex[:12]
        commit_dir = f"{FOLDER_COLUMN}={version:010d}-{quote(name or 'write', safe='')}-{attempt_id}"
        entry = {
            "name": name or attempt_id,
            "folder": commit_dir,
            "info": write_fn(f"{self.root}/{commit_dir}"),
        }
        entry["earlier"] = [
            {
                "name": commit.name,
                "folder": commit.path.rpartition("/")[2],
                "info": commit.info,
            }
            for commit in list(self._known.values())[
                version - math.gcd(version, _MAX_COMMITS_PER_MARKER) :
            ]
        ]
        files.write_json(self.spark, self._marker(version), entry)
        return self._catch_up()[entry["name"]]

    def note(self, name: str, **metadata: Any) -> Commit:
        """Record a metadata-only commit, unless ``name`` is already committed."""
        return self.commit(name, lambda _: metadata)

    def _marker(self, version: int) -> str:
        return f"{self.root}/_commits/{version:010d}.json"

    def _catch_up(self) -> dict[str, Commit]:
        """Refresh the commit cache by reading backwards from the latest marker to the last cached commit."""
        latest_version = self._newest_number()
        entries = []
        while (version := latest_version - len(entries)) > len(self._known):
            entry = files.read_json(self.spark, self._marker(version))
            entries += [entry, *reversed(entry.get("earlier", []))]
        for entry in reversed(entries):
            self._known[entry["name"]] = Commit(
                entry["name"], f"{self.root}/{entry['folder']}", entry["info"]
            )
        return self._known

    def _newest_number(self) -> int:
        """Find the latest marker version using exponential search followed by binary search."""
        version, step = len(self._known), 1
        while files.exists(self.spark, self._marker(version + step)):
            version, step = version + step, 2 * step
        while step := step // 2:
            if files.exists(self.spark, self._marker(version + step)):
                version += step
        return version
