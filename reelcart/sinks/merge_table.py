"""Atomic, idempotent upserts into a Parquet table."""

from __future__ import annotations

import hashlib
import time
from bisect import bisect_left
from collections import defaultdict, deque
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by, struct
from pyspark.sql.types import StructType

from reelcart import storage
from reelcart.operators.rows import empty_table, union_all

CombineFn = Callable[[DataFrame], DataFrame]

VERSION = "_version"


# Folders written by this run, keyed by name, and those it has since superseded, keyed by table path.
_own_folders: dict[str, storage.ManagedFolder] = {}
_superseded_folders: dict[str, deque[tuple[float, storage.ManagedFolder]]] = (
    defaultdict(deque)
)


class _Commit(NamedTuple):
    """A committed data folder covering versions ``first`` through ``version``."""

    version: int
    first: int
    folder: str
    change: str


class MergeTable:
    """A single-writer Parquet table that is updated by merging changes into it.

    ``combine`` reduces any mix of existing and new rows to the current state, for example by
    summing totals per key. It may use the ``_version`` column, which is higher for newer rows.

    A merge writes a new folder and then an empty commit marker, so a job that fails midway leaves
    the table unchanged. Recent changes are stored as deltas and compacted into the base data once
    they match its size, so merge cost scales with the size of the change, not of the table. Markers
    are looked up by name, so opening a table takes O(log n) lookups for n versions.

    Folders written by this run are deleted ``retention_seconds`` after it supersedes them. Folders
    from earlier runs are never deleted; :meth:`replaced_folders` lists those safe to remove.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        combine: CombineFn,
        *,
        retention_seconds: float = 3600.0,
    ) -> None:
        self.path = path
        self._spark = spark
        self._schema = schema
        self._combine = combine
        self._retention_seconds = retention_seconds
        self._live: list[_Commit] = []
        version = self._latest_version()
        while version > 0:
            self._live.insert(0, self._commit(version))
            version = self._live[0].first - 1

    @classmethod
    def like(cls, rows: DataFrame, path: str, combine: CombineFn) -> MergeTable:
        """Open the table for changes with the schema of ``rows``, without evaluating ``rows``."""
        schema = combine(rows.withColumn(VERSION, lit(0))).schema
        return cls(rows.sparkSession, path, schema, combine)

    @property
    def version(self) -> int:
        """The number of changes merged so far."""
        return self._live[-1].version if self._live else 0

    def read(self) -> DataFrame:
        """Return the current snapshot of the table."""
        if not self._live:
            return empty_table(self._spark, self._schema)
        if len(self._live) == 1:
            return self._scan(self._live[0]).drop(VERSION)
        return self._combine(union_all(map(self._scan, self._live)))

    def has_change(self, change_id: str) -> bool:
        """Return whether the change with this ID has been committed."""
        change_hash = _hash_change_id(change_id)
        attempted_versions = storage.list_names(
            self._spark, storage.join_path(self.path, "_changes", change_hash)
        )
        commits = (self._commit(int(version)) for version in attempted_versions)
        return any(
            commit is not None and commit.change == change_hash for commit in commits
        )

    def merge(self, rows: DataFrame, change_id: str) -> bool:
        """Merge ``rows`` unless ``change_id`` is already committed; return whether it merged."""
        if self.has_change(change_id):
            return False
        commits_to_compact = self._commits_to_absorb()
        dfs = [
            rows.withColumn(VERSION, lit(self.version + 1)),
            *map(self._scan, commits_to_compact),
        ]
        self._write(self._combine(union_all(dfs)), change_id, commits_to_compact)
        return True

    def live_folders(self) -> list[str]:
        """Return the data folders of the current snapshot. No other data folders are needed."""
        return [storage.join_path(self.path, commit.folder) for commit in self._live]

    def replaced_folders(self) -> list[str]:
        """Return the folders that still exist but are superseded according to the commit log."""
        superseded_commits = set(map(self._commit, range(1, self.version))) - set(
            self._live
        )
        folders = (
            storage.join_path(self.path, commit.folder)
            for commit in sorted(superseded_commits)
        )
        return [folder for folder in folders if storage.exists(self._spark, folder)]

    def _write(
        self, rows: DataFrame, change_id: str, compacted_commits: Sequence[_Commit]
    ) -> None:
        version = self.version + 1
        change_hash = _hash_change_id(change_id)
        first_version = compacted_commits[0].first if compacted_commits else version
        folder = storage.ManagedFolder(self._spark, self.path, f"v{version}")
        rows.write.mode("append").parquet(folder.path)
        if self._commit(version) is not None:
            raise RuntimeError(
                f"another writer changed {self.path}; open it again and retry"
            )
        # The first marker only maps the change to a version; the second one commits it.
        self._mark("_changes", change_hash, str(version))
        self._mark(
            "_commits", str(version), f"{first_version}.{folder.name}.{change_hash}"
        )
        _own_folders[folder.name] = folder
        retained_commits = [
            commit for commit in self._live if commit not in compacted_commits
        ]
        self._live = [
            *retained_commits,
            _Commit(version, first_version, folder.name, change_hash),
        ]
        self._retire(compacted_commits)

    def _mark(self, *path_parts: str) -> None:
        storage.write_bytes(self._spark, storage.join_path(self.path, *path_parts), b"")

    def _commit(self, version: int) -> _Commit | None:
        folder = storage.join_path(self.path, "_commits", str(version))
        if not (markers := storage.list_names(self._spark, folder)):
            return None
        first_version, *fields = markers[0].split(".")
        return _Commit(version, int(first_version), *fields)

    def _latest_version(self) -> int:
        upper_bound = 1
        while self._commit(upper_bound) is not None:
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound),
            True,
            key=lambda version: self._commit(version) is None,
        )

    def _commits_to_absorb(self) -> list[_Commit]:
        sizes = [
            storage.size_in_bytes(self._spark, folder) for folder in self.live_folders()
        ]
        for index, size in enumerate(sizes):
            if size <= sum(sizes[index + 1 :]):
                return self._live[index:]
        return []

    def _scan(self, commit: _Commit) -> DataFrame:
        path = storage.join_path(self.path, commit.folder)
        rows = self._spark.read.schema(self._schema).parquet(path)
        return rows.withColumn(VERSION, lit(commit.version))

    def _retire(self, compacted_commits: Sequence[_Commit]) -> None:
        now = time.monotonic()
        pending_deletes = _superseded_folders[self.path]
        for commit in compacted_commits:
            if commit.folder in _own_folders:
                pending_deletes.append((now, _own_folders.pop(commit.folder)))
        while (
            pending_deletes and now - pending_deletes[0][0] >= self._retention_seconds
        ):
            pending_deletes.popleft()[1].remove()


def _hash_change_id(change_id: str) -> str:
    return hashlib.sha256(change_id.encode()).hexdigest()[:32]


def upsert_by_key(*keys: str) -> CombineFn:
    """Return a ``combine`` function that keeps the latest row for each key."""

    def combine(rows: DataFrame) -> DataFrame:
        values = struct(
            *(name for name in rows.columns if name not in (*keys, VERSION))
        )
        latest_df = rows.groupBy(*keys).agg(max_by(values, VERSION).alias("newest"))
        return latest_df.select(*keys, "newest.*")

    return combine


def keep_all(rows: DataFrame) -> DataFrame:
    """Keep every row. Use as ``combine`` for append-only tables, where merges only compact files."""
    return rows.drop(VERSION)
