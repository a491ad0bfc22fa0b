"""Versioned Parquet tables with atomic commits and writes that are safe to retry after a restart.

Each write goes to a new ``commit=...`` subdirectory and is committed only once Spark writes its ``_SUCCESS``
marker. Readers therefore never see a partial write, and no files are overwritten or deleted. A write may have a
label, such as a batch ID, that acts as an idempotency key: the write is skipped if its label is already committed.

Small commits are compacted in tiers, which keeps both read and write amplification low.

Each table supports a single writer at a time. The three write operations correspond to append, overwrite and
``MERGE`` in a table format such as Delta Lake or Iceberg.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from walletlens import limits
from walletlens.operators.joins import broadcast_if_small
from walletlens.sources.filesystem import folder_size_bytes, glob_paths
from walletlens.workspace import SizedFrame

# A commit holds a full snapshot, a base snapshot awaiting its first merge, or a change set. A compaction of
# consecutive change sets has the kind rollup-<tier>-<first commit number it replaces>.
_SNAPSHOT = "snapshot"
_BASE = "base"
_CHANGES = "changes"
_ROLLUP = "rollup"

_BUCKETS, _BUCKETS_PER_RUN = 16_384, 16


class _Commit(NamedTuple):
    number: int
    kind: str
    label: str
    path: str

    @property
    def tier(self) -> int:
        return int(self.kind.split("-")[1]) if self.kind.startswith(_ROLLUP) else 0

    @property
    def replaces_from(self) -> int:
        """The first commit number in the range that this commit covers."""
        if self.kind.startswith(_ROLLUP):
            return int(self.kind.split("-")[2])
        return self.number if self.kind == _CHANGES else 0


class _VersionedTable:
    """A table stored as a sequence of commits under a path.

    Passing a DDL ``schema`` avoids schema inference and allows reading a table with no commits.

    If ``found_by`` is set, rows are clustered by a hash of that column, so a lookup of a few values can skip
    unrelated files, row groups and pages.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | None = None,
        found_by: str | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self.found_by = found_by
        self._known_to_writer: list[_Commit] = []

    def exists(self) -> bool:
        """Return whether the table has any commits."""
        return bool(self._commits())

    def labels(self) -> set[str]:
        """Return the labels of all committed writes."""
        return {commit.label for commit in self._commits() if commit.label}

    def _commits(self) -> list[_Commit]:
        """Return all commits, oldest first. The single writer caches them to avoid repeated directory listings."""
        if self._known_to_writer:
            return self._known_to_writer
        commits = []
        for marker in glob_paths(self.spark, f"{self.path}/commit=*/_SUCCESS"):
            commit_dir = marker.removesuffix("/_SUCCESS")
            number, kind, label, _ = commit_dir.rpartition("commit=")[2].split(".")
            commits.append(_Commit(int(number), kind, label, commit_dir))
        return sorted(commits)

    def _live_commits(self) -> list[_Commit]:
        """Return the visible commits that have not been superseded."""
        commits, active = list(self._commits()), []
        while len(commits) > 1 and commits[-1].kind == _BASE:
            commits.pop()
        for commit in reversed(commits):
            if not active or commit.number < active[-1].replaces_from:
                active.append(commit)
        return active[::-1]

    def _commit(
        self,
        df: DataFrame,
        kind: str,
        label: str | None,
        partition_by: Sequence[str] = (),
    ) -> None:
        if label is not None and not re.fullmatch(r"[A-Za-z0-9_-]+", label):
            raise ValueError(
                f"A label may hold only letters, digits, '_' and '-', unlike {label!r}"
            )
        commits = self._commits()
        number = commits[-1].number + 1 if commits else 1
        commit_dir = f"{self.path}/commit={number:010d}.{kind}.{label or ''}.{uuid.uuid4().hex[:12]}"
        writer = self._laid_out(df, partition_by).write.partitionBy(*partition_by)
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True).parquet(
            commit_dir
        )
        self._known_to_writer = [
            *commits,
            _Commit(number, kind, label or "", commit_dir),
        ]
        self.schema = self.schema or df.drop("_deleted").schema.toNullable().toDDL()

    def _laid_out(self, df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
        """Rebalance by partition value or bucket range to avoid small files and split skewed partitions."""
        if partition_by:
            return df.hint("rebalance", *partition_by)
        if not self.found_by:
            return df
        bucketed = df.selectExpr(
            "*", self._bucket, f"_bucket div {_BUCKETS_PER_RUN} AS _run"
        )
        return (
            bucketed.hint("rebalance", "_run")
            .sortWithinPartitions("_bucket")
            .drop("_run")
        )

    @property
    def _bucket(self) -> str:
        return f"INT(pmod(xxhash64({self.found_by}), {_BUCKETS})) AS _bucket"

    def _load(self, commits: Sequence[_Commit], condition: str = "true") -> DataFrame:
        """Read the given commits, including the ``commit`` and ``_deleted`` metadata columns."""
        if self.schema is None:
            if not commits:
                raise FileNotFoundError(f"Nothing has been committed to {self.path}")
            self.schema = (
                self.spark.read.parquet(commits[-1].path)
                .drop("_deleted", "_bucket")
                .schema.toDDL()
            )
        reader = self.spark.read.schema(
            f"{self.schema}, _bucket INT, _deleted BOOLEAN, commit STRING"
        )
        df = (reader.option("basePath", self.path) if commits else reader).parquet(
            *(c.path for c in commits)
        )
        return df.filter(condition).drop("_bucket")

    def _current(self, condition: str) -> DataFrame:
        return self._load(self._live_commits(), condition).drop("commit", "_deleted")

    def read(self, keys: SizedFrame | None = None) -> DataFrame:
        """Read all rows, or only those whose ``found_by`` value appears in ``keys``."""
        if keys is None:
            return self._current("true")
        condition = "true"
        if keys.rows < _BUCKETS:
            buckets = {row[0] for row in keys.frame.selectExpr(self._bucket).collect()}
            condition = f"_bucket IN ({', '.join(map(str, buckets or [-1]))})"
        return self._current(condition).join(
            broadcast_if_small(keys.select(self.found_by)), self.found_by, "left_semi"
        )

    def written_as(self, label: str) -> DataFrame:
        """Read the rows written under ``label``, excluding tombstones."""
        matching_commits = [
            commit for commit in self._commits() if commit.label == label
        ]
        return self._load(matching_commits, "_deleted IS NOT TRUE").drop(
            "commit", "_deleted"
        )

    def _full_tier(self, commits: Sequence[_Commit]) -> Sequence[_Commit]:
        """Return the latest commits if enough share a tier to trigger compaction, otherwise an empty list."""
        threshold = max(2, limits.TABLE_CHANGE_SETS.of(self.spark))
        latest = commits[-threshold:]
        return (
            latest
            if len(latest) == threshold and len({commit.tier for commit in latest}) == 1
            else []
        )

    def _roll_up(
        self,
        commits: Sequence[_Commit],
        df: DataFrame,
        partition_by: Sequence[str] = (),
    ) -> None:
        kind = f"{_ROLLUP}-{commits[0].tier + 1}-{commits[0].replaces_from}"
        self._commit(
            df if partition_by or self.found_by else df.hint("rebalance"),
            kind,
            None,
            partition_by,
        )

    def _bytes(self, commits: Sequence[_Commit]) -> int:
        return sum(folder_size_bytes(self.spark, commit.path) for commit in commits)


class AppendTable(_VersionedTable):
    """An append-only table."""

    @property
    def appended_folders(self) -> str:
        """A glob pattern for reading appends as a stream. Some rows may be read twice after a restart."""
        return f"{self.path}/commit=*.{_CHANGES}.*"

    def append(
        self, df: DataFrame, label: str, partition_by: Sequence[str] = ()
    ) -> None:
        """Append the rows unless ``label`` is already committed."""
        if label in self.labels():
            return
        self._commit(df, _CHANGES, label, partition_by)
        while (commits := self._full_tier(self._live_commits())) and self._bytes(
            commits
        ) <= limits.ROLLUP_BYTES.of(self.spark):
            self._roll_up(
                commits, self._load(commits).drop("commit", "_deleted"), partition_by
            )


class SnapshotTable(_VersionedTable):
    """A table that is replaced in full on each write."""

    def replace(self, df: DataFrame) -> None:
        self._commit(df, _SNAPSHOT, None)


class KeyedTable(SnapshotTable):
    """A merge-on-read table that supports upserts and deletes by non-null ``keys``.

    Changes are stored alongside the latest snapshot, so write cost scales with the change set rather than the
    table. They are compacted into a new snapshot only once they reach half its size. ``found_by`` must be one of
    the keys.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        schema: str | None = None,
        found_by: str | None = None,
    ) -> None:
        super().__init__(spark, path, schema, found_by)
        self.keys = list(keys)

    def rebase(self, df: DataFrame, label: str) -> str:
        """Write a new base snapshot unless the latest base has this label, and return the base's identifier.

        Readers see the previous version until the next `merge`, so they never see a base without its changes.
        """
        bases = [commit for commit in self._commits() if commit.kind == _BASE]
        if not bases or bases[-1].label != label:
            self._commit(df, _BASE, label)
            bases = self._commits()
        return f"on-{bases[-1].number}"

    def merge(
        self,
        upserts: DataFrame,
        deletes: DataFrame | None = None,
        label: str | None = None,
    ) -> None:
        """Atomically delete all rows whose key appears in either DataFrame and insert ``upserts``."""
        if label in self.labels():
            return
        if not self.exists():
            self._commit(upserts, _SNAPSHOT, label)
            return
        changes = upserts.withColumn("_deleted", F.lit(False))
        if deletes is not None:
            tombstones = deletes.selectExpr(*self.keys, "true AS _deleted")
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        self._commit(changes, _CHANGES, label)
        while commits := self._full_tier((active := self._live_commits())[1:]):
            if 2 * self._bytes(active[1:]) >= self._bytes(active[:1]):
                self.replace(
                    self.read() if self.found_by else self.read().hint("rebalance")
                )
            else:
                self._roll_up(commits, self._net_changes(commits))

    def _net_changes(
        self, commits: Sequence[_Commit], condition: str = "true"
    ) -> DataFrame:
        """Return each key's rows from the latest commit that contains the key."""
        is_latest = (
            f"commit = max(commit) OVER (PARTITION BY {', '.join(self.keys)})"
            if len(commits) > 1
            else "true"
        )
        flagged = self._load(commits, condition).selectExpr(
            "*", f"{is_latest} AS _latest"
        )
        return flagged.filter("_latest").drop("_latest", "commit")

    def _current(self, condition: str) -> DataFrame:
        active = self._live_commits()
        snapshot = self._load(active[:1], condition).drop("commit", "_deleted")
        if len(active) <= 1:
            return snapshot
        unchanged = snapshot.join(
            self._load(active[1:], condition).select(*self.keys), self.keys, "left_anti"
        )
        upserts = self._net_changes(active[1:], condition).filter("NOT _deleted")
        return upserts.select(*snapshot.columns).unionByName(unchanged)
