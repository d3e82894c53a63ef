"""Parquet tables with an atomic write-then-publish commit protocol.

Overwriting a folder in place loses the existing data if a job fails midway. Instead, every write
goes to a new folder, and an empty commit marker then makes it visible:

    <table>/<folder>/part-*.parquet
    <table>/<folder>-split/partition=<name>/part-*.parquet
    <table>/_commits/<number>.<replace, append or patch>.<folder>.<label>

Readers never see a partial write. A patch overwrites only the partitions it contains. A label acts
as an idempotency key, so a restarted job can detect completed work. If two writers conflict, at
most one succeeds. Data written by an earlier run is never deleted.
"""

import uuid
from collections import Counter, defaultdict, deque
from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import dataclass
from datetime import datetime
from itertools import takewhile
from typing import Any, Literal
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructType

from caredesk.operators.versions import max_per_key
from caredesk.session import create_local_df
from caredesk.storage.files import Location, escape_glob

Mode = Literal["replace", "append", "patch"]

_PARTITION = "partition"
_SPLIT = "-split"


class ConcurrentWriteError(RuntimeError):
    """Another writer has published to the table since this write began."""


@dataclass(frozen=True)
class Commit:
    """A published write."""

    number: int
    mode: Mode
    folder: str
    label: str

    @classmethod
    def from_marker(cls, marker: str) -> "Commit":
        number, mode, folder, *label = marker.split(".", 3)
        return cls(int(number), mode, folder, unquote("".join(label)))

    @property
    def marker(self) -> str:
        parts = (
            f"{self.number:08d}",
            self.mode,
            self.folder,
            quote(self.label, safe=""),
        )
        return ".".join(filter(None, parts))


@dataclass(frozen=True)
class Draft:
    """A completed write, with its `row_count` and any other metrics observed while writing.

    `based_on` is the table version that the write started from.
    """

    folder: str
    measures: dict[str, Any]
    based_on: int

    @property
    def row_count(self) -> int:
        return self.measures["row_count"]


class Table:
    """A Parquet table whose writes are visible to readers only after they are published.

    A table with a declared schema stores only those columns and reads as empty before any commit.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str | None = None):
        self.spark = spark
        self.path = path
        self._schema = schema
        self._written_schemas: dict[str, StructType] = {}
        self._partitions: dict[str, list[str]] = {}
        self._snapshots: deque[Draft] = deque()

    def commits(self) -> list[Commit]:
        """Return all commits, oldest first."""
        markers = Location(self.spark, f"{self.path}/_commits").child_names()
        return [Commit.from_marker(marker) for marker in markers]

    def live_commits(self) -> list[Commit]:
        """Return the commits in the current snapshot: the last replace and everything after it."""
        commits = self.commits()
        start = max(
            (i for i, c in enumerate(commits) if c.mode == "replace"), default=0
        )
        return commits[start:]

    def version(self) -> int:
        """Return the table version, which is the number of commits."""
        return len(self.commits())

    def exists(self) -> bool:
        return bool(self.commits())

    def has_label(self, label: str) -> bool:
        return any(commit.label == label for commit in self.commits())

    def live_folders(self, partitions: Collection[str] | None = None) -> list[str]:
        """Return live data folders relative to the table path, optionally pruned by partition."""
        folders = defaultdict(list)
        for commit in self.live_commits():
            for partition, folder in self._folders_of(commit).items():
                if commit.mode == "patch":
                    folders[partition].clear()
                folders[partition].append(folder)
        selected = (
            name for name in folders if None in (name, partitions) or name in partitions
        )
        return [folder for name in selected for folder in folders[name]]

    def location(self) -> str:
        """Return one path to a published table's live folders, as a glob if there are several."""
        first, *rest = self.live_folders()
        if not rest:
            return f"{self.path}/{first}"
        if len(self.live_commits()) == 1:
            return f"{self.path}/{first.partition('=')[0]}=*"
        return f"{self.path}/{{{','.join([first, *rest])}}}"

    def unused_folders(self) -> dict[str, datetime]:
        """Map superseded writes and partitions, and unpublished writes, to when they became unused."""
        existing = set(Location(self.spark, self.path).child_names()) - {"_commits"}
        commits = self.commits()
        mtime_paths = {
            folder: folder for folder in existing - {c.folder for c in commits}
        }
        live: list[Commit] = []
        for commit in commits:
            marker = f"_commits/{commit.marker}"
            if commit.mode == "replace":
                mtime_paths |= {superseded.folder: marker for superseded in live}
                live.clear()
            if commit.folder in existing:
                patched = self._folders_of(commit) if commit.mode == "patch" else {}
                for folders in map(self._folders_of, live if patched else []):
                    for name in folders.keys() & patched.keys():
                        mtime_paths.setdefault(folders[name], marker)
                live.append(commit)
        return {
            f"{self.path}/{folder}": Location(
                self.spark, f"{self.path}/{mtime_path}"
            ).modified_at()
            for folder, mtime_path in mtime_paths.items()
        }

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current snapshot, or selected partitions of it, isolated from later writes."""
        return self._read(self.live_folders(partitions), self.live_commits())

    def read_writes(self, writes: Sequence[Commit | Draft]) -> DataFrame:
        """Read the rows of the given writes, whether or not they are published."""
        return self._read(
            [f for write in writes for f in self._folders_of(write).values()], writes
        )

    def draft(
        self,
        rows: DataFrame,
        hidden: Sequence[str] = (),
        partition: Column | None = None,
        based_on: int | None = None,
        **measures: Column,
    ) -> Draft:
        """Write rows without publishing them, computing the aggregates in the same pass.

        Args:
            hidden: Columns used only to compute `measures` and dropped before writing.
            partition: Each row's partition value, limited to letters, digits, `_` and `-`.
            based_on: The table version the rows were derived from. Defaults to the current one.
        """
        based_on = self.version() if based_on is None else based_on
        observation = Observation()
        metrics = (measure.alias(name) for name, measure in measures.items())
        output = rows.observe(
            observation, expr("count(1) AS row_count"), *metrics
        ).drop(*hidden)
        if self._schema:
            output = output.to(StructType.fromDDL(self._schema))
        folder, writer = uuid.uuid4().hex, output.write
        if partition is not None:
            folder += _SPLIT
            writer = output.withColumn(_PARTITION, partition).write.partitionBy(
                _PARTITION
            )
        writer.parquet(f"{self.path}/{folder}")
        if partition is not None and observation.get["row_count"] == 0:
            # An empty partitioned write produces no data files, so add one to preserve the schema.
            empty_df = create_local_df(self.spark, [], output.schema.toDDL())
            empty_df.write.parquet(f"{self.path}/{folder}/{_PARTITION}=empty")
        self._written_schemas[folder] = output.schema
        return Draft(folder, observation.get, based_on)

    def publish(self, draft: Draft, mode: Mode = "replace", label: str = "") -> Draft:
        """Make a draft visible to readers, or raise `ConcurrentWriteError`.

        Two writers can both pass the version check and create markers with the same number. Each
        therefore rereads the commit log and deletes its own marker if it finds a conflict.
        """
        commit = Commit(draft.based_on + 1, mode, draft.folder, label)
        if self.version() == draft.based_on:
            marker = Location(self.spark, f"{self.path}/_commits/{commit.marker}")
            marker.touch()
            if [other for other in self.commits() if other.number == commit.number] == [
                commit
            ]:
                return draft
            marker.take_back()
        raise ConcurrentWriteError(
            f"{self.path} was changed by another writer; run again."
        )

    def replace(self, rows: DataFrame, label: str = "") -> Draft:
        """Atomically overwrite the table with the given rows."""
        return self.publish(self.draft(rows), "replace", label)

    def replace_snapshot(
        self, rows: DataFrame, label: str = "", keep: int = 10
    ) -> None:
        """Overwrite a table that a stream rewrites in full on every micro-batch.

        The last `keep` snapshots written by this instance are retained for in-flight readers,
        and its older snapshots are deleted.
        """
        self._snapshots.append(self.replace(rows, label))
        while len(self._snapshots) > max(keep, 1):
            Location(
                self.spark, f"{self.path}/{self._snapshots.popleft().folder}"
            ).take_back()

    def append(
        self, rows: DataFrame, label: str = "", based_on: int | None = None
    ) -> Draft | None:
        """Append rows, unless a commit with this label already exists.

        The rows are computed either way, because a stream replaying a batch must rebuild its state.
        """
        draft = self.draft(rows, based_on=based_on)
        prior_commits = self.commits()[: draft.based_on] if label else []
        if any(commit.label == label for commit in prior_commits):
            return None
        return self.publish(draft, "append", label)

    def catch_up(
        self,
        sources: Iterable["Table"],
        summarize: Callable[[DataFrame], DataFrame],
        **counts: Column,
    ) -> Counter:
        """Incrementally append a summary of the source commits published since the last call.

        Returns the `row_count` of the appended rows, and any other counts over them.
        """
        prior_commits = self.commits()
        processed = {commit.label for commit in prior_commits}
        version = len(prior_commits)
        totals = Counter()
        for source in sources:
            newest_first = reversed(source.live_commits())
            pending = list(
                takewhile(lambda commit: commit.folder not in processed, newest_first)
            )
            if pending:
                summary = summarize(source.read_writes(pending))
                draft = self.draft(summary, based_on=version, **counts)
                totals.update(
                    self.publish(draft, "append", label=pending[0].folder).measures
                )
                version += 1
        return totals

    def _folders_of(self, write: Commit | Draft) -> dict[str | None, str]:
        """Return a write's folders by partition. Writes are immutable, so the listing is cached."""
        if not write.folder.endswith(_SPLIT):
            return {None: write.folder}
        if write.folder not in self._partitions:
            names = Location(self.spark, f"{self.path}/{write.folder}").child_names()
            self._partitions[write.folder] = [
                n.partition("=")[2] for n in names if "=" in n
            ]
        return {
            n: f"{write.folder}/{_PARTITION}={n}"
            for n in self._partitions[write.folder]
        }

    def _read(
        self, folders: Sequence[str], writes: Sequence[Commit | Draft]
    ) -> DataFrame:
        if folders:
            schema = self._written_schemas.get(writes[-1].folder, self._schema)
            reader = self.spark.read.schema(schema) if schema else self.spark.read
            return reader.parquet(
                *(escape_glob(f"{self.path}/{folder}") for folder in folders)
            )
        if self._schema:
            return create_local_df(self.spark, [], self._schema)
        if writes:
            return self.read_writes(writes[-1:]).limit(0)
        raise FileNotFoundError(f"Nothing has been published at {self.path}")


class KeyedTable:
    """A merge-on-read table with one row per key, where an upsert writes only the changed rows.

    Changes are appended on top of a base. A read combines the latest change per key with the
    unchanged base rows, so the base is not shuffled as long as the changed keys can be broadcast.
    Once `max_changes` writes have accumulated, they are compacted into a new base.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        schema: str | None = None,
        max_changes: int = 16,
    ):
        self.log = Table(
            spark, path, schema and f"{schema}, _change_no int, _removed boolean"
        )
        self.keys = list(keys)
        self._max_changes = max_changes

    def exists(self) -> bool:
        return self.log.exists()

    def read(self, among: DataFrame | None = None) -> DataFrame:
        """Read all rows, or only those whose key appears in the materialized DataFrame `among`."""
        return self._entries(among).drop("_change_no", "_removed")

    def upsert(
        self,
        rows: DataFrame,
        label: str = "",
        remove: Column | None = None,
        based_on: int | None = None,
    ) -> int:
        """Upsert rows by key, deleting the keys for which `remove` is true.

        The rows must have unique keys. Returns the number of changes written.
        """
        version = self.log.version() if based_on is None else based_on
        is_removed = lit(False) if remove is None else remove
        changes = rows.withColumns({"_change_no": lit(version), "_removed": is_removed})
        written = self.log.append(changes, label, version)
        if len(self.log.live_commits()) >= self._max_changes:
            version = self.log.version()
            self.log.publish(self.log.draft(self._entries(), based_on=version))
        return written.row_count if written else 0

    def _entries(self, among: DataFrame | None = None) -> DataFrame:
        def read_filtered(writes: Sequence[Commit]) -> DataFrame:
            rows = self.log.read_writes(writes)
            return rows if among is None else self._matched(rows, among, "left_semi")

        commits = self.log.live_commits()
        entries = read_filtered(commits[:1])
        if len(commits) > 1:
            changes = read_filtered(commits[1:])
            value_columns = [
                c for c in changes.columns if c not in (*self.keys, "_change_no")
            ]
            # A key has at most one row per write, so map-side aggregation would gain little.
            by_key = changes.repartition(*self.keys)
            latest = max_per_key(by_key, self.keys, ["_change_no", *value_columns])
            entries = self._matched(entries, changes, "left_anti").unionByName(latest)
        return entries.where("NOT _removed")

    def _matched(self, rows: DataFrame, other: DataFrame, how: str) -> DataFrame:
        join_keys = other.selectExpr(*(f"{key} AS _other_{key}" for key in self.keys))
        return rows.join(
            join_keys, [expr(f"{key} <=> _other_{key}") for key in self.keys], how
        )
