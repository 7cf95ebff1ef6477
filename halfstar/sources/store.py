"""Versioned storage for job outputs, with atomic commits.

A commit is a new folder of plain Parquet tables, published by an empty marker file that is written
last. Nothing is renamed, overwritten or deleted, so an interrupted write leaves the previous state
readable, even on object stores. Each store supports only one writer at a time.
"""

import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from halfstar.session import map_concurrently
from halfstar.sources.filesystem import create_marker, glob_paths

_COMMIT_MARKER = "_COMMITTED"

# Number of commits in one tier that are compacted into a single commit in the next tier.
_COMPACTION_FAN_IN = 8


@dataclass(frozen=True, order=True)
class Commit:
    """A commit folder named ``<version>-<kind>-<random>``.

    A 'full' commit supersedes all earlier commits, 'added' supersedes none, and 'since8' supersedes
    those from version 8 onward.
    """

    version: int
    kind: str
    path: str

    @classmethod
    def at(cls, path: str) -> "Commit":
        """Parse a commit from its folder path."""
        version, kind, _ = path.rpartition("/")[2].split("-")
        return cls(int(version), kind, path)

    @property
    def first(self) -> int:
        """The earliest version that this commit covers."""
        if self.kind == "added":
            return self.version
        return 0 if self.kind == "full" else int(self.kind.removeprefix("since"))


class TableStore:
    """A folder of named tables that are committed together atomically."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder
        self._schemas: dict[str, StructType] = {}
        self._current: list[Commit] = []

    def commits(self) -> list[Commit]:
        """Return the commits in the current snapshot, oldest first.

        Versions are contiguous, so subsequent calls only check for newer versions.
        """
        commits = list(self._current) or self._find("*")
        while commits and (
            newer_commits := self._find(f"{commits[-1].version + 1:08d}-*")
        ):
            commits += newer_commits
        active_commits = commits[-1:]
        for commit in reversed(commits):
            if commit.version < active_commits[-1].first:
                active_commits.append(commit)
        self._current = active_commits[::-1]
        return list(self._current)

    def version(self) -> int:
        """Return the latest committed version, or -1 if there are no commits."""
        return max((commit.version for commit in self.commits()), default=-1)

    def exists(self) -> bool:
        """Return whether the store has any commits."""
        return bool(self.commits())

    def has(self, name: str) -> bool:
        """Return whether the latest commit contains the named table."""
        return any(
            glob_paths(self.spark, f"{c.path}/{name}") for c in self.commits()[-1:]
        )

    def commit(
        self,
        tables: Mapping[str, DataFrame],
        *,
        append: bool = False,
        version: int | None = None,
        verify: Callable[..., None] | None = None,
    ) -> None:
        """Write ``tables`` and publish them atomically.

        An already committed ``version`` is skipped, which makes micro-batch replays idempotent.
        ``verify`` receives the written tables as keyword arguments and can raise to abort.
        """
        self._write(tables, "added" if append else "full", version, verify)

    def accumulate(
        self,
        tables: Mapping[str, DataFrame],
        version: int | None = None,
        fan_in: int = _COMPACTION_FAN_IN,
        merge: Callable[[Sequence[Commit], DataFrame], DataFrame] | None = None,
    ) -> None:
        """Append ``tables`` as in ``commit``, with tiered compaction.

        Every ``fan_in``-th commit in a tier is compacted with the others in that tier, so read and
        write amplification are both O(log n) after n commits. ``merge`` combines the commits being
        compacted with a table's new rows; by default they are unioned.
        """
        n_versions, span = self.version() + 2, 1
        while n_versions % (span * fan_in) == 0:
            span *= fan_in
        to_compact = [
            commit for commit in self.commits() if commit.version >= n_versions - span
        ]
        if not to_compact:
            self._write(tables, "added", version)
            return
        compacted_tables = {
            name: (
                merge(to_compact, df)
                if merge
                else self.read(name, to_compact).unionByName(df)
            )
            for name, df in tables.items()
        }
        self._write(compacted_tables, f"since{to_compact[0].first}", version)

    def read(self, name: str, commits: Sequence[Commit] | None = None) -> DataFrame:
        """Read a table from ``commits`` (default: the current snapshot), ignoring later commits."""
        commits = self.commits() if commits is None else commits
        if not commits:
            raise FileNotFoundError(f"Nothing has been committed to {self.folder}")
        reader = self.spark.read
        if name in self._schemas:
            reader = reader.schema(self._schemas[name])
        return reader.parquet(*(f"{commit.path}/{name}" for commit in commits))

    def _write(
        self,
        tables: Mapping[str, DataFrame],
        kind: str,
        version: int | None,
        verify: Callable[..., None] | None = None,
    ) -> None:
        next_version = self.version() + 1
        if version is None:
            version = next_version
        elif version < next_version:
            return
        elif version > next_version:
            raise ValueError(
                f"{self.folder} lacks version {next_version}, so {version} cannot follow"
            )
        path = f"{self.folder}/{version:08d}-{kind}-{uuid.uuid4().hex}"
        map_concurrently(
            self.spark,
            lambda name: tables[name].write.parquet(f"{path}/{name}"),
            tables,
        )
        self._schemas.update({name: df.schema for name, df in tables.items()})
        if verify is not None:
            verify(**{name: self.read(name, [Commit.at(path)]) for name in tables})
        create_marker(self.spark, f"{path}/{_COMMIT_MARKER}")

    def _find(self, pattern: str) -> list[Commit]:
        """List matching commits, deduplicated by version in case a zombie writer also committed."""
        markers = glob_paths(self.spark, f"{self.folder}/{pattern}/{_COMMIT_MARKER}")
        commits = sorted(
            Commit.at(marker.removesuffix(f"/{_COMMIT_MARKER}")) for marker in markers
        )
        return list({commit.version: commit for commit in commits}.values())


class KeyedTable:
    """A merge-on-read table with one row per non-null key. Upserts write only the changed rows.

    Upserts are compacted as in ``TableStore.accumulate``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        keys: Sequence[str],
        fan_in: int = _COMPACTION_FAN_IN,
    ) -> None:
        self.store = TableStore(spark, folder)
        self.keys = list(keys)
        self._fan_in = fan_in

    def read(self, commits: Sequence[Commit] | None = None) -> DataFrame:
        """Return the latest row for each key in ``commits`` (default: the current snapshot)."""
        return self._newest(commits or self.store.commits())

    def upsert(self, df: DataFrame, version: int | None = None) -> None:
        """Insert or replace rows by key. ``df`` must have one row per key."""

        def merge(commits: Sequence[Commit], updates_df: DataFrame) -> DataFrame:
            return self._overlay(self._newest(commits), updates_df)

        self.store.accumulate({"rows": df}, version, self._fan_in, merge)

    def _newest(self, commits: Sequence[Commit]) -> DataFrame:
        base_df = self.store.read("rows", commits[:1])
        update_dfs = [
            self.store.read("rows", [commit]).withColumn(
                "_version", F.lit(commit.version)
            )
            for commit in commits[1:]
        ]
        if not update_dfs:
            return base_df
        latest_updates_df = (
            reduce(DataFrame.unionByName, update_dfs)
            .withColumn(
                "_newest", F.max("_version").over(Window.partitionBy(*self.keys))
            )
            .where("_version = _newest")
        )
        return self._overlay(base_df, latest_updates_df)

    def _overlay(self, base_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        unchanged_df = base_df.join(updates_df, self.keys, "left_anti")
        return updates_df.select(*base_df.columns).unionByName(unchanged_df)
