"""A Parquet table that supports upserts and stays readable if its writer fails mid-write."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Mapping, Sequence
from functools import partial
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by
from pyspark.sql.types import StructType

from scorewright.runtime import run_together, create_small_df
from scorewright.sources import folders

MergeFunction = Callable[[DataFrame], DataFrame]

_VERSION = "stored_version"
_SNAPSHOT = "snapshot"
_CHANGES = "changes"
_FOLD = "fold"


def make_upsert_merge(*key_cols: str) -> MergeFunction:
    """Return a last-write-wins merge function that keeps the latest row for each key."""

    def merge(versions: DataFrame) -> DataFrame:
        value_cols = [
            column for column in versions.columns if column not in (*key_cols, _VERSION)
        ]
        return versions.groupBy(*key_cols).agg(
            *(max_by(column, _VERSION).alias(column) for column in value_cols)
        )

    return merge


class _Commit(NamedTuple):
    version: str
    kind: str
    attempt: str
    batch: str

    @property
    def name(self) -> str:
        return "+".join(self)

    @property
    def upserts(self) -> int:
        """The number of upserts contained in this commit; 0 for a snapshot."""
        return (
            int(self.kind.removeprefix(_FOLD))
            if self.kind.startswith(_FOLD)
            else int(self.kind == _CHANGES)
        )


class StoredTable:
    """A single-writer, merge-on-read table stored as a snapshot plus subsequent deltas.

    An upsert writes only its own rows, so its cost scales with the batch size rather than the table size.
    ``merge`` combines the stored versions of each key into one row at read time, and every ``compact_after``
    upserts the merged rows become the new snapshot. Without ``merge`` the table is append-only and uses tiered
    compaction: every ``compact_after`` commits with the same upsert count are combined into one. Both read and
    write amplification then grow only logarithmically with the number of upserts.

    Each write goes to a new directory and becomes visible once it is recorded in ``commits/``. Nothing is
    modified in place or deleted; :meth:`superseded` lists the directories that a cleanup job may remove.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge: MergeFunction | None = None,
        compact_after: int = 16,
    ) -> None:
        self._spark = spark
        self._path = path
        self._schema = schema
        self._columns = StructType.fromDDL(schema).names
        self._merge = merge
        self._compact_after = compact_after
        self._commits = [
            _Commit(*name.split("+"))
            for name in folders.entries(spark, f"{path}/commits")
        ]

    @property
    def exists(self) -> bool:
        """Whether the table has at least one commit."""
        return bool(self._commits)

    def holds(self, batch_name: str) -> bool:
        """Return whether an upsert with this batch name has been committed."""
        return any(commit.batch == batch_name for commit in self._commits)

    def read(self) -> DataFrame:
        """Return the current contents of the table."""
        live_commits = self._live_commits()
        if not live_commits:
            return create_small_df(self._spark, [], self._schema)
        versions = self._versions(live_commits)
        if self._merge and live_commits[-1].kind == _CHANGES:
            versions = self._merge(versions)
        return versions.select(*self._columns)

    def upsert(self, rows: DataFrame, batch_name: str = "") -> None:
        """Upsert ``rows``. Named batches are idempotent: a batch that is already committed is skipped."""
        if self._is_new(batch_name):
            self._enter(self._write(rows, _CHANGES, batch_name))
            self._tidy()

    def upsert_all(self, batches: Mapping[str, DataFrame]) -> None:
        """Upsert named batches, writing them concurrently and committing them in the given order."""
        writes = [
            partial(
                self._write, batches[batch_name], _CHANGES, batch_name, waiting=index
            )
            for index, batch_name in enumerate(filter(self._is_new, batches))
        ]
        for commit in run_together(self._spark, writes):
            self._enter(commit)
        if writes:
            self._tidy()

    def replace(self, rows: DataFrame, partition_by: Sequence[str] = ()) -> None:
        """Overwrite the table with ``rows``, which may be derived from the table itself.

        ``partition_by`` names extra columns of ``rows`` that are used only to partition the files.
        """
        self._enter(self._write(rows, _SNAPSHOT, partition_by=partition_by))

    def compact(self) -> None:
        """Compact the pending deltas into a snapshot, which can be read without a shuffle."""
        if self._commits and self._commits[-1].kind != _SNAPSHOT:
            self.replace(self.read())

    def superseded(self) -> list[str]:
        """Return the data directories that later commits have made obsolete."""
        live_commits = set(self._live_commits())
        return [
            self._folder(commit)
            for commit in self._commits
            if commit not in live_commits
        ]

    def _is_new(self, batch_name: str) -> bool:
        if not re.fullmatch(r"[\w-]*", batch_name, re.ASCII):
            raise ValueError(
                f"a batch name holds only letters, digits, '_' and '-', unlike {batch_name!r}"
            )
        return not (batch_name and self.holds(batch_name))

    def _folder(self, commit: _Commit) -> str:
        return f"{self._path}/data/{commit.name}"

    def _versions(self, commits: Sequence[_Commit]) -> DataFrame:
        reader = self._spark.read.schema(f"{self._schema}, {_VERSION} bigint").option(
            "recursiveFileLookup", True
        )
        return reader.parquet(*map(self._folder, commits))

    def _live_commits(self) -> list[_Commit]:
        live_commits = []
        for commit in self._commits:
            compacted_upserts = commit.upserts if commit.kind.startswith(_FOLD) else 0
            while compacted_upserts:
                compacted_upserts -= live_commits.pop().upserts
            live_commits = (
                [commit] if commit.kind == _SNAPSHOT else [*live_commits, commit]
            )
        return live_commits

    def _tidy(self) -> None:
        if not self._merge:
            self._fold_appends()
        elif len(self._live_commits()) > self._compact_after:
            self.compact()

    def _fold_appends(self) -> None:
        while True:
            live_commits = self._live_commits()
            tier = list(
                takewhile(
                    lambda commit: commit.upserts == live_commits[-1].upserts,
                    reversed(live_commits),
                )
            )
            if len(tier) < max(self._compact_after, 2):
                return
            kind = f"{_FOLD}{len(tier) * live_commits[-1].upserts}"
            self._enter(self._write(self._versions(tier).hint("rebalance"), kind))

    def _write(
        self,
        rows: DataFrame,
        kind: str,
        batch_name: str = "",
        partition_by: Sequence[str] = (),
        waiting: int = 0,
    ) -> _Commit:
        """Write an uncommitted data directory, versioned to follow ``waiting`` other pending commits."""
        version = (int(self._commits[-1].version) if self._commits else 0) + waiting + 1
        commit = _Commit(f"{version:010d}", kind, uuid.uuid4().hex[:12], batch_name)
        versioned_df = rows.select(
            *self._columns, *partition_by, lit(version).cast("bigint").alias(_VERSION)
        )
        versioned_df.write.parquet(
            self._folder(commit), partitionBy=list(partition_by) or None
        )
        return commit

    def _enter(self, commit: _Commit) -> None:
        folders.publish_text(self._spark, f"{self._path}/commits/{commit.name}")
        self._commits.append(commit)
