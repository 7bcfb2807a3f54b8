"""Atomic Parquet writes on any Hadoop file system.

    <path>/00000002-<attempt>/<table>/*.parquet    data files
    <path>/_commits/00000002-<attempt>.<tag>       empty commit marker, created last

Readers discover commits through their markers. A partial write has no marker, so it is invisible and safe to
retry. Files are never overwritten or deleted. Each folder supports only one writer at a time.

A *fold* is a compaction commit that supersedes the latest commits. Its marker starts the next generation n in
`<path>/_folds/<n>/_commits`. Readers list only the latest generation, so the listing cost does not grow with
the number of past writes.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tillroll.storage import create_marker, exists, names_in, write_and_read_back

# Number of commits after which compaction is due.
FOLD_AFTER = 16


class ConcurrentWriteError(RuntimeError):
    """Another writer committed to the same folder while this one was writing."""


@dataclass(frozen=True)
class Commit:
    number: int
    tag: str
    folder: str

    @property
    def marker(self) -> str:
        return f"{self.folder.rpartition('/')[2]}.{self.tag}"

    def path(self, table_name: str) -> str:
        return f"{self.folder}/{table_name}"

    def write(self, table_name: str, rows: DataFrame) -> DataFrame:
        """Write a table to this commit and return it as read back from storage."""
        return write_and_read_back(rows, self.path(table_name))


@dataclass(frozen=True)
class CommitFolder:
    spark: SparkSession
    path: str

    def commits(self) -> list[Commit]:
        """Return completed commits not superseded by compaction, oldest first. Commit numbers start at 1."""
        return self._newest_generation()[1]

    def superseded(self) -> list[Commit]:
        """Return commits superseded by compaction. Unlike the other methods, this scans every marker."""
        generation, active_commits = self._newest_generation()
        prior_commits = (
            commit
            for gen in range(generation)
            for commit in self._marked_in(self._markers(gen))
        )
        return [commit for commit in prior_commits if commit not in active_commits]

    @contextmanager
    def commit(self, tag: str) -> Iterator[Commit]:
        """Open the next commit and publish its writes atomically if the block succeeds."""
        generation, active_commits = self._newest_generation()
        commit = self._attempt(
            active_commits[-1].number + 1 if active_commits else 1, tag
        )
        yield commit
        self._finish(commit, active_commits, generation)

    @contextmanager
    def fold(self, latest_commits: Sequence[Commit], tag: str) -> Iterator[Commit]:
        """Open a compaction commit that supersedes `latest_commits` and reuses the last one's number."""
        generation, active_commits = self._newest_generation()
        retained_commits = active_commits[: -len(latest_commits)]
        commit = self._attempt(latest_commits[-1].number, tag)
        yield commit
        for retained_commit in retained_commits:
            create_marker(self.spark, commit.path(f"_kept/{retained_commit.marker}"))
        self._finish(commit, [*retained_commits, *latest_commits], generation + 1)

    def due_for_folding(self, min_commits: int | None = None) -> list[Commit]:
        """Return the commits to compact, or an empty list until `min_commits` uncompacted commits accumulate.

        The selection starts with the latest `min_commits` commits and extends backwards while the preceding
        commit covers no more original commits than those already selected. Compacted commits therefore double
        in size: after n commits, about log2(n) remain, and each row is rewritten about log2(n) times.
        """
        commits = self.commits()
        min_commits = min_commits or FOLD_AFTER
        commit_spans = [
            end - start
            for start, end in pairwise([0, *(commit.number for commit in commits)])
        ]
        if commit_spans[-min_commits:] != [1] * min_commits:
            return []
        start_index = len(commits) - min_commits
        while start_index and commit_spans[start_index - 1] <= sum(
            commit_spans[start_index:]
        ):
            start_index -= 1
        return commits[start_index:]

    def mark(self, tag: str) -> None:
        """Record an event as a marker-only commit with no tables."""
        with self.commit(tag):
            pass

    def keep_last_mark(self) -> None:
        """Compact marker-only commits once `FOLD_AFTER` have accumulated, keeping only the latest tag."""
        if len(commits := self.commits()) >= FOLD_AFTER:
            with self.fold(commits, commits[-1].tag):
                pass

    def read(
        self,
        table_name: str,
        schema: StructType,
        commits: Sequence[Commit] | None = None,
    ) -> DataFrame:
        """Read a table from the given commits, or from all active commits by default."""
        commits = self.commits() if commits is None else commits
        if not commits:
            return self.spark.range(0).select(
                *(lit(None).cast(f.dataType).alias(f.name) for f in schema)
            )
        return self.spark.read.schema(schema).parquet(
            *(commit.path(table_name) for commit in commits)
        )

    def _markers(self, generation: int) -> str:
        return (
            f"{self.path}/_folds/{generation}/_commits"
            if generation
            else f"{self.path}/_commits"
        )

    def _marked_in(self, folder: str) -> list[Commit]:
        markers = (name.partition(".") for name in sorted(names_in(self.spark, folder)))
        return [
            Commit(int(name.split("-")[0]), tag, f"{self.path}/{name}")
            for name, _, tag in markers
            if name
        ]

    def _newest_generation(self) -> tuple[int, list[Commit]]:
        """Return the latest generation and its active commits, using exponential then binary search.

        An interrupted compaction may leave an empty marker folder, which is skipped.
        """
        low, high = 0, 1
        while exists(self.spark, self._markers(high)):
            low, high = high, 2 * high
        while high - low > 1:
            mid = (low + high) // 2
            low, high = (
                (mid, high) if exists(self.spark, self._markers(mid)) else (low, mid)
            )
        while not (commits := self._marked_in(self._markers(low))) and low:
            low -= 1
        return low, (self._marked_in(commits[0].path("_kept")) if low else []) + commits

    def _attempt(self, number: int, tag: str) -> Commit:
        return Commit(number, tag, f"{self.path}/{number:08d}-{uuid.uuid4().hex[:12]}")

    def _finish(
        self, commit: Commit, expected_commits: list[Commit], generation: int
    ) -> None:
        if self.commits() != expected_commits:
            raise ConcurrentWriteError(f"{self.path} was changed by another writer")
        create_marker(self.spark, f"{self._markers(generation)}/{commit.marker}")
