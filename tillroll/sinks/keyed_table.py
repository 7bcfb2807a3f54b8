"""A Parquet table with one row per key and upsert support."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, struct
from pyspark.sql.types import BooleanType, IntegerType, StructField, StructType

from tillroll.operators.joins import skew_join
from tillroll.sinks.commits import Commit, CommitFolder

_SNAPSHOT, _CHANGES = "snapshot", "changes"


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table: reads apply subsequent changes to the latest snapshot.

    An upsert writes only its input rows, so its cost does not grow with the table. Upserts are atomic and
    idempotent. More than `max_changes` consecutive upserts are compacted into one commit, and into a new snapshot
    once they span as many commits as the previous snapshot. Key comparison is null-safe.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: Sequence[str]
    max_changes: int = 16

    def read(self) -> DataFrame:
        """Read the current table state. Later upserts are not visible in the returned DataFrame."""
        active_commits = self._folder.commits()
        snapshot = self._folder.read("rows", self.schema, active_commits[:1])
        if len(active_commits) <= 1:
            return snapshot
        changes = self._latest_changes(active_commits[1:])
        join_key = struct(*self.keys).alias("_key")
        unchanged = skew_join(
            snapshot.select("*", join_key), changes.select(join_key), "_key", "anti"
        ).drop("_key")
        return unchanged.unionByName(
            changes.where(~col("_removed")).select(*self.schema.names)
        )

    def upsert(self, df: DataFrame, remove: DataFrame | None = None) -> None:
        """Insert or replace rows by key. Keys in `df` must be unique.

        Other existing rows are kept unless their key appears in `remove`.
        """
        active_commits = self._folder.commits()
        if not active_commits:
            self._write(self._folder.commit(_SNAPSHOT), df)
            return
        self._write(self._folder.commit(_CHANGES), df, remove)
        if len(active_commits) >= self.max_changes:
            self._fold(self._folder.due_for_folding(self.max_changes + 1))

    def compact(self) -> None:
        """Compact all changes into a new snapshot."""
        self._fold(self._folder.commits())

    def superseded_folders(self) -> list[str]:
        """Return the directories that new readers no longer need, for retention cleanup."""
        return [commit.folder for commit in self._folder.superseded()]

    @property
    def _folder(self) -> CommitFolder:
        return CommitFolder(self.spark, self.path)

    def _fold(self, commits: list[Commit]) -> None:
        if commits and commits[0].tag == _SNAPSHOT:
            self._write(self._folder.fold(commits, _SNAPSHOT), self.read())
        elif commits:
            changes = self._latest_changes(commits)
            self._write(
                self._folder.fold(commits, _CHANGES),
                changes.where("NOT _removed"),
                changes.where("_removed"),
            )

    def _write(
        self,
        transaction: AbstractContextManager[Commit],
        df: DataFrame,
        remove: DataFrame | None = None,
    ) -> None:
        entries = df.select(*self.schema.names).withColumn("_removed", lit(False))
        if remove is not None:
            tombstones = remove.select(*self.keys).withColumn("_removed", lit(True))
            entries = entries.unionByName(tombstones, allowMissingColumns=True)
        typed_columns = [col(field.name).cast(field.dataType) for field in self.schema]
        with transaction as commit:
            commit.write(
                "rows",
                entries.select(
                    *typed_columns, "_removed", lit(commit.number).alias("_commit")
                ),
            )

    def _latest_changes(self, commits: list[Commit]) -> DataFrame:
        metadata_fields = [
            StructField("_removed", BooleanType()),
            StructField("_commit", IntegerType()),
        ]
        changes = self._folder.read(
            "rows", StructType([*self.schema, *metadata_fields]), commits
        )
        if len(commits) == 1:
            return changes
        value_columns = [name for name in changes.columns if name not in self.keys]
        latest_change = max_by(struct(*value_columns), "_commit").alias("latest")
        return (
            changes.groupBy(*self.keys)
            .agg(latest_change)
            .select(*self.keys, "latest.*")
        )
