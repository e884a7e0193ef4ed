"""A Parquet table with one row per key and exactly-once batch upserts."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, max_by, struct

from riskloom import storage
from riskloom.operators.joins import fits_broadcast


class _Commit(NamedTuple):
    version: int
    is_snapshot: bool
    batch: str


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table: each batch writes its rows to a new directory, and reads take the latest row per key.

    Every ``snapshot_every`` batches a full snapshot is written instead, which bounds the number of
    directories a reader merges. A batch is committed by writing an empty marker file, so a partially
    written batch is invisible to readers and safe to retry. Concurrent writers are not supported.
    """

    spark: SparkSession
    folder: str
    keys: Sequence[str]
    snapshot_every: int = 16

    def applied_batches(self) -> list[str]:
        return [commit.batch for commit in self._commits()]

    def read(self, as_of: str | None = None) -> DataFrame | None:
        """Return the current rows, or the rows as of batch ``as_of``. Return None before the first commit."""
        num_commits = None if as_of is None else self.applied_batches().index(as_of) + 1
        return self._read(self._commits()[:num_commits])

    def rows_for(self, lookup_df: DataFrame) -> DataFrame | None:
        """Return the current rows whose key is in ``lookup_df``. A small key set needs a scan but no large shuffle."""
        keys_df = lookup_df.select(*self.keys)
        keys_df = broadcast(keys_df) if fits_broadcast(keys_df) else keys_df
        return self._read(
            self._commits(), lambda df: df.join(keys_df, list(self.keys), "left_semi")
        )

    def written_by(self, batch_id: str) -> DataFrame:
        """Return the rows a batch wrote: its changes, or the full table if it was a snapshot."""
        return self.spark.read.parquet(
            self._path(self.applied_batches().index(batch_id))
        )

    def upsert(self, df: DataFrame, batch_id: str, overwrite: bool = False) -> bool:
        """Upsert ``df``, which must have one row per key. Return False if the batch was already committed."""
        commits = self._commits()
        if any(commit.batch == batch_id for commit in commits):
            return False
        version = len(commits)
        is_snapshot = overwrite or version % self.snapshot_every == 0
        if is_snapshot and commits and not overwrite:
            df = self._overlay(self._read(commits), storage.checkpoint(df))
        df.write.mode("overwrite").parquet(self._path(version))
        marker = f"{version:010d}_{'snapshot' if is_snapshot else 'changes'}_{batch_id}"
        storage.write_bytes(self.spark, f"{self.folder}/applied/{marker}", b"")
        return True

    def _commits(self) -> list[_Commit]:
        markers = storage.list_names(self.spark, f"{self.folder}/applied")
        marker_parts = (marker.split("_", 2) for marker in markers)
        return [
            _Commit(int(version), commit_type == "snapshot", batch_id)
            for version, commit_type, batch_id in marker_parts
        ]

    def _path(self, version: int) -> str:
        return f"{self.folder}/rows/_version={version}"

    def _read(
        self,
        commits: Sequence[_Commit],
        filter_rows: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame | None:
        if not commits:
            return None
        snapshot_version = max(
            commit.version for commit in commits if commit.is_snapshot
        )
        snapshot_df = filter_rows(self.spark.read.parquet(self._path(snapshot_version)))
        change_paths = [
            self._path(commit.version) for commit in commits[snapshot_version + 1 :]
        ]
        if not change_paths:
            return snapshot_df
        reader = self.spark.read.schema(snapshot_df.schema).option(
            "basePath", f"{self.folder}/rows"
        )
        latest_row = max_by(struct(*snapshot_df.columns), "_version").alias("row")
        changes_df = (
            filter_rows(reader.parquet(*change_paths))
            .groupBy(*self.keys)
            .agg(latest_row)
            .select("row.*")
        )
        return self._overlay(snapshot_df, changes_df)

    def _overlay(self, base_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        unchanged_df = base_df.join(
            changes_df.select(*self.keys), list(self.keys), "left_anti"
        )
        return changes_df.unionByName(unchanged_df)
