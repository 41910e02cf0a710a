"""A keyed, merge-on-read Parquet table with exactly-once micro-batch merges.

Keys never expire, so Spark's state store would only duplicate the table. The table itself serves
as the state instead. Each merge writes one new directory named by batch ID, so a batch that Spark
replays after a restart is detected and skipped.

Rewriting the table for every batch would cause heavy write amplification. Batches are instead
written as deltas, which readers merge with the latest full snapshot, until enough accumulate to
justify compaction into a new snapshot. To bound the directory count, a running stream then deletes
the directories it wrote that are older than the retained snapshots.
"""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property
from posixpath import join

from pyspark.sql import DataFrame, SparkSession

from martwright.operators.unions import union_all
from martwright.sizes import is_small
from martwright.sources import storage
from martwright.sources.tables import conform_to_schema

_BATCH_FOLDER_PATTERN = re.compile(r"([0-9]{12})-(snapshot|changes)-[0-9a-f]+")


@dataclass(frozen=True)
class SnapshotPolicy:
    """Compaction thresholds and the number of snapshots to retain for slow readers."""

    changed_share: float = 0.25
    max_change_folders: int = 100
    kept_snapshots: int = 2

    def is_due(self, snapshot_bytes: int, change_bytes: Sequence[int]) -> bool:
        """Return whether the size or number of deltas has reached a compaction threshold."""
        size_threshold_reached = (
            sum(change_bytes) >= self.changed_share * snapshot_bytes
        )
        return size_threshold_reached or len(change_bytes) >= self.max_change_folders


@dataclass(frozen=True)
class IncrementalTable:
    """A table with one row per non-null ``key``, stored under ``location``.

    ``combine`` reduces rows to one per key, preserving ``schema``. It must be associative and
    commutative.
    """

    spark: SparkSession
    location: str
    schema: str
    key: list[str]
    combine: Callable[[DataFrame], DataFrame]
    policy: SnapshotPolicy = SnapshotPolicy()

    def read(self) -> DataFrame:
        """Return the table as of the last committed merge."""
        return conform_to_schema(self._combined(self._live_folders()), self.schema)

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge a micro-batch into the table, skipping it if an earlier attempt committed it."""
        folders = self._live_folders()
        last_batch_id = (
            int(_BATCH_FOLDER_PATTERN.fullmatch(folders[-1])[1]) if folders else -1
        )
        if batch_id == last_batch_id:
            return
        if batch_id != last_batch_id + 1:
            raise ValueError(
                f"{self.location} is at batch {last_batch_id} but was given batch {batch_id}; "
                "a table must stay with the checkpoint that built it"
            )

        changes = conform_to_schema(batch_df, self.schema)
        sizes = [
            storage.folder_bytes(self.spark, join(self.location, name))
            for name in folders
        ]
        if not folders or self.policy.is_due(sizes[0], sizes[1:]):
            output_type = "snapshot"
            output_df = self._combined(folders, changes)
        else:
            output_type = "changes"
            output_df = self.combine(changes)
        output_folder = self._own_folders.new(
            self.location, f"{batch_id:012d}-{output_type}"
        )
        storage.write_folder(conform_to_schema(output_df, self.schema), output_folder)
        if output_type == "snapshot":
            expired = superseded_folders(
                self.spark, self.location, self.policy.kept_snapshots
            )
            self._own_folders.remove(lambda path: path in expired)

    @cached_property
    def _own_folders(self) -> storage.OwnedFolders:
        return storage.OwnedFolders(self.spark)

    def _combined(
        self, folders: list[str], batch_df: DataFrame | None = None
    ) -> DataFrame:
        """Return the snapshot merged with the stored deltas and ``batch_df``, if given."""
        snapshot = self._read(folders[:1])
        deltas = [self._read(folders[1:])] if folders[1:] else []
        deltas += [] if batch_df is None else [batch_df]
        if not deltas:
            return snapshot
        changes = union_all(deltas)
        keys = changes.select(*self.key)
        if is_small(snapshot) or not is_small(keys):
            return self.combine(snapshot.unionByName(changes))
        # The changed keys are small enough to broadcast, so unchanged rows are never shuffled.
        affected_df = snapshot.join(keys, self.key, "left_semi").unionByName(changes)
        return snapshot.join(keys, self.key, "left_anti").unionByName(
            self.combine(affected_df)
        )

    def _read(self, folders: list[str]) -> DataFrame:
        if not folders:
            return conform_to_schema(self.spark.range(0).select(), self.schema)
        paths = (join(self.location, name) for name in folders)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def _live_folders(self) -> list[str]:
        """Return the directory names of the latest committed snapshot and its committed deltas."""
        return _latest_folders(self.spark, self.location, snapshots=1)


def superseded_folders(
    spark: SparkSession, location: str, kept_snapshots: int
) -> list[str]:
    """Return the table's directories that predate its latest ``kept_snapshots`` snapshots."""
    retained = _latest_folders(spark, location, kept_snapshots)
    names = filter(
        _BATCH_FOLDER_PATTERN.fullmatch, storage.list_subfolders(spark, location)
    )
    return [join(location, name) for name in names if retained and name < retained[0]]


def _latest_folders(spark: SparkSession, location: str, snapshots: int) -> list[str]:
    """List committed directories of the last ``snapshots`` snapshots and their deltas, in order."""
    latest = []
    for name in reversed(storage.list_subfolders(spark, location)):
        match = _BATCH_FOLDER_PATTERN.fullmatch(name)
        if match and storage.is_committed(spark, join(location, name)):
            latest.insert(0, name)
            snapshots -= match[2] == "snapshot"
            if match[2] == "snapshot" and snapshots <= 0:
                break
    return latest
