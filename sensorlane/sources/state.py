"""State persisted between batches: fully rewritten state, and keyed tables that support upserts."""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Callable, Sequence
from itertools import islice, takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlane.sources.filesystem import SharedPath
from sensorlane.sources.streams import StreamFolder, read_folders

Merge = Callable[[DataFrame], DataFrame]


def merge_latest(key_cols: Sequence[str], version_cols: Sequence[str]) -> Merge:
    """Return a merge function that keeps the latest row per key by ``version_cols``. Tied rows must be identical."""

    def merge(df: DataFrame) -> DataFrame:
        # Without struct or string values, Spark can use hash aggregation and avoid a sort.
        ordering = (
            F.struct(*version_cols) if len(version_cols) > 1 else F.col(version_cols[0])
        )
        agg_exprs = (
            F.max_by(name, ordering).alias(name)
            for name in df.columns
            if name not in key_cols
        )
        return df.groupBy(*key_cols).agg(*agg_exprs).select(*df.columns)

    return merge


def merge_sum(key_cols: Sequence[str]) -> Merge:
    """Return a merge function that sums all non-key columns per key."""

    def merge(df: DataFrame) -> DataFrame:
        agg_exprs = (
            F.sum(name).alias(name) for name in df.columns if name not in key_cols
        )
        return df.groupBy(*key_cols).agg(*agg_exprs).select(*df.columns)

    return merge


class MicroBatchState:
    """Small versioned state, such as one row per log partition, that each micro-batch reads and rewrites in full."""

    VERSIONS_KEPT = 3

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.versions = StreamFolder(spark, path, schema)
        self._written_in_this_run: deque[SharedPath] = deque()

    def read(self, before: int | None = None) -> DataFrame:
        """Return the latest state, or the state that batch ``before`` starts from. Empty if there is none."""
        return self.versions.read_batches(islice(self.versions.newest_first(before), 1))

    def save(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Save and return the state after ``batch_id``, deleting old versions written by this instance."""
        if self.versions.append(df, batch_id):
            self._written_in_this_run.append(self.versions.batch_path(batch_id))
        if len(self._written_in_this_run) > self.VERSIONS_KEPT:
            self._written_in_this_run.popleft().remove()
        return self.versions.read_batches([batch_id])


class KeyedTable:
    """A merge-on-read table with one row per key. Each batch of upserts is applied atomically and exactly once.

    An upsert writes only the changed keys, so its cost scales with the batch rather than the table. Readers combine
    the latest snapshot with later changes using ``merge``, an aggregation to one row per key that can be reapplied
    to its own output. A new snapshot is written every ``snapshot_every`` upserts, which bounds the read cost.
    Merged rows that match the SQL predicate ``deleted`` are excluded from the table.

    Unless ``keep_history`` is set, changes written by this instance are deleted once all retained snapshots
    include them. Versions older than those snapshots can then no longer be read.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge: Merge,
        deleted: str = "false",
        snapshot_every: int = 24,
        keep_history: bool = False,
    ):
        self.changes = StreamFolder(spark, f"{path}/changes", schema)
        self.snapshots = MicroBatchState(spark, f"{path}/snapshots", schema)
        self.merge = merge
        self.deleted = deleted
        self.snapshot_every = snapshot_every
        self.keep_history = keep_history
        self._retirable: deque[int] = deque()

    def upsert(self, df: DataFrame, batch_id: int, label: str | None = None) -> bool:
        """Upsert ``df`` (one row per key). Return False if the batch was already applied. Batch IDs must increase."""
        is_new = self.changes.append(df, batch_id, label)
        if is_new and not label and not self.keep_history:
            self._retirable.append(batch_id)
        _, change_ids = self._parts(batch_id)
        if len(change_ids) >= self.snapshot_every:
            self.snapshots.save(self.read(through=batch_id), batch_id)
            self._retire_changes()
        return is_new

    def upsert_load(self, df: DataFrame, load_name: str) -> None:
        """Upsert ``df`` unless a load with this name was already applied. Loads may arrive in any order."""
        label = "load-" + hashlib.sha256(load_name.encode()).hexdigest()
        if not self.changes.has_label(label):
            self.upsert(df, self.changes.next_batch_id(), label)

    def read(
        self,
        through: int | None = None,
        narrow: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Read the current table, or its version as of batch ``through`` (inclusive).

        ``narrow`` filters stored rows before the merge, so it must keep every row that affects a requested key.
        """
        folders = self._folders(through)
        df = read_folders(self.changes.spark, self.changes.schema, folders)
        df = narrow(df) if narrow else df
        if len(folders) > 1:
            df = self.merge(df).select(*df.columns)
        return df.filter(f"not ({self.deleted})")

    def read_unmerged(self, through: int | None = None) -> DataFrame:
        """Return the rows that ``read`` would merge, including some superseded ones. This avoids a shuffle."""
        return read_folders(
            self.changes.spark, self.changes.schema, self._folders(through)
        )

    def read_pinned(self, pin_path: str) -> DataFrame:
        """Read the version pinned in the directory ``pin_path``, pinning the current version on first use."""
        pin_dir = SharedPath(self.changes.spark, pin_path)
        if not any(pin_dir.names("through_*")):
            (pin_dir / f"through_{self.changes.next_batch_id() - 1}").touch()
        return self.read(
            through=int(next(pin_dir.names("through_*")).removeprefix("through_"))
        )

    def _oldest_version(self) -> int:
        """Return the oldest retained snapshot's batch ID, or -1 if there are fewer than ``VERSIONS_KEPT`` snapshots."""
        return next(
            islice(
                self.snapshots.versions.newest_first(),
                self.snapshots.VERSIONS_KEPT - 1,
                None,
            ),
            -1,
        )

    def _retire_changes(self) -> None:
        oldest_version = self._oldest_version()
        while self._retirable and self._retirable[0] <= oldest_version:
            self.changes.batch_path(self._retirable.popleft()).remove()

    def _folders(self, through: int | None) -> list[SharedPath]:
        if (
            through is not None
            and not self.keep_history
            and through < self._oldest_version()
        ):
            raise ValueError(f"The table no longer has its version {through}")
        snapshot_ids, change_ids = self._parts(
            self.changes.next_batch_id() - 1 if through is None else through
        )
        return [
            *map(self.snapshots.versions.batch_path, snapshot_ids),
            *map(self.changes.batch_path, change_ids),
        ]

    def _parts(self, through: int) -> tuple[list[int], list[int]]:
        """Return the batch IDs of the latest snapshot, if any, and of the later changes, up to batch ``through``."""
        snapshot_ids = list(
            islice(self.snapshots.versions.newest_first(through + 1), 1)
        )
        base_version = max(snapshot_ids, default=-1)
        return snapshot_ids, list(
            takewhile(
                lambda batch_id: batch_id > base_version,
                self.changes.newest_first(through + 1),
            )
        )
