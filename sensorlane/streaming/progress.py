"""Track a subscriber's progress per partition: offsets, stream time and open windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlane.operators.closing import (
    WATERMARK_SCHEMA,
    ClosingRule,
    get_partition_watermarks,
    steps,
)
from sensorlane.sources.state import MicroBatchState
from sensorlane.sources.streams import StreamFolder


class ConsumerOffsets:
    """Tracks the ``next_offset`` to read in each partition, starting from ``initial`` if provided."""

    def __init__(
        self, spark: SparkSession, path: str, initial: DataFrame | None = None
    ):
        self.state = MicroBatchState(
            spark, path, "partition_no bigint, next_offset bigint"
        )
        self.initial = initial

    def flag_unread(self, messages: DataFrame, batch_id: int) -> DataFrame:
        """Add a non-null ``unread`` flag that is true for messages at or after this batch's starting offset."""
        # The broadcast side has one row per log partition.
        joined = messages.join(
            F.broadcast(self._before(batch_id)), "partition_no", "left"
        )
        return joined.selectExpr(
            *messages.columns,
            "next_offset is null or msg_offset >= next_offset as unread",
        )

    def advance(self, messages: DataFrame, batch_id: int) -> None:
        """Advance the offsets past a batch's messages."""
        offsets = self._before(batch_id).union(
            messages.selectExpr("partition_no", "msg_offset + 1")
        )
        self.state.save(
            offsets.groupBy("partition_no").agg(
                F.max("next_offset").alias("next_offset")
            ),
            batch_id,
        )

    def _before(self, batch_id: int) -> DataFrame:
        return (
            self.initial
            if batch_id == 0 and self.initial is not None
            else self.state.read(before=batch_id)
        )


class StreamClock:
    """Persists each partition's stream time across micro-batches as watermarks."""

    def __init__(self, spark: SparkSession, path: str, rule: ClosingRule):
        self.state = MicroBatchState(spark, path, WATERMARK_SCHEMA)
        self.rule = rule

    def advance(self, readings: DataFrame, batch_id: int) -> DataFrame:
        """Advance stream time with a batch's keyed readings and return the stored watermarks that apply to them."""
        return self.state.save(
            self.rule.marks(readings, earlier=self.state.read(before=batch_id)),
            batch_id,
        )


class OpenWindows:
    """Stores the window state written by each micro-batch for as long as those windows are open.

    Spark's state store evicts windows using one global watermark, whereas these close on per-partition watermarks.
    Each batch writes only its own rows. ``index`` has one row per partition and batch that may have open windows.
    Once all of a batch's windows have closed, it is no longer read, and is deleted if this instance wrote it.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, rule: ClosingRule):
        self.changes = StreamFolder(spark, f"{path}/changes", schema)
        self.index = MicroBatchState(
            spark,
            f"{path}/index",
            "partition_no bigint, batch_id bigint, last_start bigint",
        )
        self._lifetime_ms = rule.windows.size_ms + rule.grace_ms
        self._written: set[int] = set()

    def add(self, rows: DataFrame, watermarks: DataFrame, batch_id: int) -> DataFrame:
        """Store and return the ``rows`` of the batch that produced ``watermarks``."""
        entries = steps(watermarks).selectExpr(
            "partition_no", f"{batch_id}L", f"latest_mark + {self._lifetime_ms - 1}"
        )
        index = (
            self.index.read(before=batch_id)
            .union(entries)
            .join(F.broadcast(get_partition_watermarks(watermarks)), "partition_no")
        )
        self.index.save(index.filter("last_start >= oldest_open"), batch_id)
        if self.changes.append(rows, batch_id):
            self._written.add(batch_id)
        return self.changes.read_batches([batch_id])

    def read(self, partitions: DataFrame, before: int | None = None) -> DataFrame:
        """Return earlier batches' rows for windows starting at or after ``was_open`` in each of ``partitions``.

        A micro-batch passes its batch ID as ``before``, which also triggers cleanup of expired batches.
        """
        # Both broadcast sides have one row per log partition.
        lower_bounds = F.broadcast(partitions.select("partition_no", "was_open"))
        index = self.index.read(before).join(lower_bounds, "partition_no", "left")
        start_by_batch = dict(
            index.groupBy("batch_id").agg(F.min("was_open")).collect()
        )
        if before is not None:
            self._remove(
                {
                    batch_id
                    for batch_id in self._written - start_by_batch.keys()
                    if batch_id < before
                }
            )
        start_by_batch = {
            batch_id: start_ms
            for batch_id, start_ms in start_by_batch.items()
            if start_ms is not None
        }
        rows = self.changes.read_batches(start_by_batch).filter(
            F.col("start_ms") >= min(start_by_batch.values(), default=0)
        )
        return (
            rows.join(lower_bounds, "partition_no")
            .filter("start_ms >= was_open")
            .select(*rows.columns)
        )

    def _remove(self, batch_ids: set[int]) -> None:
        for batch_id in batch_ids:
            self.changes.batch_path(batch_id).remove()
        self._written -= batch_ids
