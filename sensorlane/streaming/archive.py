"""A long-term archive of the raw sensor stream, partitioned by event hour."""

from __future__ import annotations

import math
from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlane import schemas
from sensorlane.functions.time import HOUR_MS, SECOND_MS, period_start
from sensorlane.sources.divided import PartitionedFolder
from sensorlane.sources.replay import Replay
from sensorlane.sources.streams import Stream
from sensorlane.streaming.job import StreamJob


class Archiver(StreamJob):
    """Archives every raw message, partitioned by the UTC hour of its ``msg_ts``, regardless of how late it arrives.

    A partition that reaches ``max_parts`` parts is compacted into files of about ``target_file_bytes``. Micro-batches
    write even part numbers; odd numbers are reserved for compaction.
    """

    def __init__(
        self,
        source: Stream,
        root: str,
        target_file_bytes: int = 256 << 20,
        max_parts: int = 120,
    ):
        super().__init__(source, root)
        self.file_bytes = target_file_bytes
        self.max_parts = max_parts
        self.hours = PartitionedFolder(
            self.spark,
            f"{root}/hours",
            f"hour_start timestamp, {schemas.MESSAGE}",
            "hour_ms",
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        with_hour_df = batch_df.withColumn(
            "hour_start", period_start("msg_ts", HOUR_MS)
        )
        written_hours = self.hours.write(
            with_hour_df.withColumn("hour_ms", F.unix_millis("hour_start")),
            2 * batch_id,
        )
        self.merge(written_hours, self.max_parts)

    def merge(self, hours_ms: Iterable[int] | None = None, min_parts: int = 1) -> None:
        """Compact hourly partitions that have at least ``min_parts`` parts and more files than their size requires.

        Checks the partitions in ``hours_ms``, or all by default, skipping those with no new messages. While the job
        is running, only the job itself may call this method.
        """
        target_file_counts = {}
        for hour in self.hours.divisions() if hours_ms is None else hours_ms:
            parts = list(self.hours.parts(hour))
            if len(parts) >= min_parts and not self.hours.is_whole(parts[0]):
                n_target_files = math.ceil(
                    sum(part.n_bytes() for part in parts) / self.file_bytes
                )
                if (
                    sum(len(list(part.names("*.parquet"))) for part in parts)
                    > n_target_files
                ):
                    target_file_counts[hour] = n_target_files
        if target_file_counts:
            self.hours.merge(target_file_counts, schemas.LOG_POSITION)

    def read(
        self, start: datetime | None = None, end: datetime | None = None
    ) -> DataFrame:
        """Return the archived messages whose ``hour_start`` is in ``[start, end)``, including that column."""
        start_ms = start.timestamp() * SECOND_MS if start else -math.inf
        end_ms = end.timestamp() * SECOND_MS if end else math.inf
        return self.hours.read(
            hour for hour in self.hours.divisions() if start_ms <= hour < end_ms
        )


def archive_messages_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the sensor log into an hourly archive, compacting small files after each batch, and return its contents.

    Sorting a log partition's rows by offset reproduces the original log, including invalid and duplicate messages.
    """
    replay = Replay(spark, "archive")
    job = Archiver(replay.of_table(data_dir, "sensor_messages"), replay.root)
    for _ in replay:
        job.catch_up()
        job.merge()
    return job.read()
