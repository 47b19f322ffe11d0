"""Consumers of the window averages stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlane.concurrency import together
from sensorlane.functions.text import format_average_line
from sensorlane.operators import codec
from sensorlane.schemas import LOG_POSITION
from sensorlane.sources.replay import Replay
from sensorlane.sources.state import KeyedTable, merge_latest
from sensorlane.sources.streams import Stream
from sensorlane.streaming.job import DecodingJob
from sensorlane.streaming.progress import ConsumerOffsets


class AverageLog(DecodingJob):
    """Logs or quarantines each average message exactly once.

    Set ``has_repeats`` if the source may redeliver the same partition and offset, as a mirrored stream can.
    Deduplication requires a shuffle and is unnecessary for streams written by the application itself.
    """

    def __init__(self, source: Stream, root: str, has_repeats: bool = True):
        super().__init__(source, root)
        self.has_repeats = has_repeats
        self.log = self.folder(
            "log",
            "partition_no bigint, msg_offset bigint, msg_key string, "
            "start_ms bigint, end_ms bigint, average double, message string",
        )
        self.positions = ConsumerOffsets(self.spark, f"{root}/positions")
        self._line = format_average_line()

    def decode(self, messages: DataFrame) -> DataFrame:
        return codec.decode_averages(
            messages.distinct() if self.has_repeats else messages
        )

    def consume(self, records: DataFrame, batch_id: int) -> None:
        self.log.append(records.withColumn("message", self._line), batch_id)

    def write(self, decoded_df: DataFrame, batch_id: int) -> None:
        parent_write = super().write
        if self.has_repeats:
            together(
                self.spark,
                lambda: parent_write(
                    self._first_deliveries(decoded_df, batch_id), batch_id
                ),
                lambda: self.positions.advance(decoded_df, batch_id),
            )
        else:
            parent_write(decoded_df, batch_id)

    def _first_deliveries(self, decoded_df: DataFrame, batch_id: int) -> DataFrame:
        """Drop messages that were already logged or quarantined.

        Earlier output is scanned only for the per-partition offset ranges of messages behind the consumer offset.
        """
        if batch_id == 0:
            return decoded_df
        possible_duplicates = self.positions.flag_unread(decoded_df, batch_id).filter(
            "not unread"
        )
        offset_ranges = (
            possible_duplicates.groupBy("partition_no")
            .agg(F.min("msg_offset"), F.max("msg_offset"))
            .collect()
        )
        if not offset_ranges:
            return decoded_df
        predicate = " or ".join(
            "(partition_no = {} and msg_offset between {} and {})".format(*row)
            for row in offset_ranges
        )
        processed_offsets = (
            self.log.read()
            .select(*LOG_POSITION)
            .union(self.quarantine.read().select(*LOG_POSITION))
        )
        return decoded_df.join(
            processed_offsets.filter(predicate), list(LOG_POSITION), "left_anti"
        )


class LatestAverages(DecodingJob):
    """Upserts the latest average per key and window into ``table``. Messages with a null key or value are quarantined."""

    def __init__(self, source: Stream, root: str):
        super().__init__(source, root)
        self.table = KeyedTable(
            self.spark,
            f"{root}/latest-averages",
            "msg_key string, start_ms bigint, end_ms bigint, average double, msg_offset bigint, partition_no bigint",
            merge_latest(
                ["msg_key", "start_ms", "end_ms"], ["msg_offset", "partition_no"]
            ),
        )

    def decode(self, messages: DataFrame) -> DataFrame:
        null_reason = F.when(F.col("msg_value").isNull(), "null_value").when(
            F.col("msg_key").isNull(), "null_key"
        )
        return codec.decode_averages(messages).withColumn(
            "reason", F.coalesce("reason", null_reason)
        )

    def consume(self, records: DataFrame, batch_id: int) -> None:
        self.table.upsert(
            self.table.merge(records.select(*self.table.changes.schema.names)), batch_id
        )


def average_log_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay a stored stream of averages and return the log line for each valid message.

    Each line shows the average to two decimal places and the window bounds as UTC times of day.
    """
    replay = Replay(spark, "average-log")
    job = AverageLog(replay.of_table(data_dir, "average_messages"), replay.root)
    replay.run(job)
    return job.log.read().select(*LOG_POSITION, "message")


def latest_average_upsert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay a stored stream of averages into a table of the latest value per key and window, and return its contents.

    The record with the highest offset is kept, so a redelivered older update cannot overwrite a newer one.
    """
    replay = Replay(spark, "latest-averages")
    job = LatestAverages(replay.of_table(data_dir, "average_messages"), replay.root)
    replay.run(job)
    return job.table.read().drop("partition_no")
