"""Log incoming readings. Lines are written to a folder with their partition and offset, not to the console."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from sensorlane.functions import text
from sensorlane.functions.values import has_hash_prefix
from sensorlane.schemas import LOG_POSITION
from sensorlane.sources.replay import Replay
from sensorlane.sources.streams import Stream
from sensorlane.streaming.job import DecodingJob

LOG_LINE = (
    "partition_no bigint, msg_offset bigint, msg_key string, id string, message string"
)


class ReadingLog(DecodingJob):
    """Logs every reading. Subclasses override ``choose`` to filter readings and ``line`` to change the format."""

    def __init__(self, source: Stream, root: str):
        super().__init__(source, root)
        self.log = self.folder("log", LOG_LINE)
        self._line = self.line()

    def choose(self, readings: DataFrame) -> DataFrame:
        return readings

    def line(self) -> Column:
        return text.format_template(text.RECEIVED_LINE, text.format_reading())

    def consume(self, records: DataFrame, batch_id: int) -> None:
        self.log.append(
            self.choose(records).withColumn("message", self._line), batch_id
        )


class HashPrefixLog(ReadingLog):
    """Logs the readings whose payload id starts with ``#``."""

    def choose(self, readings: DataFrame) -> DataFrame:
        return readings.filter(has_hash_prefix())

    def line(self) -> Column:
        return text.format_template(text.HASH_PREFIX_LINE, text.format_reading())


def received_log_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the sensor log through ``ReadingLog`` and return one log line per reading.

    Late, duplicate and null-key readings are logged like any other.
    """
    replay = Replay(spark, "received-log")
    job = ReadingLog(replay.of_table(data_dir, "sensor_messages"), replay.root)
    replay.run(job)
    return job.log.read().select(*LOG_POSITION, "message")


def hash_prefix_log_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the sensor log and return the log lines for readings whose id starts with ``#``.

    The filter applies to the payload id, not the message key, and does not trim whitespace.
    """
    replay = Replay(spark, "hash-prefix-log")
    job = HashPrefixLog(replay.of_table(data_dir, "sensor_messages"), replay.root)
    replay.run(job)
    return job.log.read().select(*LOG_POSITION, "id", "message")
