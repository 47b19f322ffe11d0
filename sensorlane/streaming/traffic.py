"""Traffic monitoring and deduplication for the sensor stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlane import schemas
from sensorlane.operators import sketches
from sensorlane.operators.codec import drop_null_keys
from sensorlane.operators.windows import FIVE_MINUTES, HoppingWindows
from sensorlane.sources.replay import Replay
from sensorlane.sources.state import MicroBatchState, KeyedTable
from sensorlane.sources.streams import Stream
from sensorlane.streaming.job import DecodingJob, StatefulJob, StreamJob, cached


class ActiveSensors(DecodingJob):
    """Maintains per-window reading counts and approximate counts of active and low-voltage sensors in ``table``."""

    def __init__(
        self, source: Stream, root: str, windows: HoppingWindows = FIVE_MINUTES
    ):
        super().__init__(source, root)
        self.windows = windows
        schema = (
            "start_ms bigint, end_ms bigint, n_readings bigint, n_sensors bigint, n_low_sensors bigint, "
            "sensors binary, low_sensors binary"
        )
        self.table = KeyedTable(
            self.spark, f"{root}/activity", schema, sketches.merge_activity
        )

    def consume(self, records: DataFrame, batch_id: int) -> None:
        self.table.upsert(
            sketches.merge_activity(
                sketches.window_activity(drop_null_keys(records), self.windows)
            ),
            batch_id,
        )


class ChattyKeys(StreamJob):
    """Tracks the most frequent keys using ``capacity`` counters per partition, regardless of key cardinality."""

    def __init__(self, source: Stream, root: str, capacity: int = 400):
        super().__init__(source, root)
        self.capacity = capacity
        self.summary = MicroBatchState(
            self.spark,
            f"{root}/summary",
            "partition_no bigint, msg_key string, n bigint",
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        previous = self.summary.read(before=batch_id)
        self.summary.save(
            sketches.count_frequent_keys(
                previous, drop_null_keys(batch), self.capacity
            ),
            batch_id,
        )

    def report(self, min_share: float = 0.015) -> DataFrame:
        """Return the keys that account for approximately ``min_share`` or more of their partition's messages."""
        return sketches.frequent_keys(self.summary.read(), min_share)


class ResendFilter(StatefulJob):
    """Deduplicates messages by partition, timestamp, key and payload, appending the first occurrence to ``kept``.

    Duplicates can arrive arbitrarily late, so there is no watermark. State holds a SHA-256 digest per distinct message.
    """

    def __init__(self, source: Stream, root: str):
        super().__init__(source, root)
        self.kept = self.folder("kept", schemas.MESSAGE)

    def rows(self, messages: DataFrame) -> DataFrame:
        """Union each digest's first log position with the messages themselves, which bypass the state store."""
        field_hashes = (
            F.coalesce(F.sha2(name, 256), F.lit("null"))
            for name in ("msg_key", "msg_value")
        )
        digest = F.unhex(
            F.sha2(F.concat_ws(" ", F.unix_micros("msg_ts"), *field_hashes), 256)
        )
        # dropDuplicates would keep an arbitrary row within a batch, so aggregate to keep the lowest offset. Spark
        # fixes current_timestamp per micro-batch, which distinguishes a digest's first update from later ones.
        first_offsets = (
            messages.withColumn("batch_time", F.current_timestamp())
            .groupBy("partition_no", digest.alias("digest"))
            .agg(
                F.min("msg_offset").alias("msg_offset"),
                F.expr("min(batch_time) = max(batch_time)").alias("is_new"),
            )
        )
        return first_offsets.drop("digest").unionByName(
            messages, allowMissingColumns=True
        )

    def write(self, updates: DataFrame, batch_id: int) -> bool:
        with cached(updates):
            new_offsets = updates.filter("is_new").select(*schemas.LOG_POSITION)
            return self.kept.append(
                updates.filter("is_new is null").join(
                    new_offsets, new_offsets.columns, "left_semi"
                ),
                batch_id,
            )


def active_sensors_approx_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the sensor log and return approximate distinct counts of active and low-voltage sensors per window.

    Late readings are included. The reading count is exact; sensor counts are estimated with fixed-size sketches.
    """
    replay = Replay(spark, "active-sensors")
    job = ActiveSensors(replay.of_table(data_dir, "sensor_messages"), replay.root)
    replay.run(job)
    return job.table.read().drop("sensors", "low_sensors")


def chatty_keys_approx_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the sensor log and return all keys with at least 2% of their partition's messages, and none under 1%.

    ``n_total`` is exact. ``n_messages`` never overestimates, and underestimates by at most 0.25% of the total.
    """
    replay = Replay(spark, "chatty-keys")
    job = ChattyKeys(replay.of_table(data_dir, "sensor_messages"), replay.root)
    replay.run(job)
    return job.report()


def drop_resent_messages_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the sensor log and return it without the duplicates caused by producer retries.

    Among messages that differ only in offset, the first is kept. Payloads are compared as raw text, without decoding.
    """
    replay = Replay(spark, "resend-filter")
    job = ResendFilter(replay.of_table(data_dir, "sensor_messages"), replay.root)
    replay.run(job)
    return job.kept.read()
