"""Streaming jobs that maintain the sensor allowlist table and validate readings against it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlane import schemas
from sensorlane.concurrency import together
from sensorlane.functions import text
from sensorlane.operators import codec
from sensorlane.operators.changelog import rekey_by_value, with_allowed_flag
from sensorlane.operators.skew import skew_safe_join
from sensorlane.schemas import LOG_POSITION
from sensorlane.sources.divided import PartitionedFolder
from sensorlane.sources.replay import Replay
from sensorlane.sources.state import KeyedTable, merge_latest
from sensorlane.sources.streams import Stream
from sensorlane.streaming.job import DecodingJob, Forward, StreamJob, cached
from sensorlane.streaming.logs import ReadingLog


class Rekey(Forward):
    """Forwards each raw allowed ID message, using its value as the message key."""

    def rows(self, messages: DataFrame) -> DataFrame:
        return rekey_by_value(messages)


class AllowedTable(StreamJob):
    """Applies changelog inserts, updates and deletes to ``table``, which holds the latest ``site`` per key."""

    def __init__(self, source: Stream, root: str):
        super().__init__(source, root)
        self.table = KeyedTable(
            self.spark,
            f"{root}/table",
            "msg_key string, site string, msg_offset bigint",
            merge_latest(["msg_key"], ["msg_offset"]),
            deleted="site is null",
            # Other jobs pin versions of this table and may reread them after arbitrarily long downtime.
            keep_history=True,
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        changes = codec.drop_null_keys(batch_df).selectExpr(
            "msg_key", "msg_value as site", "msg_offset"
        )
        self.table.upsert(self.table.merge(changes), batch_id)


class ValidSensorLog(ReadingLog):
    """Logs readings whose key is in the ``allowed`` table at the time their micro-batch runs."""

    def __init__(self, source: Stream, root: str, allowed: KeyedTable):
        super().__init__(source, root)
        self.allowed = allowed

    def choose(self, readings: DataFrame) -> DataFrame:
        return skew_safe_join(
            readings, self.allowed.read().select("msg_key"), "msg_key", "left_semi"
        )

    def line(self) -> Column:
        return text.format_template(text.VALID_SENSOR_LINE, text.format_reading())


class ValiditySplit(DecodingJob):
    """Routes each keyed reading to ``valid`` if its key is in ``allowed``, and to ``invalid`` otherwise."""

    def __init__(self, source: Stream, root: str, allowed: KeyedTable):
        super().__init__(source, root)
        self.allowed = allowed
        self.valid = self.folder("valid", schemas.READING)
        self.invalid = self.folder("invalid", schemas.READING)

    def consume(self, records: DataFrame, batch_id: int) -> None:
        # Pin the table version so a batch retried after an interruption between the two writes sees the same snapshot.
        allowlist_df = self.allowed.read_pinned(
            f"{self.root}/table-versions/{batch_id}"
        )
        flagged_df = with_allowed_flag(codec.drop_null_keys(records), allowlist_df)
        together(
            self.spark,
            lambda: self.valid.append(flagged_df.filter("allowed"), batch_id),
            lambda: self.invalid.append(flagged_df.filter("not allowed"), batch_id),
        )


class LiveAllowedJoin(StreamJob):
    """Joins readings to the allowlist stream, emitting those timestamped at or after their key's earliest entry.

    Unmatched readings are buffered in ``held``. Each is emitted by the batch that first gives its key an allowlist
    entry at or before its timestamp, so the result does not depend on which stream is ahead.
    ``held`` is hash-partitioned by key into ``n_buckets``. A batch reads only the buckets of its changed keys and
    rewrites them without the emitted readings.
    """

    def __init__(self, source: Stream, root: str, raw_ids: Stream, n_buckets: int = 16):
        super().__init__(source, root)
        self._bucket = F.pmod(F.xxhash64("msg_key"), F.lit(n_buckets)).alias("bucket")
        self.raw_ids = raw_ids
        allowlist_schema = "msg_key string, allowed_since timestamp"
        self.listed = KeyedTable(
            self.spark, f"{root}/listed", allowlist_schema, self._earliest
        )
        reading_schema = (
            "partition_no bigint, msg_offset bigint, msg_ts timestamp, msg_key string"
        )
        self.admitted = self.folder("admitted", reading_schema)
        self.held = PartitionedFolder(
            self.spark, f"{root}/held", reading_schema, "bucket"
        )

    @staticmethod
    def _earliest(allowlist_df: DataFrame) -> DataFrame:
        return allowlist_df.groupBy("msg_key").agg(
            F.min("allowed_since").alias("allowed_since")
        )

    def may_have_news(self) -> bool:
        return True

    def rows(self, messages: DataFrame) -> DataFrame:
        readings = codec.keyed_readings(messages).select(*self.held.schema.names)
        entries = codec.drop_null_keys(
            rekey_by_value(self.raw_ids.subscribe())
        ).selectExpr("msg_key", "msg_ts allowed_since")
        return readings.unionByName(entries, allowMissingColumns=True)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            entries = self._earliest(batch_df.filter("allowed_since is not null"))
            self.listed.upsert(entries, batch_id)
            changed_buckets = (
                self._moved_buckets(entries, batch_id) if batch_id > 0 else []
            )
            new_readings = batch_df.filter("allowed_since is null").drop(
                "allowed_since"
            )
            readings = new_readings.unionByName(
                self.held.read(changed_buckets, before=batch_id)
            )
            joined_df = skew_safe_join(
                readings, self.listed.read(through=batch_id), "msg_key", "left"
            )
            is_allowed = F.coalesce(
                F.col("msg_ts") >= F.col("allowed_since"), F.lit(False)
            )
            unmatched_df = (
                joined_df.filter(~is_allowed)
                .select("*", self._bucket)
                .hint("rebalance", "bucket")
            )
            together(
                self.spark,
                lambda: self.admitted.append(joined_df.filter(is_allowed), batch_id),
                lambda: self.held.write(
                    unmatched_df, batch_id, replacing=changed_buckets
                ),
            )

    def _moved_buckets(self, entries: DataFrame, batch_id: int) -> list[int]:
        """Return the buckets of keys that are new to the allowlist or whose ``allowed_since`` moved earlier."""
        previous_df = self.listed.read(through=batch_id - 1).withColumnRenamed(
            "allowed_since", "was_since"
        )
        changed_df = entries.join(previous_df, "msg_key", "left").filter(
            "was_since is null or allowed_since < was_since"
        )
        return [
            row.bucket for row in changed_df.select(self._bucket).distinct().collect()
        ]

    def valid_readings(self) -> DataFrame:
        """Return the emitted readings with ``allowed_since``, which a late allowlist entry may still move earlier."""
        return skew_safe_join(
            self.admitted.read(), self.listed.read(), "msg_key"
        ).select(*self.admitted.schema.names, "allowed_since")


def _load_allowed_ids(spark: SparkSession, data_dir: str) -> KeyedTable:
    """Rekey the full raw ID log and build the allowlist table from the keyed stream."""
    replay = Replay(spark, "allowed-ids", n_batches=1)
    keyed_ids = replay.folder(schemas.ALLOWED_SENSOR_IDS_KEYED, schemas.LOG_ENTRY)
    allowlist_job = AllowedTable(keyed_ids, f"{replay.root}/allowed-table")
    replay.run(
        Rekey(
            replay.of_table(data_dir, "allowed_ids"), f"{replay.root}/rekey", keyed_ids
        ),
        allowlist_job,
    )
    return allowlist_job.table


def rekey_allowed_ids_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the raw ID log and return the output messages, each keyed by its value.

    Building a table requires keyed messages. All messages are preserved, including duplicates and null values.
    """
    replay = Replay(spark, "rekey")
    keyed_ids = replay.folder(schemas.ALLOWED_SENSOR_IDS_KEYED, schemas.LOG_ENTRY)
    replay.run(Rekey(replay.of_table(data_dir, "allowed_ids"), replay.root, keyed_ids))
    return keyed_ids.read()


def allowed_table_upsert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the allowlist changelog into a persisted table and return its contents.

    A non-null value upserts its key and a tombstone (null) deletes it, so the result matches ``allowed_table_latest``.
    """
    replay = Replay(spark, "allowed-table")
    job = AllowedTable(replay.of_table(data_dir, "allowed_changes"), replay.root)
    replay.run(job)
    return job.table.read()


def valid_sensor_log_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the allowlist, replay the sensor log, and return the log lines for readings from allowed sensors.

    The join key is the message key. Duplicate allowlist entries still produce only one line per reading.
    """
    replay = Replay(spark, "valid-log")
    job = ValidSensorLog(
        replay.of_table(data_dir, "sensor_messages"),
        replay.root,
        _load_allowed_ids(spark, data_dir),
    )
    replay.run(job)
    return job.log.read().select(*LOG_POSITION, "msg_key", "message")


def split_valid_invalid_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the allowlist, replay the sensor log into valid and invalid streams, and return their union.

    Every keyed reading is in exactly one ``branch``; readings with a null key are dropped.
    """
    replay = Replay(spark, "validity-split")
    job = ValiditySplit(
        replay.of_table(data_dir, "sensor_messages"),
        replay.root,
        _load_allowed_ids(spark, data_dir),
    )
    replay.run(job)
    valid_df = job.valid.read().withColumn("branch", F.lit("valid"))
    invalid_df = job.invalid.read().withColumn("branch", F.lit("invalid"))
    return valid_df.union(invalid_df).select(
        *LOG_POSITION, "branch", "msg_key", *codec.READING_FIELDS
    )


def live_allowed_join_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay readings and raw IDs together, and return the readings sent since their sensor was first allowlisted.

    The join uses event time, so a late-arriving allowlist entry still matches readings timestamped at or after it.
    """
    replay = Replay(spark, "live-allowed-join")
    raw_ids = replay.of_table(data_dir, "allowed_ids")
    job = LiveAllowedJoin(
        replay.of_table(data_dir, "sensor_messages"), replay.root, raw_ids
    )
    replay.run(job)
    return job.valid_readings()
