"""Streaming tables of per-sensor state: latest reading and activity sessions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from sensorlane.functions.time import MICROS_PER_MS, SECOND_MS, plus_ms
from sensorlane.functions.values import is_low_voltage
from sensorlane.operators.codec import drop_null_keys
from sensorlane.operators.sessions import (
    merge_sessions,
    diff_sessions,
    build_partial_sessions,
)
from sensorlane.operators.skew import skew_safe_join
from sensorlane.sources.replay import Replay
from sensorlane.sources.state import MicroBatchState, KeyedTable, merge_latest
from sensorlane.sources.streams import Stream
from sensorlane.streaming.job import DecodingJob, cached


class LatestState(DecodingJob):
    """Maintains each key's latest reading, battery state and reading count in ``table``."""

    def __init__(self, source: Stream, root: str):
        super().__init__(source, root)
        schema = (
            "msg_key string, last_ts timestamp, temperature double, voltage double, low_voltage boolean, "
            "n_readings bigint, msg_offset bigint, partition_no bigint"
        )
        self.table = KeyedTable(self.spark, f"{root}/latest-state", schema, self._merge)

    @staticmethod
    def _merge(states: DataFrame) -> DataFrame:
        latest = F.max(
            F.struct("last_ts", "msg_offset", "partition_no", "temperature", "voltage")
        )
        return (
            states.groupBy("msg_key")
            .agg(latest.alias("newest"), F.sum("n_readings").alias("n_readings"))
            .select("msg_key", "n_readings", "newest.*")
            .withColumn("low_voltage", is_low_voltage())
        )

    def consume(self, records: DataFrame, batch_id: int) -> None:
        states = drop_null_keys(records).selectExpr(
            "*", "msg_ts as last_ts", "1L as n_readings"
        )
        self.table.upsert(self._merge(states), batch_id)


class Sessions(DecodingJob):
    """Maintains each key's sessions in ``table``. Late readings can extend and merge existing sessions.

    A session is ``timed_out`` once the latest event time across all sensors is more than ``gap_ms`` past its end.
    """

    def __init__(self, source: Stream, root: str, gap_ms: int = 300 * SECOND_MS):
        super().__init__(source, root)
        self.gap_ms = gap_ms
        self.table = KeyedTable(
            self.spark,
            f"{root}/sessions",
            "msg_key string, first_ts timestamp, last_ts timestamp, n_readings bigint, timed_out boolean, "
            "changed_in bigint",
            merge_latest(["msg_key", "first_ts"], ["changed_in"]),
            deleted="n_readings is null",
        )
        self.period = MicroBatchState(
            self.spark,
            f"{root}/period",
            "earliest_us bigint, before_us bigint, now_us bigint",
        )

    def consume(self, records: DataFrame, batch_id: int) -> None:
        readings = drop_null_keys(records)
        period = self._advance(readings, batch_id)
        if period.now_us is None:
            return
        with cached(self._affected(readings, period, batch_id)) as existing:
            partials = build_partial_sessions(readings, self.gap_ms).unionByName(
                existing.drop("timed_out", "changed_in")
            )
            merged = merge_sessions(partials, self.gap_ms).withColumn(
                "timed_out", ~self._lasts_until(period.now_us)
            )
            changes = diff_sessions(existing, merged).withColumn(
                "changed_in", F.lit(batch_id).cast("bigint")
            )
            self.table.upsert(changes, batch_id)

    def _affected(self, readings: DataFrame, period: Row, batch_id: int) -> DataFrame:
        """Return the stored sessions that may merge with their key's new readings or time out in this batch."""
        cutoffs = readings.select(
            "msg_key", plus_ms("msg_ts", -self.gap_ms).alias("since")
        )
        if period.before_us is not None and period.before_us < period.now_us:
            is_expiring = self._lasts_until(period.before_us) & ~self._lasts_until(
                period.now_us
            )
            cutoffs = cutoffs.union(
                self.table.read_unmerged(batch_id - 1)
                .filter(is_expiring)
                .select("msg_key", "last_ts")
            )
        cutoffs = cutoffs.groupBy("msg_key").agg(F.min("since").alias("since"))

        def filter_by_cutoff(versions: DataFrame) -> DataFrame:
            # A session's end never decreases, so if any version passes this filter, its latest version does too.
            recent = versions.filter(self._lasts_until(period.earliest_us))
            return (
                skew_safe_join(recent, cutoffs, "msg_key")
                .filter("last_ts >= since")
                .drop("since")
            )

        return self.table.read(through=batch_id - 1, narrow=filter_by_cutoff)

    def _lasts_until(self, time_us: int) -> Column:
        return F.col("last_ts") >= F.timestamp_micros(
            F.lit(time_us - self.gap_ms * MICROS_PER_MS)
        )

    def _advance(self, readings: DataFrame, batch_id: int) -> Row:
        """Save and return the global stream time before and after this batch.

        ``earliest_us`` is the minimum of the previous stream time and the batch's event times.
        """
        previous = self.period.read(batch_id).selectExpr(
            "now_us as us", "now_us as before_us"
        )
        times = previous.union(readings.selectExpr("unix_micros(msg_ts)", "null"))
        period = times.selectExpr(
            "min(us) as earliest_us", "max(before_us) as before_us", "max(us) as now_us"
        )
        return self.period.save(period, batch_id).first()


def sensor_latest_state_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the sensor log and return the latest reading for each sensor.

    A late reading is counted in ``n_readings`` but never replaces a newer one.
    """
    replay = Replay(spark, "latest-state")
    job = LatestState(replay.of_table(data_dir, "sensor_messages"), replay.root)
    replay.run(job)
    return job.table.read().drop("msg_offset", "partition_no")


def sensor_sessions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the sensor log and return each sensor's sessions, split on inactivity gaps of over five minutes.

    A sensor whose latest session is ``timed_out`` is offline.
    """
    replay = Replay(spark, "sessions")
    job = Sessions(replay.of_table(data_dir, "sensor_messages"), replay.root)
    replay.run(job)
    return job.table.read().drop("changed_in")
