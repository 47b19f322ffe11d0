"""Streaming jobs for low-voltage alerts."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlane import schemas
from sensorlane.functions import text
from sensorlane.functions.time import MINUTE_MS
from sensorlane.functions.values import is_low_voltage
from sensorlane.operators.alerts import low_voltage_alerts, throttle
from sensorlane.operators.codec import drop_null_keys
from sensorlane.plans.ingest import publish
from sensorlane.sources.replay import Replay
from sensorlane.sources.state import KeyedTable
from sensorlane.sources.streams import Stream, StreamFolder
from sensorlane.sources.tables import read_table
from sensorlane.sources.workspace import new_workspace
from sensorlane.streaming.job import DecodingJob, StreamJob
from sensorlane.streaming.logs import ReadingLog

logger = logging.getLogger(__name__)


class LowVoltageAlerts(DecodingJob):
    """Writes a keyed alert to ``alerts`` for every low-voltage reading. ``n_written`` counts this run's alerts."""

    def __init__(self, source: Stream, root: str, alerts: Stream):
        super().__init__(source, root)
        self.alerts = alerts
        self.n_written = 0

    def consume(self, records_df: DataFrame, batch_id: int) -> None:
        alerts_df = low_voltage_alerts(records_df)
        if self.alerts.append(alerts_df, batch_id):
            # Count on the cached batch, because not every connector reports observed metrics for a write.
            n_alerts = alerts_df.count()
            self.n_written += n_alerts
            logger.info("Batch %d wrote %d low-voltage alerts", batch_id, n_alerts)


class AlertLog(ReadingLog):
    """Logs the text of every alert to trace what is written to the alert stream."""

    def choose(self, readings_df: DataFrame) -> DataFrame:
        return readings_df.filter(is_low_voltage())

    def line(self) -> Column:
        return text.format_template(text.ALERT_LINE, text.format_alert())


class ThrottledAlerts(DecodingJob):
    """Writes at most one alert per key and partition every ``quiet_ms`` of event time."""

    def __init__(self, source: Stream, root: str, quiet_ms: int = 10 * MINUTE_MS):
        super().__init__(source, root)
        self.quiet_ms = quiet_ms
        self.alerts = self.folder("throttled-alerts", schemas.MESSAGE)
        self.last_passed = KeyedTable(
            self.spark,
            f"{root}/last-passed",
            "partition_no bigint, msg_key string, last_ts timestamp",
            self._latest,
        )

    @staticmethod
    def _latest(emitted_df: DataFrame) -> DataFrame:
        return emitted_df.groupBy("partition_no", "msg_key").agg(
            F.max("last_ts").alias("last_ts")
        )

    def consume(self, records_df: DataFrame, batch_id: int) -> None:
        alerts_df = low_voltage_alerts(drop_null_keys(records_df))
        self.alerts.append(
            throttle(
                alerts_df, self.last_passed.read(through=batch_id - 1), self.quiet_ms
            ),
            batch_id,
        )
        emitted_df = self.alerts.read_batches([batch_id]).withColumnRenamed(
            "msg_ts", "last_ts"
        )
        self.last_passed.upsert(self._latest(emitted_df), batch_id)


class AlertTally(StreamJob):
    """Consumes the alert stream and maintains counts per key and alert text in ``table``."""

    def __init__(self, source: Stream, root: str):
        super().__init__(source, root)
        schema = "msg_key string, alert string, n_alerts bigint, first_ts timestamp, last_ts timestamp"
        self.table = KeyedTable(self.spark, f"{root}/tally", schema, self._merge)

    @staticmethod
    def _merge(counts_df: DataFrame) -> DataFrame:
        return counts_df.groupBy("msg_key", "alert").agg(
            F.sum("n_alerts").alias("n_alerts"),
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        counts_df = batch_df.selectExpr(
            "msg_key",
            "msg_value alert",
            "1L n_alerts",
            "msg_ts first_ts",
            "msg_ts last_ts",
        )
        self.table.upsert(self._merge(counts_df), batch_id)


def low_voltage_alert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the sensor log and return the emitted alerts, one per reading below 3 volts.

    A missing voltage is treated as 0 and triggers an alert. Alerts keep the message key and include the payload's ID.
    """
    replay = Replay(spark, "alerts")
    alert_stream = replay.folder(schemas.LOW_VOLTAGE_ALERT, schemas.MESSAGE)
    replay.run(
        LowVoltageAlerts(
            replay.of_table(data_dir, "sensor_messages"), replay.root, alert_stream
        )
    )
    return alert_stream.read().withColumnRenamed("msg_value", "alert")


def alert_log_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the sensor log and return one log line per alert."""
    replay = Replay(spark, "alert-log")
    job = AlertLog(replay.of_table(data_dir, "sensor_messages"), replay.root)
    replay.run(job)
    return job.log.read().select(*schemas.LOG_POSITION, "msg_key", "message")


def throttled_alert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the sensor log and return its alerts, throttled to one per sensor every ten minutes.

    The interval is measured in event time from the last emitted alert, independently for each partition.
    """
    replay = Replay(spark, "throttled-alerts")
    job = ThrottledAlerts(replay.of_table(data_dir, "sensor_messages"), replay.root)
    replay.run(job)
    return job.alerts.read().withColumnRenamed("msg_value", "alert")


def submit_to_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the submissions, generate alerts from that stream, and count them per sensor in a downstream job.

    This is the end-to-end pipeline from sensor to on-call alert. Submissions without an ID are quarantined.
    """
    root = new_workspace(spark, "submit-to-alert")
    sensor_stream = StreamFolder(
        spark, f"{root}/{schemas.RECEIVED_SENSOR_DATA}", schemas.MESSAGE
    )
    alert_stream = StreamFolder(
        spark, f"{root}/{schemas.LOW_VOLTAGE_ALERT}", schemas.MESSAGE
    )
    publish(read_table(spark, data_dir, "sensor_submissions"), sensor_stream)
    LowVoltageAlerts(sensor_stream, f"{root}/alerting", alert_stream).catch_up()
    count_job = AlertTally(alert_stream, f"{root}/alert-tally")
    count_job.catch_up()
    return count_job.table.read()
