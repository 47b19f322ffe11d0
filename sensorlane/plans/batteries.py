"""Battery maintenance jobs: alert enrichment, low-voltage episodes, replacement detection and risk prediction."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from sensorlane.models import DEFAULT_CUTOFF, voltage_risk
from sensorlane.operators import alerts, battery, codec
from sensorlane.sources.tables import read_table
from sensorlane.sources.workspace import new_workspace


def site_alert_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize low-voltage alerts per site and hour, including the sensor most in need of a new battery.

    Sensors are attributed to their current site. Hours with no alerts are included with a null ``worst_key``.
    """
    readings = codec.keyed_readings(read_table(spark, data_dir, "sensor_messages"))
    return alerts.site_summary(readings, read_table(spark, data_dir, "allowed_changes"))


def alerts_with_recent_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each low-voltage alert with its sensor's recent average temperature, since cold lowers voltage.

    Uses the latest window that had ended by the alert time. The average is null if the sensor has no readings in it.
    """
    return alerts.with_recent_average(
        codec.readings(read_table(spark, data_dir, "sensor_messages"))
    )


def low_voltage_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive low-voltage readings into episodes with their start, severity and recovery time.

    Only a healthy reading ends an episode; reporting gaps and invalid voltages do not. ``recovered_at`` is null for
    ongoing episodes.
    """
    return battery.episodes(read_table(spark, data_dir, "sensor_submissions"))


def battery_replacements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect battery replacements from voltage jumps, and flag whether each happened before the battery ran low.

    A jump is an increase of more than 0.5 V between a sensor's consecutive readings.
    """
    return battery.replacements(read_table(spark, data_dir, "sensor_submissions"))


def battery_drain_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each current battery's discharge rate and the days until it reaches the alert threshold.

    The fit uses readings since the last replacement and requires at least five spanning an hour. ``days_left`` is 0
    if the battery is already low and null if it is not discharging.
    """
    return battery.fit_battery_drain(read_table(spark, data_dir, "sensor_submissions"))


def low_voltage_risk_model(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    cutoff: datetime = DEFAULT_CUTOFF,
) -> DataFrame:
    """Train a model on the days before ``cutoff``, save it, and score each healthy sensor's next-day risk.

    A sensor is scored if it reported on the last day and its final voltage was at least 3 V. ``risk`` is the
    probability that it reports below 3 V within 24 hours.
    """
    daily_features = voltage_risk.sensor_days(
        read_table(spark, data_dir, "sensor_submissions"), cutoff
    )
    model_path = store_dir or new_workspace(spark, "voltage-risk-model")
    voltage_risk.train(daily_features, model_path)
    return voltage_risk.score(daily_features, model_path)
