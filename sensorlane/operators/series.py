"""Per-sensor time series of a single measurement, built from submissions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlane.functions.time import HOUR_MS, period_start
from sensorlane.functions.values import is_finite
from sensorlane.operators.ordered import OrderedGroups

TIME_ORDER = ("sent_at", "submission_id")


def usable(submissions: DataFrame, measurement: str) -> DataFrame:
    """Return rows with a non-null sensor id and a finite ``measurement``, without deduplicating."""
    valid = submissions.filter(F.col("sensor_id").isNotNull() & is_finite(measurement))
    return valid.select("sensor_id", *TIME_ORDER, measurement)


def get_valid_measurements(submissions: DataFrame, measurement: str) -> DataFrame:
    """Return the deduplicated valid submissions."""
    return usable(submissions, measurement).distinct()


def build_time_series(
    submissions: DataFrame, measurement: str
) -> tuple[DataFrame, OrderedGroups]:
    """Return the deduplicated valid submissions and their ``OrderedGroups``, keyed by sensor and ordered by time."""
    valid = usable(submissions, measurement)
    return valid.distinct(), OrderedGroups.measure(valid, ["sensor_id"], TIME_ORDER)


def hourly_means(submissions: DataFrame, measurement: str = "temperature") -> DataFrame:
    """Compute a measurement's ``mean`` per sensor and UTC hour. Hot sensors do not skew the output."""
    return (
        get_valid_measurements(submissions, measurement)
        .groupBy("sensor_id", period_start("sent_at", HOUR_MS).alias("hour_start"))
        .agg(F.avg(measurement).alias("mean"))
    )
