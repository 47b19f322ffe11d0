"""Battery history: low-voltage episodes, replacements and discharge rates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlane.functions.time import DAY_MS, HOUR_MS, MICROS_PER_MS
from sensorlane.functions.values import LOW_VOLTAGE, is_low_voltage
from sensorlane.operators.ordered import OrderedGroups
from sensorlane.operators.series import TIME_ORDER, build_time_series
from sensorlane.sources.workspace import materialize

# An increase of more than this many volts between consecutive readings indicates a battery replacement.
REPLACEMENT_JUMP = 0.5
# A battery that loses at most this many volts per day is not considered to be discharging.
NEGLIGIBLE_DRAIN = 0.001


def _is_replacement() -> Column:
    return F.col("voltage") - F.col("voltage_before") > REPLACEMENT_JUMP


def episodes(submissions: DataFrame) -> DataFrame:
    """Return each sensor's numbered runs of consecutive low-voltage readings, with minimum voltage and recovery time.

    Uses gaps-and-islands grouping: a run and the healthy reading that ends it share the same count of preceding
    healthy readings.
    """
    readings, sensor_groups = build_time_series(submissions, "voltage")
    healthy_flag = (~is_low_voltage()).cast("int")
    low_voltage_ts = F.when(is_low_voltage(), F.col("sent_at"))
    runs = (
        sensor_groups.running(readings, sums={"n_healthy": healthy_flag})
        .groupBy("sensor_id", (F.col("n_healthy") - healthy_flag).alias("run"))
        .agg(
            F.min(low_voltage_ts).alias("first_ts"),
            F.max(low_voltage_ts).alias("last_ts"),
            F.count(low_voltage_ts).alias("n_readings"),
            F.min("voltage").alias("lowest_voltage"),
            F.max(F.when(~is_low_voltage(), F.col("sent_at"))).alias("recovered_at"),
        )
    )
    runs = materialize(runs.filter("n_readings > 0"), "episodes")
    numbered_runs = OrderedGroups.measure(runs, ["sensor_id"], ["run"]).running(
        runs, sums={"episode_no": F.lit(1)}
    )
    return numbered_runs.select("sensor_id", "episode_no", *runs.columns[2:])


def replacements(submissions: DataFrame) -> DataFrame:
    """Return the readings that indicate a battery replacement, with the old battery's state and prior replacement time."""
    readings, sensor_groups = build_time_series(submissions, "voltage")
    replacement_events = sensor_groups.neighbours(
        readings, voltage_before=("voltage", -1)
    ).filter(_is_replacement())
    return sensor_groups.neighbours(
        replacement_events, previous_replaced_at=("sent_at", -1)
    ).select(
        "submission_id",
        "sensor_id",
        F.col("sent_at").alias("replaced_at"),
        "voltage_before",
        F.col("voltage").alias("voltage_after"),
        is_low_voltage("voltage_before").alias("was_low"),
        "previous_replaced_at",
    )


def fit_battery_drain(
    submissions: DataFrame, min_readings: int = 5, min_span_ms: int = HOUR_MS
) -> DataFrame:
    """Fit a linear regression to each sensor's current battery and estimate the days until its voltage is low."""
    readings, sensor_groups = build_time_series(submissions, "voltage")
    with_prev_voltage = sensor_groups.neighbours(
        readings, voltage_before=("voltage", -1)
    )
    installation = F.when(
        F.col("voltage_before").isNull() | _is_replacement(), F.struct(*TIME_ORDER)
    )
    # Measure time from the battery's first reading to keep the sums of squares small and numerically stable.
    age_us = F.unix_micros("sent_at") - F.unix_micros("installed.sent_at")
    day_us = DAY_MS * MICROS_PER_MS
    battery_fits = (
        sensor_groups.running(with_prev_voltage, maxima={"installed": installation})
        .groupBy("sensor_id", "installed")
        .agg(
            F.count("*").alias("n_readings"),
            F.max(age_us).alias("span_us"),
            F.regr_slope("voltage", age_us / day_us).alias("volts_per_day"),
            F.regr_intercept("voltage", age_us / day_us).alias("initial_voltage"),
        )
    )
    fit_stats = F.struct("n_readings", "span_us", "volts_per_day", "initial_voltage")
    slope = F.col("volts_per_day")
    fitted = F.col("fitted_voltage")
    days_left = F.when(fitted < LOW_VOLTAGE, 0.0).when(
        slope < -NEGLIGIBLE_DRAIN, (fitted - LOW_VOLTAGE) / -slope
    )
    return (
        battery_fits.groupBy("sensor_id")
        .agg(F.max_by(fit_stats, "installed").alias("current"))
        .select("sensor_id", "current.*")
        .filter(
            (F.col("n_readings") >= min_readings)
            & (F.col("span_us") >= min_span_ms * MICROS_PER_MS)
        )
        .withColumn(
            "fitted_voltage",
            F.col("initial_voltage") + slope * F.col("span_us") / day_us,
        )
        .select("sensor_id", "n_readings", slope, fitted, days_left.alias("days_left"))
    )
