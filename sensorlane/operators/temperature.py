"""Temperature time series: downsampling, resampling and fault detection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlane.functions.time import (
    DAY_MS,
    HOUR_MS,
    MICROS_PER_MS,
    floor_to,
    period_start,
    utc_date,
)
from sensorlane.operators.ordered import OrderedGroups
from sensorlane.operators.series import (
    TIME_ORDER,
    get_valid_measurements,
    build_time_series,
    usable,
)


def rollup_hourly(submissions: DataFrame) -> DataFrame:
    """Compute the count and the mean, min, max, first and last temperature per sensor and UTC hour."""
    time_ordered_reading = F.struct(*TIME_ORDER, "temperature")
    return (
        get_valid_measurements(submissions, "temperature")
        .groupBy("sensor_id", period_start("sent_at", HOUR_MS).alias("period_start"))
        .agg(
            F.count("*").alias("n_readings"),
            F.avg("temperature").alias("average"),
            F.min("temperature").alias("lowest"),
            F.max("temperature").alias("highest"),
            F.min(time_ordered_reading)["temperature"].alias("first_temperature"),
            F.max(time_ordered_reading)["temperature"].alias("last_temperature"),
        )
    )


def rollup_daily(hourly_rollup: DataFrame) -> DataFrame:
    """Aggregate the hourly rollup into the same statistics per sensor and UTC day."""
    return (
        hourly_rollup.withColumnRenamed("period_start", "hour_start")
        .groupBy("sensor_id", period_start("hour_start", DAY_MS).alias("period_start"))
        .agg(
            F.sum("n_readings").alias("n_readings"),
            F.expr("sum(average * n_readings) / sum(n_readings)").alias("average"),
            F.min("lowest").alias("lowest"),
            F.max("highest").alias("highest"),
            F.min_by("first_temperature", "hour_start").alias("first_temperature"),
            F.max_by("last_temperature", "hour_start").alias("last_temperature"),
        )
    )


def time_weighted_means(
    submissions: DataFrame, max_hold_ms: int = 3 * HOUR_MS
) -> DataFrame:
    """Compute the time-weighted mean temperature per sensor and UTC day.

    Each reading is carried forward until the next one, for at most ``max_hold_ms``.
    """
    series, sensor_groups = build_time_series(submissions, "temperature")
    intervals = (
        sensor_groups.neighbours(series, next_at=("sent_at", 1))
        .selectExpr(
            "sensor_id",
            "temperature",
            "unix_millis(sent_at) as from_ms",
            "unix_millis(next_at) as next_ms",
        )
        .filter("next_ms > from_ms")
        .withColumn("until_ms", F.least("next_ms", F.col("from_ms") + max_hold_ms))
    )
    day_starts = F.sequence(
        floor_to(F.col("from_ms"), DAY_MS),
        F.col("until_ms") - 1,
        F.lit(DAY_MS).cast("bigint"),
    )
    return (
        intervals.withColumn("day_ms", F.explode(day_starts))
        .withColumn(
            "held_ms",
            F.least("until_ms", F.col("day_ms") + DAY_MS)
            - F.greatest("from_ms", "day_ms"),
        )
        .groupBy(
            "sensor_id", utc_date(F.timestamp_millis("day_ms")).alias("reading_date")
        )
        .agg(
            F.sum("held_ms").alias("covered_ms"),
            F.expr("sum(temperature * held_ms) / sum(held_ms)").alias("average"),
        )
    )


def resample(
    submissions: DataFrame, step_ms: int = HOUR_MS, max_gap_ms: int = 6 * HOUR_MS
) -> DataFrame:
    """Resample each sensor's temperature at multiples of ``step_ms``, interpolating gaps up to ``max_gap_ms``."""
    valid = usable(submissions, "temperature")
    sensor_groups = OrderedGroups.measure(valid, ["sensor_id"], ["sent_at"])
    deduped = valid.groupBy("sensor_id", "sent_at").agg(
        F.max_by("temperature", "submission_id").alias("temperature")
    )
    intervals = sensor_groups.neighbours(
        deduped, next_at=("sent_at", 1), next_temperature=("temperature", 1)
    )

    step_us = step_ms * MICROS_PER_MS
    sent_us = F.unix_micros("sent_at")
    next_us = F.unix_micros("next_at")
    grid_us = F.col("point")
    # Each row generates the grid points in [sent_at, next_at). Before a long gap, it covers only its own timestamp.
    start_us = floor_to(sent_us + (step_us - 1), step_us)
    end_us = F.when(
        next_us - sent_us <= max_gap_ms * MICROS_PER_MS, next_us - 1
    ).otherwise(sent_us)
    delta = (F.col("next_temperature") - F.col("temperature")) * (
        (grid_us - sent_us) / (next_us - sent_us)
    )
    return (
        intervals.filter(start_us <= end_us)
        .withColumn(
            "point",
            F.explode(F.sequence(start_us, end_us, F.lit(step_us).cast("bigint"))),
        )
        .select(
            "sensor_id",
            F.timestamp_micros(grid_us).alias("grid_ts"),
            (
                F.col("temperature") + F.when(grid_us > sent_us, delta).otherwise(0.0)
            ).alias("temperature"),
            (grid_us > sent_us).alias("interpolated"),
        )
    )


def find_stuck_runs(submissions: DataFrame, min_length: int = 5) -> DataFrame:
    """Find runs of at least ``min_length`` consecutive identical temperature readings per sensor."""
    series, sensor_groups = build_time_series(submissions, "temperature")
    lagged = sensor_groups.neighbours(series, before=("temperature", -1))
    run_start = F.when(
        ~F.col("temperature").eqNullSafe(F.col("before")), F.struct(*TIME_ORDER)
    )
    return (
        sensor_groups.running(lagged, maxima={"first": run_start})
        .groupBy(
            F.col("first.submission_id").alias("first_submission_id"),
            "sensor_id",
            F.col("first.sent_at").alias("first_ts"),
        )
        .agg(
            F.max("sent_at").alias("last_ts"),
            F.count("*").alias("n_readings"),
            F.min("temperature").alias("temperature"),
        )
        .filter(F.col("n_readings") >= min_length)
    )


def find_spikes(
    submissions: DataFrame, radius: int = 2, threshold: float = 5.0
) -> DataFrame:
    """Find readings more than ``threshold`` degrees from the centred rolling median (``radius`` rows on each side)."""
    series, sensor_groups = build_time_series(submissions, "temperature")
    shifts = {
        f"neighbour_{offset + radius}": ("temperature", offset)
        for offset in range(-radius, radius + 1)
        if offset
    }
    # Nulls sort first, so a null first element indicates an incomplete window.
    sorted_values = F.sort_array(F.array("temperature", *shifts))
    return (
        sensor_groups.neighbours(series, **shifts)
        .withColumn(
            "local_median", F.when(sorted_values[0].isNotNull(), sorted_values[radius])
        )
        .filter(F.abs(F.col("temperature") - F.col("local_median")) > threshold)
        .select("submission_id", "sensor_id", "sent_at", "temperature", "local_median")
    )
