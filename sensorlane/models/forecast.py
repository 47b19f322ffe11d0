"""Next-day temperature forecasts from a per-sensor harmonic regression (level plus daily seasonality)."""

from __future__ import annotations

import math
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlane.functions.time import HOUR_MS, MICROS_PER_MS
from sensorlane.operators.series import get_valid_measurements

HORIZON_HOURS = 24

_HOUR_US = HOUR_MS * MICROS_PER_MS
_REFITS = 2
# An hour with a residual of this many degrees gets half weight in the next fit.
_OUTLIER_DEGREES = 1.5
# The level is corrected using recent residuals, whose weights decay by a factor of e over this many hours.
_LEVEL_MEMORY_HOURS = 18
# Shrinks the seasonal amplitude toward zero for sensors that report at only one time of day.
_RIDGE_PENALTY = 0.005
# Hourly means are clamped to within this many degrees of the sensor's median to limit the effect of error values.
_MAX_DEVIATION_DEGREES = 100.0
# Sums of readings within this bound cannot overflow.
_MAX_ABS_READING = 1e100


def _clamp(value: Column, centre: Column, max_deviation: float) -> Column:
    return F.greatest(F.least(value, centre + max_deviation), centre - max_deviation)


def _daily_harmonics(hour: Column) -> dict[str, Column]:
    """Encode the time of day as sine (``s``) and cosine (``c``) features."""
    angle = hour * (2 * math.pi / 24)
    return {"s": F.sin(angle), "c": F.cos(angle)}


def _robust_weight(residual: Column, scale: float) -> Column:
    """Return the Cauchy weight of a residual: 1 at zero, 0.5 at ``scale`` and always positive."""
    return 1 / (1 + F.pow(F.least(F.abs(residual / scale), F.lit(1e6)), 2))


def _fit_daily_harmonics(hourly: DataFrame) -> DataFrame:
    """Fit ``y = level + a * s + b * c`` per sensor by weighted least squares, adding ``level``, ``a`` and ``b``.

    Both slopes are solved in closed form from the covariances, which are derived from the weighted means ``m_*``.
    """
    terms = {
        "s": "s",
        "c": "c",
        "y": "y",
        "ss": "s * s",
        "cc": "c * c",
        "sc": "s * c",
        "sy": "s * y",
        "cy": "c * y",
    }
    window = "over (partition by sensor_id)"
    means = {
        f"m_{name}": F.expr(f"sum(weight * {term}) {window} / sum(weight) {window}")
        for name, term in terms.items()
    }
    covariances = {
        pair: F.expr(f"m_{pair} - m_{pair[0]} * m_{pair[1]}")
        for pair in terms
        if len(pair) == 2
    }
    determinant = f"((ss + {_RIDGE_PENALTY}) * (cc + {_RIDGE_PENALTY}) - sc * sc)"
    return (
        hourly.withColumns(means)
        .withColumns(covariances)
        .withColumn(
            "a", F.expr(f"(sy * (cc + {_RIDGE_PENALTY}) - cy * sc) / {determinant}")
        )
        .withColumn(
            "b", F.expr(f"(cy * (ss + {_RIDGE_PENALTY}) - sy * sc) / {determinant}")
        )
        .withColumn("level", F.expr("m_y - a * m_s - b * m_c"))
        .drop(*means, *covariances)
    )


def forecast_next_day(
    submissions: DataFrame, cutoff: datetime, min_rows: int = 24
) -> DataFrame:
    """Return the ``forecast`` mean temperature for each of the 24 hours from ``cutoff``, per sensor with enough history.

    Iteratively reweighted least squares makes the fit robust to spikes, error codes and stuck readings. The model is
    fitted on hourly means, so hot sensors do not cause data skew.
    """
    cutoff_us = F.unix_micros(F.lit(cutoff))
    by_sensor = Window.partitionBy("sensor_id")
    hourly = (
        get_valid_measurements(
            submissions.filter(F.col("sent_at") < F.lit(cutoff)), "temperature"
        )
        .withColumn("at", (F.unix_micros("sent_at") - cutoff_us) / _HOUR_US)
        .withColumn(
            "temperature", _clamp(F.col("temperature"), F.lit(0.0), _MAX_ABS_READING)
        )
        .groupBy("sensor_id", F.floor("at").alias("hour"))
        .agg(
            F.avg("at").alias("at"),
            F.avg("temperature").alias("y"),
            F.count("*").alias("n"),
        )
        .withColumns(
            {
                "n_rows": F.sum("n").over(by_sensor),
                "typical": F.median("y").over(by_sensor),
                **_daily_harmonics(F.col("at")),
            }
        )
        .filter(F.col("n_rows") >= min_rows)
        .withColumn("y", _clamp(F.col("y"), F.col("typical"), _MAX_DEVIATION_DEGREES))
        .withColumn(
            "weight",
            _robust_weight(F.col("y") - F.col("typical"), 4 * _OUTLIER_DEGREES),
        )
    )
    for _ in range(_REFITS):
        hourly = _fit_daily_harmonics(hourly).withColumn(
            "error", F.expr("y - (level + a * s + b * c)")
        )
        hourly = hourly.withColumn(
            "weight", _robust_weight(F.col("error"), _OUTLIER_DEGREES)
        )

    # The square root still downweights isolated spikes without suppressing a sustained level shift.
    recency_weight = F.sqrt("weight") * F.exp(F.col("at") / _LEVEL_MEMORY_HOURS)
    level_shift = F.coalesce(
        F.try_divide(F.sum(recency_weight * F.col("error")), F.sum(recency_weight)),
        F.lit(0.0),
    )
    coefficients = hourly.groupBy("sensor_id").agg(
        (F.max("level") + level_shift).alias("level"),
        F.max("a").alias("a"),
        F.max("b").alias("b"),
    )
    return (
        coefficients.withColumn(
            "ahead", F.explode(F.sequence(F.lit(0), F.lit(HORIZON_HOURS - 1)))
        )
        .withColumns(_daily_harmonics(F.col("ahead") + 0.5))
        .select(
            "sensor_id",
            F.timestamp_micros(cutoff_us + F.col("ahead") * _HOUR_US).alias(
                "hour_start"
            ),
            F.expr("level + a * s + b * c").alias("forecast"),
        )
    )
