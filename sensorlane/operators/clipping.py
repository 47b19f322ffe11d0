"""Iterative sigma clipping to estimate each sensor's normal temperature range.

Each iteration computes the mean and sample standard deviation of the remaining temperatures and removes outliers.
Equal temperatures are always kept or removed together, so the algorithm runs on distinct values weighted by count.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlane.operators.series import get_valid_measurements
from sensorlane.operators.skew import skew_safe_join, split_by_group_size
from sensorlane.sources.workspace import materialize

# Prevents floating-point error from clipping the values of a sensor with zero variance.
_TOLERANCE = 1e-9
_RESULT_SCHEMA = "sensor_id string, n_kept bigint, n_discarded bigint, n_rounds int, baseline double, lowest double, highest double"


def clipped_baselines(
    submissions: DataFrame, n_sigma: float = 3.0, max_iterations: int = 10
) -> DataFrame:
    """Return each sensor's clipped temperature count, mean and range, and how many iterations removed outliers."""
    counts = (
        get_valid_measurements(submissions, "temperature")
        .groupBy("sensor_id", "temperature")
        .count()
    )
    value_counts = materialize(
        counts.withColumnRenamed("count", "copies"), "temperature-counts"
    )
    small_groups, large_groups = split_by_group_size(value_counts, ["sensor_id"])
    baselines = _clip_in_memory(small_groups, n_sigma, max_iterations)
    if large_groups is not None:
        baselines = baselines.unionByName(
            _clip_by_aggregation(large_groups, n_sigma, max_iterations)
        )
    return baselines


def _clip_in_memory(
    value_counts: DataFrame, n_sigma: float, max_iterations: int
) -> DataFrame:
    """Run all iterations after a single shuffle, for sensors whose values are known to fit in memory."""

    def clip_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        """Clip all sensors in a batch at once. ``offsets`` holds each sensor's start index in the flattened arrays."""
        lengths = batch["values"].value_lengths().to_numpy()
        offsets = np.cumsum(lengths) - lengths
        temperature, weights = (
            column.to_numpy() for column in batch["values"].flatten().flatten()
        )
        n_values = np.add.reduceat(weights, offsets)
        n_iterations = np.zeros(len(offsets), np.int32)
        for iteration in range(max_iterations + 1):
            n_kept = np.add.reduceat(weights, offsets)
            mean = np.add.reduceat(weights * temperature, offsets) / n_kept
            deviation = np.where(
                weights > 0, np.abs(temperature - np.repeat(mean, lengths)), 0.0
            )
            stddev = np.sqrt(
                np.add.reduceat(weights * deviation**2, offsets)
                / np.maximum(n_kept - 1, 1)
            )
            is_outlier = deviation > np.repeat(n_sigma * stddev + _TOLERANCE, lengths)
            if iteration == max_iterations or not is_outlier.any():
                break
            n_iterations += np.logical_or.reduceat(is_outlier, offsets)
            weights = np.where(is_outlier, 0, weights)
        return pa.record_batch(
            {
                "sensor_id": batch["sensor_id"],
                "n_kept": n_kept,
                "n_discarded": n_values - n_kept,
                "n_rounds": n_iterations,
                "baseline": mean,
                "lowest": np.minimum.reduceat(
                    np.where(weights > 0, temperature, np.inf), offsets
                ),
                "highest": np.maximum.reduceat(
                    np.where(weights > 0, temperature, -np.inf), offsets
                ),
            }
        )

    per_sensor = value_counts.groupBy("sensor_id").agg(
        F.collect_list(F.struct("temperature", "copies")).alias("values")
    )
    return per_sensor.mapInArrow(
        lambda batches: map(clip_batch, batches), _RESULT_SCHEMA
    )


def _clip_by_aggregation(
    value_counts: DataFrame, n_sigma: float, max_iterations: int
) -> DataFrame:
    """Run one distributed aggregation per iteration, for sensors with too many distinct values for one task."""
    # Center the squares on the previous iteration's mean so that subtracting the squared shift is numerically stable.
    state = value_counts.groupBy("sensor_id").agg(
        F.expr("sum(copies) as n_kept"),
        F.expr("0L as n_discarded"),
        F.expr("0 as n_rounds"),
        F.expr("sum(copies * temperature) / sum(copies) as baseline"),
        F.expr("min(temperature) as lowest"),
        F.expr("max(temperature) as highest"),
        F.expr("double('inf') as reach"),
    )
    for _ in range(max_iterations + 1):
        moments = (
            skew_safe_join(value_counts, state, "sensor_id")
            .filter(
                "temperature between lowest and highest and abs(temperature - baseline) <= reach"
            )
            .groupBy("sensor_id", "n_kept", "n_discarded", "n_rounds", "baseline")
            .agg(
                F.expr("sum(copies) as n"),
                F.expr("sum(copies * (temperature - baseline)) / sum(copies) as shift"),
                F.expr("sum(copies * pow(temperature - baseline, 2)) as squares"),
                F.expr("min(temperature) as lowest"),
                F.expr("max(temperature) as highest"),
            )
        )
        next_state = moments.selectExpr(
            "sensor_id",
            "n as n_kept",
            "n_discarded + n_kept - n as n_discarded",
            "n_rounds + int(n < n_kept) as n_rounds",
            "baseline + shift as baseline",
            "lowest",
            "highest",
            f"{n_sigma} * sqrt(greatest(squares - n * shift * shift, 0) / greatest(n - 1, 1)) + {_TOLERANCE} reach",
        )
        state = materialize(next_state, "clipping")
        if state.filter(
            "greatest(baseline - lowest, highest - baseline) > reach"
        ).isEmpty():
            break
    return state.drop("reach")
