"""Generate, enrich, aggregate and throttle low-voltage alerts."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorlane.functions.text import format_alert
from sensorlane.functions.time import HOUR_MS, MICROS_PER_MS, floor_to, period_start
from sensorlane.functions.values import is_low_voltage
from sensorlane.operators.changelog import with_current_site
from sensorlane.operators.codec import drop_null_keys
from sensorlane.operators.ordered import OrderedGroups
from sensorlane.operators.skew import skew_safe_join
from sensorlane.operators.windows import FIVE_MINUTES, HoppingWindows, window_averages
from sensorlane.schemas import LOG_POSITION
from sensorlane.sources.workspace import materialize

_SENDER_KEY = ["msg_key", "partition_no"]


def low_voltage_alerts(readings: DataFrame) -> DataFrame:
    """Return one alert message per low-voltage reading, with the reading's log position, timestamp and key."""
    return readings.filter(is_low_voltage()).select(
        *LOG_POSITION, "msg_ts", "msg_key", format_alert().alias("msg_value")
    )


def with_recent_average(
    readings: DataFrame, windows: HoppingWindows = FIVE_MINUTES
) -> DataFrame:
    """Enrich each low-voltage reading with its key's count and mean temperature in the last window to end before it."""
    window_start = floor_to(
        F.unix_millis("msg_ts") - windows.size_ms, windows.advance_ms
    )
    alerts = readings.filter(is_low_voltage()).select(
        *LOG_POSITION, "msg_key", "voltage", window_start.alias("start_ms")
    )
    averages = window_averages(drop_null_keys(readings), ["msg_key"], windows)
    return skew_safe_join(alerts, averages, ["msg_key", "start_ms"], "left").selectExpr(
        *LOG_POSITION,
        "msg_key",
        "voltage",
        "start_ms",
        "nvl(n_readings, 0) as n_readings",
        "average",
    )


def site_summary(readings: DataFrame, changelog: DataFrame) -> DataFrame:
    """Count readings, alerts and sensors per current site and hour, and find the lowest-voltage alerting sensor.

    Readings are pre-aggregated to one row per sensor and hour to avoid hot keys in the join.
    """
    per_sensor = readings.groupBy(
        "msg_key", period_start("msg_ts", HOUR_MS).alias("hour_start")
    ).agg(
        F.count("*").alias("n_readings"),
        F.count_if(is_low_voltage()).alias("n_alerts"),
        F.min("voltage").alias("lowest_voltage"),
    )
    has_alerts = F.col("n_alerts") > 0
    worst_candidate = F.when(
        has_alerts, F.struct("lowest_voltage", F.col("msg_key").alias("worst_key"))
    )
    return (
        with_current_site(per_sensor, changelog)
        .groupBy("site", "hour_start")
        .agg(
            F.sum("n_readings").alias("n_readings"),
            F.sum("n_alerts").alias("n_alerts"),
            F.count("*").alias("n_sensors"),
            F.count_if(has_alerts).alias("n_alerting_sensors"),
            F.min(worst_candidate).alias("worst"),
        )
        .select(
            "site",
            "hour_start",
            "n_readings",
            "n_alerts",
            "n_sensors",
            "n_alerting_sensors",
            "worst.*",
        )
    )


def throttle(alerts: DataFrame, last_emitted: DataFrame, cooldown_ms: int) -> DataFrame:
    """Rate-limit each sender's keyed alerts in offset order, so emitted alerts are at least ``cooldown_ms`` apart.

    A sender is a key within a partition. ``last_emitted`` holds ``last_ts`` for senders that have emitted before.
    Only a *candidate*, an alert with a later timestamp than all preceding ones, can be emitted. Candidate timestamps
    increase with offset, so the next alert to emit can be found by searching on timestamp.
    """
    if cooldown_ms <= 0:
        raise ValueError("The quiet period must be positive")
    cooldown_us = cooldown_ms * MICROS_PER_MS
    sender_groups = OrderedGroups.measure(alerts, _SENDER_KEY, ["msg_offset"])
    eligible = (
        skew_safe_join(alerts, last_emitted, _SENDER_KEY, "left")
        .withColumn("at_us", F.unix_micros("msg_ts"))
        .filter(
            F.col("last_ts").isNull()
            | (F.col("at_us") >= F.unix_micros("last_ts") + cooldown_us)
        )
        .select(*_SENDER_KEY, "msg_offset", "at_us", "msg_value")
    )
    if sender_groups.is_cut:
        eligible = materialize(eligible, "due-alerts")
        is_hot_key = sender_groups.in_cut_group()
        emitted = _throttle_by_scan(eligible.filter(~is_hot_key), cooldown_us)
        emitted = emitted.unionByName(
            _throttle_by_pointer_doubling(
                eligible.filter(is_hot_key), sender_groups, cooldown_us
            )
        )
    else:
        emitted = _throttle_by_scan(eligible, cooldown_us)
    return emitted.withColumn("msg_ts", F.timestamp_micros("at_us")).select(
        *alerts.columns
    )


def _throttle_by_scan(eligible: DataFrame, cooldown_us: int) -> DataFrame:
    """Throttle non-skewed senders by binary-searching their sorted candidates for each alert to emit."""

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_allowed_us = None
        for batch in batches:
            timestamps = batch["at_us"].to_numpy()
            is_first = batch["newest_before"].is_null().to_numpy(False)
            emitted_indices = []
            for index, end in pairwise(
                sorted({0, *np.flatnonzero(is_first).tolist(), len(batch)})
            ):
                next_allowed_us = (
                    timestamps[index] if is_first[index] else next_allowed_us
                )
                while (
                    index := bisect_left(timestamps, next_allowed_us, index, end)
                ) < end:
                    emitted_indices.append(index)
                    next_allowed_us = timestamps[index] + cooldown_us
            yield batch.drop_columns("newest_before").take(
                np.array(emitted_indices, np.int64)
            )

    preceding_rows = (
        Window.partitionBy(*_SENDER_KEY)
        .orderBy("msg_offset")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with_running_max = eligible.withColumn(
        "newest_before", F.max("at_us").over(preceding_rows)
    )
    candidates = with_running_max.filter(
        "newest_before is null or at_us > newest_before"
    )
    return candidates.sortWithinPartitions(*_SENDER_KEY, "msg_offset").mapInArrow(
        scan_partition, eligible.schema
    )


def _throttle_by_pointer_doubling(
    eligible: DataFrame, sender_groups: OrderedGroups, cooldown_us: int
) -> DataFrame:
    """Throttle hot senders with pointer doubling, which distributes the work across all tasks.

    Each candidate points to the one that would be emitted next. Every iteration doubles both the pointer distance and
    the resolved part of the chain, so a day of ten-minute cooldowns takes eight iterations and a live micro-batch none.
    """
    alert_key = [*_SENDER_KEY, "at_us"]
    time_ranges = eligible.groupBy(*_SENDER_KEY).agg(
        F.min_by("at_us", "msg_offset").alias("at_us"), F.max("at_us").alias("newest")
    )
    time_ranges = materialize(time_ranges, "alert-spans")
    n_iterations = (
        time_ranges.agg(F.expr(f"max((newest - at_us) div {cooldown_us})")).first()[0]
        or 0
    ).bit_length()

    def follow_pointers(origins: DataFrame, pointers: DataFrame) -> DataFrame:
        return (
            skew_safe_join(origins, pointers, alert_key)
            .withColumn("at_us", F.col("next_us"))
            .drop("next_us")
        )

    emitted, pointers = time_ranges.select(alert_key), None
    for _ in range(n_iterations):
        if pointers is None:
            pointers = _successors(eligible, sender_groups, cooldown_us)
        else:
            doubled = follow_pointers(
                pointers.selectExpr(
                    *_SENDER_KEY, "at_us as origin", "next_us as at_us"
                ),
                pointers,
            )
            pointers = doubled.selectExpr(
                *_SENDER_KEY, "origin as at_us", "at_us as next_us"
            )
        pointers = materialize(pointers, "alert-jumps")
        emitted = materialize(
            emitted.unionByName(follow_pointers(emitted, pointers)), "passed-alerts"
        )
    first_alert = F.min(F.struct("msg_offset", "msg_value")).alias("first")
    return (
        skew_safe_join(eligible, emitted, alert_key)
        .groupBy(alert_key)
        .agg(first_alert)
        .select(*alert_key, "first.*")
    )


def _successors(
    eligible: DataFrame, sender_groups: OrderedGroups, cooldown_us: int
) -> DataFrame:
    """Map each candidate's ``at_us`` to ``next_us``, that of the first candidate at least a cooldown later, if any.

    Candidate timestamps and cooldown end times are merged into one timeline and scanned in reverse order.
    """
    with_running_max = sender_groups.running(
        eligible, maxima={"newest": F.col("at_us")}
    )
    candidates = materialize(
        with_running_max.filter("at_us = newest")
        .select(*_SENDER_KEY, "at_us")
        .distinct(),
        "alert-records",
    )
    timeline = candidates.selectExpr(
        "*", f"stack(2, -at_us, 0, -at_us - {cooldown_us}, 1) as (backwards, is_end)"
    )
    timeline_groups = OrderedGroups.measure(
        timeline, _SENDER_KEY, ["backwards", "is_end"]
    )
    with_nearest = timeline_groups.running(
        timeline, maxima={"nearest": F.expr("if(is_end = 0, backwards, null)")}
    )
    return with_nearest.filter("is_end = 1 and nearest is not null").selectExpr(
        *_SENDER_KEY, "at_us", "-nearest as next_us"
    )
