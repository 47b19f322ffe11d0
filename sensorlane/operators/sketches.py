"""Mergeable, bounded-size sketches for approximate distinct counts and frequent keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlane.functions.time import DAY_MS, HOUR_MS, period_start
from sensorlane.functions.values import is_low_voltage
from sensorlane.operators.windows import FIVE_MINUTES, HoppingWindows

# A HyperLogLog sketch of 2^14 registers takes 16 KB at most and has a standard error of 0.8%.
SKETCH_BITS = 14


def id_sketch(sensor_id: Column) -> Column:
    """Aggregate non-null ids into an HLL sketch. Ids are hashed first because sketches ignore empty strings."""
    return F.hll_sketch_agg(
        F.when(sensor_id.isNotNull(), F.xxhash64(sensor_id)), SKETCH_BITS
    )


def hourly_sensor_sketches(submissions: DataFrame) -> DataFrame:
    """Build one ``sketch`` of the reporting sensors per UTC hour."""
    return (
        submissions.filter("sensor_id is not null")
        .groupBy(period_start("sent_at", HOUR_MS).alias("hour_start"))
        .agg(id_sketch(F.col("sensor_id")).alias("sketch"))
    )


def sensor_counts(hourly_sketches: DataFrame) -> DataFrame:
    """Estimate distinct sensors per hour, per day and overall by merging the hourly sketches."""
    return (
        hourly_sketches.withColumn("day_start", period_start("hour_start", DAY_MS))
        .rollup("day_start", "hour_start")
        .agg(
            F.expr(
                "array('hour', 'day', 'all')[grouping(hour_start) + grouping(day_start)]"
            ).alias("grain"),
            F.coalesce("hour_start", F.min("day_start")).alias("period_start"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("n_sensors"),
        )
        .select("grain", "period_start", "n_sensors")
    )


def window_activity(
    readings: DataFrame, windows: HoppingWindows = FIVE_MINUTES
) -> DataFrame:
    """Return partial window aggregates of keyed readings: a count and sketches of all keys and low-voltage keys."""
    key = F.col("msg_key")
    per_span = (
        windows.with_span(readings)
        .groupBy("first_start", "last_start")
        .agg(
            F.count("*").alias("n_readings"),
            id_sketch(key).alias("sensors"),
            id_sketch(F.when(is_low_voltage(), key)).alias("low_sensors"),
        )
    )
    return windows.expand(per_span).select(
        "start_ms", windows.end_ms(), "n_readings", "sensors", "low_sensors"
    )


def merge_activity(activity: DataFrame) -> DataFrame:
    """Merge partial aggregates into one row per window, with the merged sketches and their estimates."""
    sensor_sketch = F.hll_union_agg("sensors")
    low_voltage_sketch = F.hll_union_agg("low_sensors")
    return activity.groupBy("start_ms", "end_ms").agg(
        F.sum("n_readings").alias("n_readings"),
        F.hll_sketch_estimate(sensor_sketch).alias("n_sensors"),
        F.hll_sketch_estimate(low_voltage_sketch).alias("n_low_sensors"),
        sensor_sketch.alias("sensors"),
        low_voltage_sketch.alias("low_sensors"),
    )


def count_frequent_keys(
    summary: DataFrame, messages: DataFrame, capacity: int
) -> DataFrame:
    """Add keyed messages to a Misra-Gries summary of at most ``capacity`` keys per partition.

    The summary has ``partition_no``, ``msg_key`` and ``n``; the row with a null key holds the partition's total.
    Counts are summed exactly, then the (capacity + 1)-th largest is subtracted from each key's count (Agarwal et
    al., "Mergeable Summaries", 2012). It never overestimates, and underestimates by at most total / (capacity + 1).
    """
    increments = messages.selectExpr(
        "partition_no", "explode(array(msg_key, null)) as msg_key", "1L as n"
    )
    merged = (
        increments.union(summary)
        .groupBy("partition_no", "msg_key")
        .agg(F.sum("n").alias("n"))
    )
    # The total row ranks first. Each task keeps only its top-ranked rows before the shuffle.
    rank_window = Window.partitionBy("partition_no").orderBy(
        F.desc("n"), F.asc_nulls_first("msg_key")
    )
    top_keys = merged.withColumn("place", F.row_number().over(rank_window)).filter(
        F.col("place") <= capacity + 2
    )
    cutoff_count = F.max(
        F.when(F.col("place") == capacity + 2, F.col("n")).otherwise(0)
    )
    decrement = F.when(F.col("msg_key").isNull(), 0).otherwise(
        cutoff_count.over(Window.partitionBy("partition_no"))
    )
    return top_keys.select(
        "partition_no", "msg_key", (F.col("n") - decrement).alias("n")
    ).filter("n > 0")


def frequent_keys(summary: DataFrame, min_share: float) -> DataFrame:
    """Return the keys in a summary whose estimated count is at least ``min_share`` of their partition's total."""
    return (
        summary.withColumn(
            "n_total", F.max("n").over(Window.partitionBy("partition_no"))
        )
        .filter(
            F.col("msg_key").isNotNull() & (F.col("n") >= F.col("n_total") * min_share)
        )
        .withColumnRenamed("n", "n_messages")
    )
