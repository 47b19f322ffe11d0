"""Sessionization of each key's readings by inactivity gap."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorlane.functions.time import period_start, plus_ms


def build_partial_sessions(readings: DataFrame, gap_ms: int) -> DataFrame:
    """Pre-aggregate keyed readings per key and ``gap_ms`` time bucket; such readings always share a session."""
    return (
        readings.groupBy("msg_key", period_start("msg_ts", gap_ms).alias("period"))
        .agg(
            F.min("msg_ts").alias("first_ts"),
            F.max("msg_ts").alias("last_ts"),
            F.count("*").alias("n_readings"),
        )
        .drop("period")
    )


def merge_sessions(partials: DataFrame, gap_ms: int) -> DataFrame:
    """Merge each key's partial and existing sessions that overlap or are at most ``gap_ms`` apart.

    Even a hot key has at most one partial session per ``gap_ms`` of history, so a plain window is safe from skew.
    """
    key_window = Window.partitionBy("msg_key").orderBy("first_ts")
    prev_end = F.max("last_ts").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        partials.withColumn(
            "starts_session",
            F.when(F.col("first_ts") <= plus_ms(prev_end, gap_ms), 0).otherwise(1),
        )
        .withColumn("session_no", F.sum("starts_session").over(key_window))
        .groupBy("msg_key", "session_no")
        .agg(
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            F.sum("n_readings").alias("n_readings"),
        )
        .drop("session_no")
    )


def diff_sessions(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return new and changed sessions, plus tombstones (null count) for ``old`` sessions merged into others."""
    previous = old.selectExpr(
        "msg_key", "first_ts", "struct(last_ts, n_readings, timed_out) as was"
    )
    return (
        new.join(previous, ["msg_key", "first_ts"], "full")
        .filter("not (n_readings <=> was.n_readings and timed_out <=> was.timed_out)")
        .selectExpr(
            "msg_key",
            "first_ts",
            "nvl(last_ts, was.last_ts) as last_ts",
            "n_readings",
            "timed_out",
        )
    )
