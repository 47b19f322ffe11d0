"""Sensor id allowlists: loading text files into the id stream and reconciling them with the fleet."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlane.functions.text import lines, loose_id
from sensorlane.functions.time import SECOND_MS, plus_ms
from sensorlane.operators.changelog import get_current_snapshot, rekey_by_value
from sensorlane.operators.codec import drop_null_keys
from sensorlane.operators.skew import skew_safe_join


def get_listed_keys(raw_ids: DataFrame) -> DataFrame:
    """Return the distinct ids of an unkeyed id stream as ``msg_key``."""
    return drop_null_keys(rekey_by_value(raw_ids)).select("msg_key").distinct()


def explode_file_lines(files: DataFrame) -> DataFrame:
    """Explode file contents into one row per ``line``, with a 1-based ``line_no``."""
    exploded = files.select(
        "file_id",
        "uploaded_at",
        F.posexplode(lines("file_text")).alias("index", "line"),
    )
    return exploded.selectExpr(
        "file_id", "uploaded_at", "line", "index + 1L as line_no"
    )


def lines_to_messages(numbered_lines: DataFrame) -> DataFrame:
    """Convert each line to an unkeyed message with no offset, keeping ``file_id`` and ``line_no``."""
    return numbered_lines.selectExpr(
        "uploaded_at as msg_ts",
        "cast(null as string) as msg_key",
        "line as msg_value",
        "file_id",
        "line_no",
    )


def reconcile(files: DataFrame, changelog: DataFrame) -> DataFrame:
    """Return the adds and deletes that sync the allowlist table with the latest upload of each file name."""
    latest_files = files.groupBy("file_name").agg(
        F.max_by("file_text", F.struct("uploaded_at", "file_id")).alias("text")
    )
    desired_ids = (
        latest_files.select(
            F.explode(F.array_distinct(lines("text"))).alias("sensor_id")
        )
        .filter("sensor_id <> ''")
        .groupBy("sensor_id")
        .agg(F.count("*").alias("n_files"))
    )
    current_ids = get_current_snapshot(changelog).selectExpr(
        "msg_key as sensor_id", "site as old_site"
    )
    return (
        desired_ids.join(current_ids, "sensor_id", "full")
        .filter("n_files is null or old_site is null")
        .selectExpr(
            "sensor_id",
            "if(old_site is null, 'add', 'delete') as action",
            "old_site",
            "nvl(n_files, 0) as n_files",
        )
    )


def to_changelog_messages(actions: DataFrame) -> DataFrame:
    """Convert the output of ``reconcile`` to changelog messages with the current timestamp and no offsets."""
    return actions.selectExpr(
        "current_timestamp() as msg_ts",
        "sensor_id as msg_key",
        "if(action = 'add', sensor_id, null) as msg_value",
    )


def find_unknown_senders(readings: DataFrame, raw_ids: DataFrame) -> DataFrame:
    """Return sender keys missing from the allowlist, each with any near-matching id that suggests a typo."""
    allowlist = get_listed_keys(raw_ids)
    senders = (
        drop_null_keys(readings)
        .groupBy("msg_key")
        .agg(
            F.count("*").alias("n_readings"),
            F.min("msg_ts").alias("first_ts"),
            F.max("msg_ts").alias("last_ts"),
        )
    )
    unknown_senders = senders.join(allowlist, "msg_key", "left_anti").withColumn(
        "loose_id", loose_id("msg_key")
    )
    near_matches = allowlist.groupBy(loose_id("msg_key").alias("loose_id")).agg(
        F.min("msg_key").alias("near_match")
    )
    return skew_safe_join(unknown_senders, near_matches, "loose_id", "left").drop(
        "loose_id"
    )


def find_silent_sensors(
    readings: DataFrame, changelog: DataFrame, timeout_ms: int = 900 * SECOND_MS
) -> DataFrame:
    """Return allowlisted sensors with no readings at all, or none within ``timeout_ms`` of the fleet's latest."""
    last_seen = (
        drop_null_keys(readings)
        .groupBy("msg_key")
        .agg(F.max("msg_ts").alias("last_ts"))
    )
    cutoff_ts = last_seen.agg(plus_ms(F.max("last_ts"), -timeout_ms)).scalar()
    status = F.when(F.col("last_ts").isNull(), "never_seen").when(
        F.col("last_ts") < cutoff_ts, "silent"
    )
    return (
        get_current_snapshot(changelog)
        .join(last_seen, "msg_key", "left")
        .select("msg_key", "site", status.alias("status"), "last_ts")
        .filter("status is not null")
    )
