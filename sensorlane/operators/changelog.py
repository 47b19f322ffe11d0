"""Snapshots, history tables and lookup joins for keyed changelogs.

Each changelog message upserts its key, a null value is a tombstone that deletes the key, and messages with a null
key are ignored. In the sensor allowlist, the value is the sensor's site.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlane.functions.time import DAY_MS, plus_ms
from sensorlane.operators.codec import drop_null_keys
from sensorlane.operators.ordered import OrderedGroups
from sensorlane.operators.skew import skew_safe_join


def rekey_by_value(messages: DataFrame) -> DataFrame:
    """Use each message's value as its key, converting a list of ids into a changelog."""
    return messages.withColumn("msg_key", F.col("msg_value"))


def get_current_snapshot(changelog: DataFrame) -> DataFrame:
    """Return ``site``, ``msg_offset`` and ``msg_ts`` of the highest-offset change per key, excluding deleted keys."""
    change = F.struct("msg_offset", "msg_ts", F.col("msg_value").alias("site"))
    latest = (
        drop_null_keys(changelog).groupBy("msg_key").agg(F.max(change).alias("last"))
    )
    return latest.select(
        "msg_key", "last.site", "last.msg_offset", "last.msg_ts"
    ).filter("site is not null")


def with_current_site(
    df: DataFrame, changelog: DataFrame, join_key: str = "msg_key", how: str = "inner"
) -> DataFrame:
    """Add the current ``site`` for each row's ``join_key``. Unmatched rows are dropped, or kept if ``how="left"``."""
    return skew_safe_join(
        df,
        get_current_snapshot(changelog).select(
            F.col("msg_key").alias(join_key), "site"
        ),
        join_key,
        how,
    )


def with_allowed_flag(df: DataFrame, allowlist: DataFrame) -> DataFrame:
    """Add a non-null ``allowed`` flag for whether ``msg_key`` is in ``allowlist``, which must have one row per key."""
    flagged = skew_safe_join(
        df, allowlist.select("msg_key", F.lit(True).alias("allowed")), "msg_key", "left"
    )
    return flagged.withColumn("allowed", F.col("allowed").isNotNull())


def with_site_as_of(readings: DataFrame, changelog: DataFrame) -> DataFrame:
    """As-of join keyed readings to the changelog, adding the ``change_offset`` and ``site`` in effect at the time.

    Changes and readings are unioned into one timeline per key, with changes first on timestamp ties, and the latest
    change is forward-filled onto each reading. This avoids generating reading-change pairs.
    """
    change = F.struct("msg_ts", "msg_offset", "msg_value").alias("change")
    change_events = drop_null_keys(changelog).select(
        "msg_key", "msg_ts", "msg_offset", F.lit(0).alias("is_reading"), change
    )
    timeline = readings.withColumn("is_reading", F.lit(1)).unionByName(
        change_events, allowMissingColumns=True
    )
    sensor_groups = OrderedGroups.measure(
        timeline, ["msg_key"], ["msg_ts", "is_reading", "msg_offset"]
    )
    return (
        sensor_groups.running(timeline, maxima={"in_force": F.col("change")})
        .filter("is_reading = 1")
        .selectExpr(
            *readings.columns,
            "in_force.msg_offset as change_offset",
            "in_force.msg_value as site",
        )
    )


def build_validity_history(changelog: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each key's ``site`` over ``[valid_from, valid_to)`` intervals.

    ``valid_to`` is null for the current row.
    """
    sensor_groups = OrderedGroups.measure(
        drop_null_keys(changelog), ["msg_key"], ["msg_ts"]
    )
    deduplicated = (
        drop_null_keys(changelog)
        .groupBy("msg_key", "msg_ts")
        .agg(F.max_by("msg_value", "msg_offset").alias("site"))
    )
    site_changes = sensor_groups.neighbours(
        deduplicated, site_before=("site", -1)
    ).filter("not site <=> site_before")
    return (
        sensor_groups.neighbours(site_changes, valid_to=("msg_ts", 1))
        .filter("site is not null")
        .selectExpr("msg_key", "msg_ts as valid_from", "valid_to", "site")
    )


def compact(changelog: DataFrame, retention_ms: int = DAY_MS) -> DataFrame:
    """Compact a changelog while preserving its current snapshot.

    All changes from the first offset within ``retention_ms`` of the latest timestamp onward are retained, including
    tombstones, so slightly lagging consumers miss nothing. Earlier changes are retained only if still current.
    """
    retention_cutoff = changelog.agg(plus_ms(F.max("msg_ts"), -retention_ms)).scalar()
    tail_start_offset = (
        changelog.filter(F.col("msg_ts") > retention_cutoff)
        .agg(F.min("msg_offset"))
        .first()[0]
    )
    in_tail = (
        F.lit(False)
        if tail_start_offset is None
        else F.col("msg_offset") >= tail_start_offset
    )
    compacted = (
        get_current_snapshot(changelog)
        .filter(~in_tail)
        .withColumnRenamed("site", "msg_value")
    )
    return (
        drop_null_keys(changelog)
        .filter(in_tail)
        .select("msg_offset", "msg_ts", "msg_key", "msg_value")
        .unionByName(compacted)
    )
