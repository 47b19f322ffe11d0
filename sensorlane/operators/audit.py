"""Reconcile a published stream of window averages against its source readings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlane.functions.values import is_finite
from sensorlane.operators import codec
from sensorlane.operators.ordered import OrderedGroups
from sensorlane.operators.skew import skew_safe_join
from sensorlane.operators.windows import (
    FIVE_MINUTES,
    HoppingWindows,
    sum_spans_by_window,
    to_averages,
)
from sensorlane.sources.workspace import materialize

# Relative tolerance (absolute for magnitudes below 1), since floating-point averages depend on summation order.
TOLERANCE = 1e-9

_WINDOW_KEY = ["msg_key", "start_ms", "end_ms"]


def audit_averages(
    spans: DataFrame, messages: DataFrame, windows: HoppingWindows = FIVE_MINUTES
) -> DataFrame:
    """Return the windows whose latest average in ``messages`` differs from the expected one, with a ``status``.

    Expected averages come from the accepted readings in ``spans``. Running averages, which distinguish ``stale`` from
    ``wrong``, are computed only for mismatched windows.
    """
    expected = to_averages(
        sum_spans_by_window(spans, ["msg_key"], windows)
    ).withColumnRenamed("average", "expected_average")
    joined = expected.join(get_latest_published_averages(messages), _WINDOW_KEY, "full")
    findings = materialize(
        joined.filter(~_is_close("expected_average", "published_average")),
        "audit-findings",
    )
    mismatches = findings.filter(
        "n_readings is not null and published_offset is not null"
    )
    status = (
        F.when(F.isnull("published_offset"), "missing")
        .when(F.isnull("n_readings"), "unexpected")
        .when(F.col("was_right"), "stale")
        .otherwise("wrong")
    )
    return findings.join(
        _find_stale_averages(spans, mismatches, windows), _WINDOW_KEY, "left"
    ).select(
        *_WINDOW_KEY,
        status.alias("status"),
        F.coalesce("n_readings", F.lit(0)).alias("n_readings"),
        *("expected_average", "published_average", "published_offset"),
    )


def get_latest_published_averages(messages: DataFrame) -> DataFrame:
    """Return ``published_average`` from the valid message with the highest ``published_offset`` per key and window."""
    valid_messages = codec.decode_averages(
        codec.drop_null_keys(messages).filter("msg_value is not null")
    ).filter("reason is null")
    latest = F.max(F.struct("msg_offset", "partition_no", "average")).alias("last")
    published_cols = (
        "last.average as published_average",
        "last.msg_offset as published_offset",
    )
    return (
        valid_messages.groupBy(_WINDOW_KEY)
        .agg(latest)
        .selectExpr(*_WINDOW_KEY, *published_cols)
    )


def _is_close(left: str, right: str) -> Column:
    """Check whether two columns match within ``TOLERANCE``. Never null; NaN and each infinity match only themselves."""
    within_tolerance = F.abs(F.col(left) - F.col(right)) <= TOLERANCE * F.greatest(
        F.lit(1.0), F.abs(left), F.abs(right)
    )
    return F.when(is_finite(left) & is_finite(right), within_tolerance).otherwise(
        F.col(left).eqNullSafe(F.col(right))
    )


def _find_stale_averages(
    spans: DataFrame, mismatches: DataFrame, windows: HoppingWindows
) -> DataFrame:
    """Return the ``mismatches`` whose published average matches an earlier running average, flagged ``was_right``."""
    updates = skew_safe_join(
        windows.expand(spans),
        mismatches.select(*_WINDOW_KEY, "published_average"),
        ["msg_key", "start_ms"],
    )
    updates = materialize(updates, "disputed-updates")
    window_groups = OrderedGroups.measure(
        updates, ["msg_key", "start_ms"], ["msg_offset", "partition_no"]
    )
    running_averages = to_averages(
        window_groups.running(
            updates, {"n_readings": F.lit(1), "temperature_sum": F.col("temperature")}
        )
    )
    matches = running_averages.filter(_is_close("average", "published_average"))
    return matches.select(*_WINDOW_KEY, F.lit(True).alias("was_right")).distinct()
