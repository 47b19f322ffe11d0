"""Late-data analysis for streaming aggregations: emitted updates, dropped updates and lateness metrics.

See ``closing`` for the definition of stream time and the window closing rule.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlane.functions.time import SECOND_MS, floor_to
from sensorlane.operators.closing import NO_GRACE, ClosingRule
from sensorlane.operators.ordered import SLICE, OrderedGroups
from sensorlane.operators.windows import FIVE_MINUTES, HoppingWindows
from sensorlane.schemas import LOG_POSITION
from sensorlane.sources.workspace import materialize

CANDIDATE_GRACES_S = (0, 30, 60, 300, 900, 3600)


def with_stream_time(readings: DataFrame) -> DataFrame:
    """Add ``stream_ms``, the stream time at each keyed reading in epoch milliseconds."""
    partitions = OrderedGroups.measure(readings, ["partition_no"], ["msg_offset"])
    return partitions.running(
        readings, maxima={"stream_ms": F.unix_millis("msg_ts")}
    ).drop(SLICE)


def compute_average_updates(
    readings: DataFrame, watermarks: DataFrame, rule: ClosingRule = NO_GRACE
) -> DataFrame:
    """Return every running-average update: one row per keyed reading and window that accepts it."""
    groups = OrderedGroups.measure(
        readings, ["msg_key", "partition_no"], ["msg_offset"], small_tasks=True
    )
    slice_keys = groups.slice_keys
    windows = rule.windows
    spans = groups.sliced(rule.accepted_spans(readings, watermarks)).selectExpr(
        *slice_keys,
        "msg_offset",
        "first_start",
        "last_start",
        "1L as n_readings",
        "temperature as temperature_sum",
    )
    sum_cols = {name: F.col(name) for name in ("n_readings", "temperature_sum")}
    if groups.is_cut:
        # Seed each slice with the window totals of earlier slices, as rows with a null offset so they sort first.
        # Joining the totals afterwards would shuffle every update.
        prefix_sums = groups.before_slices(
            windows.expand(spans), sum_cols, {}, within=["start_ms"]
        )
        seed_exprs = (
            "null",
            "start_ms",
            "start_ms",
            *(f"_before_{name}" for name in sum_cols),
        )
        spans = spans.union(prefix_sums.selectExpr(*slice_keys, *seed_exprs))
    # Shuffle and sort each reading once, before exploding. The per-window rows are then already nearly sorted.
    exploded = windows.expand(groups.in_order(spans, slice_keys))
    updates = groups.running_in_slices(exploded, sum_cols, {}, within=["start_ms"])
    return updates.filter("msg_offset is not null").select(
        "partition_no",
        "msg_offset",
        "start_ms",
        windows.end_ms(),
        "msg_key",
        "n_readings",
        (F.col("temperature_sum") / F.col("n_readings")).alias("average"),
    )


def audit_late_drops(
    stream_time_df: DataFrame, windows: HoppingWindows = FIVE_MINUTES
) -> DataFrame:
    """Report each key's maximum lateness and the window updates and readings dropped with no grace period."""
    first_open = F.greatest(
        "first_start", windows.first_ending_after(F.col("stream_ms"))
    )
    per_reading = (
        windows.with_span(stream_time_df)
        .withColumn("first_open", first_open)
        .select(
            "msg_key",
            (windows.span_length() - windows.span_length("first_open")).alias(
                "dropped"
            ),
            windows.span_length("first_open").alias("kept"),
            (F.col("stream_ms") - F.unix_millis("msg_ts")).alias("lateness_ms"),
        )
    )
    return per_reading.groupBy("msg_key").agg(
        F.count("*").alias("n_readings"),
        F.sum("dropped").alias("n_dropped_updates"),
        F.expr("count_if(dropped > 0 and kept > 0)").alias("n_partly_dropped"),
        F.expr("count_if(dropped > 0 and kept = 0)").alias("n_fully_dropped"),
        F.max("lateness_ms").alias("max_lateness_ms"),
    )


def with_lead(messages: DataFrame) -> DataFrame:
    """Add ``lead_ms``: a message's timestamp minus the upper median of the three preceding and three following."""
    shifts = {f"_at_{shift + 3}": ("_at", shift) for shift in (-3, -2, -1, 1, 2, 3)}
    partitions = OrderedGroups.measure(messages, ["partition_no"], ["msg_offset"])
    with_neighbours = partitions.neighbours(
        messages.withColumn("_at", F.unix_millis("msg_ts")), **shifts
    )
    neighbour_times = F.sort_array(F.array(*shifts), asc=False)
    n_neighbours = sum(F.col(name).isNotNull().cast("int") for name in shifts)
    lead_ms = F.col("_at") - F.get(
        neighbour_times, ((n_neighbours - 1) / 2).cast("int")
    )
    return with_neighbours.select(
        *messages.columns, F.coalesce(lead_ms, F.lit(0)).alias("lead_ms")
    )


def attribute_late_drops(
    dropped_updates: DataFrame, messages: DataFrame, tolerance_ms: int = 60 * SECOND_MS
) -> DataFrame:
    """Attribute ``dropped_updates`` to the keys whose messages closed the windows, with counts and maximum lead.

    ``clock_ahead`` flags clock skew: one of those messages led its log neighbours by more than ``tolerance_ms``.
    """
    per_window = dropped_updates.groupBy(
        "partition_no", F.col("closed_at").alias("msg_offset"), "start_ms"
    ).count()
    return (
        with_lead(messages)
        .join(materialize(per_window, "closed-early"), list(LOG_POSITION))
        .groupBy("msg_key")
        .agg(
            F.count("*").alias("n_windows_closed"),
            F.sum("count").alias("n_dropped_updates"),
            F.min("msg_ts").alias("first_ts"),
            F.max("msg_ts").alias("last_ts"),
            F.max("lead_ms").alias("lead_ms"),
        )
        .withColumn("clock_ahead", F.col("lead_ms") > tolerance_ms)
    )


def evaluate_grace_periods(
    stream_time_df: DataFrame,
    grace_periods_s: Sequence[int] = CANDIDATE_GRACES_S,
    windows: HoppingWindows = FIVE_MINUTES,
) -> DataFrame:
    """Count dropped updates and windows that lose some or all updates for each grace period, in a single pass."""
    # Stream time is only compared with window ends plus grace periods, so it can be bucketed by their GCD.
    bucket_ms = math.gcd(
        windows.size_ms,
        windows.advance_ms,
        *(grace * SECOND_MS for grace in grace_periods_s),
    )
    per_span = (
        windows.with_span(stream_time_df)
        .groupBy(
            "msg_key",
            "first_start",
            "last_start",
            floor_to(F.col("stream_ms"), bucket_ms).alias("stream_ms"),
        )
        .agg(F.count("*").alias("n"))
    )
    per_window = (
        windows.expand(per_span.repartition("msg_key"))
        .withColumn("overdue_s", (F.col("stream_ms") - windows.end_ms()) / SECOND_MS)
        .groupBy("msg_key", "start_ms")
        .agg(
            F.sum("n").alias("n_updates"),
            F.min("overdue_s").alias("least_overdue_s"),
            F.max("overdue_s").alias("most_overdue_s"),
            *(
                F.expr(f"sum(if(overdue_s >= {grace}, n, 0))").alias(f"dropped_{grace}")
                for grace in grace_periods_s
            ),
        )
    )
    per_grace = (
        F.struct(
            F.lit(grace).alias("grace_s"),
            F.coalesce(F.sum("n_updates"), F.lit(0)).alias("n_updates"),
            F.coalesce(F.sum(f"dropped_{grace}"), F.lit(0)).alias("n_dropped"),
            F.count_if(F.col("most_overdue_s") >= grace).alias("n_windows_hit"),
            F.count_if(F.col("least_overdue_s") >= grace).alias("n_windows_lost"),
        )
        for grace in grace_periods_s
    )
    return per_window.agg(F.array(*per_grace).alias("graces")).select(
        F.inline("graces")
    )


def lateness_quantiles(stream_time_df: DataFrame, accuracy: int = 4000) -> DataFrame:
    """Compute per-partition quantiles of lateness relative to stream time, with a rank error of ``1 / accuracy``."""
    lateness = F.col("stream_ms") - F.unix_millis("msg_ts")
    summary = stream_time_df.groupBy("partition_no").agg(
        F.count("*").alias("n_readings"),
        F.percentile_approx(lateness, [0.5, 0.95, 0.99], accuracy).alias("at"),
        F.max(lateness).alias("max_ms"),
    )
    return summary.selectExpr(
        "partition_no",
        "n_readings",
        "at[0] p50_ms",
        "at[1] p95_ms",
        "at[2] p99_ms",
        "max_ms",
    )


def corrections(stored_averages: DataFrame, complete_averages: DataFrame) -> DataFrame:
    """Return upserts, with old and new values, for windows that are missing or undercounted in ``stored_averages``."""
    window_keys = ["msg_key", "start_ms", "end_ms"]
    old = stored_averages.selectExpr(
        *window_keys, "n_readings as old_count", "average as old_average"
    )
    new = complete_averages.selectExpr(
        *window_keys, "n_readings as new_count", "average as new_average"
    )
    return (
        new.join(old, window_keys, "left")
        .filter("new_count > coalesce(old_count, 0)")
        .withColumn(
            "action", F.when(F.col("old_count").isNull(), "insert").otherwise("update")
        )
        .select(
            *window_keys,
            "action",
            "old_count",
            "old_average",
            "new_count",
            "new_average",
        )
    )
