"""Hopping windows and windowed temperature sums and averages.

A reading belongs to several windows, five by default. Exploding it before the shuffle would multiply the shuffle
size by that factor. Instead, each reading is tagged with the *span* of its windows, ``first_start`` to
``last_start``. Readings are pre-aggregated by key and span, and only these partial sums are exploded, in the final
stage. Late-data rules use the same representation: they increase ``first_start``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlane.functions.time import SECOND_MS, floor_to
from sensorlane.functions.values import is_finite

_MAX_MSG_TS_EXPR = "max(msg_ts) as msg_ts"


@dataclass(frozen=True)
class HoppingWindows:
    """Windows ``[start, start + size)`` that start at every multiple of ``advance_ms`` since the epoch."""

    size_ms: int = 300 * SECOND_MS
    advance_ms: int = 60 * SECOND_MS

    def __post_init__(self):
        if not 0 < self.advance_ms <= self.size_ms:
            raise ValueError(
                "The advance must be positive and no longer than the window"
            )

    def first_ending_after(self, epoch_ms: Column) -> Column:
        """Return the start of the earliest window that ends strictly after ``epoch_ms``."""
        return F.greatest(
            floor_to(epoch_ms - self.size_ms, self.advance_ms) + self.advance_ms,
            F.lit(0),
        )

    def with_span(self, df: DataFrame, time_col: str = "msg_ts") -> DataFrame:
        """Add the start times of the first and last windows that contain each row's timestamp."""
        epoch_ms = F.unix_millis(time_col)
        return df.withColumns(
            {
                "first_start": self.first_ending_after(epoch_ms),
                "last_start": floor_to(epoch_ms, self.advance_ms),
            }
        )

    def span_length(self, first_start: str = "first_start") -> Column:
        """Return the number of windows from ``first_start`` to ``last_start``, inclusive."""
        return F.expr(
            f"greatest((last_start - {first_start}) div {self.advance_ms} + 1, 0)"
        )

    def expand(self, spans: DataFrame) -> DataFrame:
        """Explode each span into one row per window, identified by ``start_ms``."""
        starts = F.sequence(
            "first_start", "last_start", F.lit(self.advance_ms).cast("bigint")
        )
        non_empty_spans = spans.filter("first_start <= last_start")
        return non_empty_spans.withColumn("start_ms", F.explode(starts)).drop(
            "first_start", "last_start"
        )

    def end_ms(self) -> Column:
        return (F.col("start_ms") + self.size_ms).alias("end_ms")


FIVE_MINUTES = HoppingWindows()


def sum_spans_by_window(
    spans: DataFrame, keys: Sequence[str], windows: HoppingWindows = FIVE_MINUTES
) -> DataFrame:
    """Compute ``temperature_sum`` and ``n_readings`` per key and window from readings tagged with their span.

    Pre-aggregation reduces a hot key to one row per span, so repartitioning by key is safe from skew.
    """
    per_span = spans.groupBy(*keys, "first_start", "last_start").agg(
        F.sum("temperature").alias("temperature_sum"), F.count("*").alias("n_readings")
    )
    return (
        windows.expand(per_span.repartition(*keys))
        .groupBy(*keys, "start_ms")
        .agg(
            F.sum("temperature_sum").alias("temperature_sum"),
            F.sum("n_readings").alias("n_readings"),
        )
        .select(*keys, "start_ms", windows.end_ms(), "temperature_sum", "n_readings")
    )


def sums_per_span(spans: DataFrame) -> DataFrame:
    """Compute the temperature sum, reading count and latest timestamp per key and non-empty span."""
    return (
        spans.filter("first_start <= last_start")
        .groupBy("msg_key", "first_start", "last_start")
        .agg(
            F.sum("temperature").alias("temperature_sum"),
            F.count("*").alias("n_readings"),
            F.expr(_MAX_MSG_TS_EXPR),
        )
    )


def window_totals(
    per_span: DataFrame,
    windows: HoppingWindows = FIVE_MINUTES,
    retention_ms: int | None = None,
) -> DataFrame:
    """Aggregate ``sums_per_span`` output per key and window. When streaming, Spark's state store holds the totals.

    If ``retention_ms`` is set, a watermark evicts state and drops late data for windows that ended at least that
    long before the start of the latest window.
    """
    # Repartition by key so that each window reaches the state store as one row instead of one per span.
    expanded = windows.expand(per_span.repartition("msg_key")).withColumn(
        "end", F.timestamp_millis(windows.end_ms())
    )
    if retention_ms is not None:
        expanded = expanded.withWatermark(
            "end", f"{windows.size_ms + retention_ms} milliseconds"
        )
    return (
        expanded.groupBy("msg_key", "end")
        .agg(
            *(F.sum(name).alias(name) for name in ("temperature_sum", "n_readings")),
            F.expr(_MAX_MSG_TS_EXPR),
        )
        .withColumns(
            {
                "start_ms": F.unix_millis("end") - windows.size_ms,
                "end_ms": F.unix_millis("end"),
            }
        )
        .drop("end")
    )


def count_windows(
    updates: DataFrame, windows: HoppingWindows = FIVE_MINUTES
) -> DataFrame:
    """Compute the exact ``count`` of distinct ``start_ms`` values per key.

    Each window is one bit in a bitmap of 64 consecutive windows, so the aggregations hold one row per key and bitmap.
    """
    window_index = f"(start_ms div {windows.advance_ms})"
    return (
        updates.groupBy(
            "msg_key",
            F.expr(f"shiftright({window_index}, 6)"),
            F.col("start_ms") % windows.advance_ms,
        )
        .agg(F.expr(f"bit_or(shiftleft(1L, int(nvl({window_index} & 63, 0)))) as seen"))
        .groupBy("msg_key")
        .agg(F.sum(F.bit_count("seen")).alias("count"))
    )


def window_sums(
    readings: DataFrame, keys: Sequence[str], windows: HoppingWindows = FIVE_MINUTES
) -> DataFrame:
    """Compute sums and counts per key and window, including all late readings."""
    return sum_spans_by_window(windows.with_span(readings), keys, windows)


def to_averages(sums: DataFrame) -> DataFrame:
    """Replace ``temperature_sum`` with the ``average``."""
    return sums.withColumn(
        "average", F.col("temperature_sum") / F.col("n_readings")
    ).drop("temperature_sum")


def window_averages(
    readings: DataFrame, keys: Sequence[str], windows: HoppingWindows = FIVE_MINUTES
) -> DataFrame:
    """Compute the count and mean temperature per key and window, including all late readings."""
    return to_averages(window_sums(readings, keys, windows))


def group_averages(
    readings: DataFrame, group_col: str, windows: HoppingWindows = FIVE_MINUTES
) -> DataFrame:
    """Compute the distinct key count, reading count and mean of all readings per ``group_col`` and window."""
    per_sensor = window_sums(readings, [group_col, "msg_key"], windows)
    return to_averages(
        per_sensor.groupBy(group_col, "start_ms", "end_ms").agg(
            F.count("*").alias("n_sensors"),
            F.sum("n_readings").alias("n_readings"),
            F.sum("temperature_sum").alias("temperature_sum"),
        )
    )


def rank_hottest_keys(averages: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` keys with the highest finite average in each window, breaking ties by key.

    Averages are compared at six decimal places so that floating-point summation order does not affect the ranking.
    Spark keeps only ``top_n`` rows per window in each task before the shuffle.
    """
    rank_window = Window.partitionBy("start_ms").orderBy(F.desc("rounded"), "msg_key")
    return (
        averages.filter(is_finite("average"))
        .withColumn("rounded", F.round("average", 6))
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .select("start_ms", "place", "msg_key", "average", "n_readings")
    )
