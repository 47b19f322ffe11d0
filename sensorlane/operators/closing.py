"""Window closing and late-reading handling for streaming aggregations.

*Stream time* at a reading is the maximum ``msg_ts`` in its partition up to its offset. A window stops accepting
readings once stream time reaches its end plus the grace period. Unlike Spark's watermark, which is global and
advances between micro-batches, this rule applies per partition and per reading, so a replay matches a live run exactly.

The log does not need to be sorted. A partition closes one window per advance interval of stream time, and an
aggregation finds the offsets at which that happens: the partition watermarks, or *marks*. Each reading's offset is
then compared only with the watermarks of its own windows. There is one watermark per partition and advance
interval, regardless of the number of readings.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlane.functions.time import floor_to
from sensorlane.operators.skew import skew_safe_join
from sensorlane.operators.windows import FIVE_MINUTES, HoppingWindows

# As of from_offset, all of the partition's windows that start before oldest_open are closed. A null offset denotes
# a watermark carried over from an earlier part of the log.
WATERMARK_SCHEMA = "partition_no bigint, oldest_open bigint, from_offset bigint"

_MIN_BIGINT = -(2**63)


@dataclass(frozen=True)
class ClosingRule:
    """Policy that closes ``windows`` once stream time reaches their end plus ``grace_ms``."""

    windows: HoppingWindows = FIVE_MINUTES
    grace_ms: int = 0

    def __post_init__(self):
        if self.grace_ms < 0:
            raise ValueError("The grace must not be negative")

    def marks(self, readings: DataFrame, earlier: DataFrame | None = None) -> DataFrame:
        """Compute watermarks for keyed readings, carrying over each partition's latest ``earlier`` watermark."""
        watermarks = readings.groupBy("partition_no", self._oldest_open()).agg(
            F.min("msg_offset").alias("from_offset")
        )
        return (
            watermarks
            if earlier is None
            else watermarks.unionByName(
                get_partition_watermarks(earlier), allowMissingColumns=True
            )
        )

    def accepted_spans(self, readings: DataFrame, watermarks: DataFrame) -> DataFrame:
        """Add the span of windows that accept each keyed reading. The span may be empty.

        Pass materialized ``watermarks`` so that Spark knows they are small and avoids shuffling the readings.
        """
        next_window_starts = (
            F.expr(
                f"if({closed_at_col} <= msg_offset, oldest_open + {delta_ms + self.windows.advance_ms}, null)"
            )
            for closed_at_col, delta_ms in self._own_windows().items()
        )
        first_start = F.greatest("first_start", *next_window_starts).alias(
            "first_start"
        )
        return self._with_closings(readings, watermarks).select(
            *readings.columns, first_start, "last_start"
        )

    def dropped_updates(self, readings: DataFrame, watermarks: DataFrame) -> DataFrame:
        """Return one row per keyed reading and window (``start_ms``) that drops it, with the ``closed_at`` offset."""
        candidate_windows = (
            F.expr(
                f"struct(oldest_open + {delta_ms} as start_ms, {closed_at_col} as closed_at)"
            )
            for closed_at_col, delta_ms in self._own_windows().items()
        )
        return (
            self._with_closings(readings, watermarks)
            .select("*", F.inline(F.array(*candidate_windows)))
            .filter(
                "closed_at <= msg_offset and start_ms between first_start and last_start"
            )
            .select(*readings.columns, "start_ms", "closed_at")
        )

    def _own_windows(self) -> dict[str, int]:
        """Map a column name for each candidate window of a reading to its start relative to ``oldest_open``."""
        advance_ms = self.windows.advance_ms
        deltas_ms = range(
            self.grace_ms // advance_ms * advance_ms,
            self.windows.size_ms + self.grace_ms,
            advance_ms,
        )
        return {
            f"_closed_at_{index}": delta_ms for index, delta_ms in enumerate(deltas_ms)
        }

    def _with_closings(self, readings: DataFrame, watermarks: DataFrame) -> DataFrame:
        """Add each reading's window span and the offset at which each of its candidate windows closes."""
        offset_exprs = (
            f"min(nvl(from_offset, {_MIN_BIGINT})) over (partition by partition_no order by oldest_open desc "
            f"range between unbounded preceding and {delta_ms + 1} preceding) as {closed_at_col}"
            for closed_at_col, delta_ms in self._own_windows().items()
        )
        closing_offsets = watermarks.selectExpr("*", *offset_exprs).filter(
            "from_offset is not null"
        )
        spans = self.windows.with_span(readings).select("*", self._oldest_open())
        return skew_safe_join(
            spans, closing_offsets, ["partition_no", "oldest_open"], "left"
        )

    def _oldest_open(self) -> Column:
        """Return the start of the oldest open window when stream time equals the reading's timestamp."""
        cutoff_ms = F.unix_millis("msg_ts") - (self.windows.size_ms + self.grace_ms)
        return (
            floor_to(cutoff_ms, self.windows.advance_ms) + self.windows.advance_ms
        ).alias("oldest_open")


NO_GRACE = ClosingRule()


def get_partition_watermarks(watermarks: DataFrame) -> DataFrame:
    """Return each partition's latest watermark: the start of its ``oldest_open`` window."""
    return watermarks.groupBy("partition_no").agg(
        F.max("oldest_open").alias("oldest_open")
    )


def steps(watermarks: DataFrame) -> DataFrame:
    """Return the oldest open window's start before and after the new readings, for each partition that has any.

    The columns are ``was_open`` and ``oldest_open``. ``latest_mark`` is the watermark of the new readings alone.
    """
    return (
        watermarks.groupBy("partition_no")
        .agg(
            F.expr(
                f"nvl(max(oldest_open) filter (where from_offset is null), {_MIN_BIGINT}) as was_open"
            ),
            F.expr("max(oldest_open) as oldest_open"),
            F.expr(
                "max(oldest_open) filter (where from_offset is not null) as latest_mark"
            ),
        )
        .filter("latest_mark is not null")
    )
