"""Detect excursions: periods in which a sensor's window averages are outside its normal range."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorlane.functions.values import is_finite
from sensorlane.operators.clipping import clipped_baselines
from sensorlane.operators.skew import skew_safe_join
from sensorlane.operators.windows import FIVE_MINUTES, HoppingWindows
from sensorlane.sources.replay import Replay
from sensorlane.sources.state import KeyedTable, merge_latest
from sensorlane.sources.streams import Stream
from sensorlane.sources.tables import read_table
from sensorlane.sources.workspace import store
from sensorlane.streaming.averages import ClosedWindowAverages
from sensorlane.streaming.job import StreamJob, cached

# Prevents floating-point error from flagging an average that is exactly on a limit.
_TOLERANCE = 1e-9
_SERIES_KEYS = ["partition_no", "msg_key", "direction"]


def temperature_limits(submissions: DataFrame, margin: float) -> DataFrame:
    """Return ``lower`` and ``upper`` per ``msg_key``: its historical range without outliers, widened by ``margin``."""
    lower = (F.col("lowest") - margin).alias("lower")
    upper = (F.col("highest") + margin).alias("upper")
    return clipped_baselines(submissions).select(
        F.col("sensor_id").alias("msg_key"), lower, upper
    )


class Excursions(StreamJob):
    """Upserts into ``table`` each run of consecutive closed windows that breach one of a key's ``limits``.

    A key's windows close in order, so a batch can only start an excursion or extend the end of an existing one.
    """

    def __init__(
        self,
        source: Stream,
        root: str,
        limits: DataFrame,
        windows: HoppingWindows = FIVE_MINUTES,
    ):
        super().__init__(source, root)
        self.limits = limits
        self.windows = windows
        self.table = KeyedTable(
            self.spark,
            f"{root}/excursions",
            "partition_no bigint, msg_key string, start_ms bigint, end_ms bigint, "
            "direction string, n_windows bigint, peak_average double",
            merge_latest(["partition_no", "msg_key", "start_ms"], ["n_windows"]),
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        with cached(self._runs(batch)) as runs:
            min_previous_end = runs.agg(F.min("end_before")).first()[0]
            if min_previous_end is None:
                return
            # Only the latest version of an excursion can end immediately before a window that closes in this batch.
            stored = self.table.read_unmerged(batch_id - 1).filter(
                F.col("end_ms") >= min_previous_end
            )
            previous = stored.selectExpr(
                *_SERIES_KEYS, "end_ms as end_before", "struct(*) as old"
            )
            peak_columns = "peak_average, old.peak_average"
            updates = runs.join(
                previous, [*_SERIES_KEYS, "end_before"], "left"
            ).selectExpr(
                *_SERIES_KEYS,
                "nvl(old.start_ms, start_ms) as start_ms",
                "end_ms",
                "nvl(old.n_windows, 0) + n_windows as n_windows",
                f"if(direction = 'warm', greatest({peak_columns}), least({peak_columns})) as peak_average",
            )
            self.table.upsert(updates, batch_id)

    def _runs(self, closed_windows: DataFrame) -> DataFrame:
        """Group a batch's consecutive out-of-range windows. ``end_before`` is the end of the window preceding a run."""
        direction = F.when(F.col("average") - F.col("upper") > _TOLERANCE, "warm")
        direction = direction.when(
            F.col("lower") - F.col("average") > _TOLERANCE, "cold"
        )
        classified = skew_safe_join(
            closed_windows.filter(is_finite("average")), self.limits, "msg_key"
        ).withColumn("direction", direction)
        row_number = (
            F.row_number()
            .over(Window.partitionBy(_SERIES_KEYS).orderBy("start_ms"))
            .cast("bigint")
        )
        return (
            classified.filter("direction is not null")
            .withColumn("run", F.col("start_ms") - row_number * self.windows.advance_ms)
            .groupBy(*_SERIES_KEYS, "run")
            .agg(
                F.min("start_ms").alias("start_ms"),
                F.max("end_ms").alias("end_ms"),
                (F.min("end_ms") - self.windows.advance_ms).alias("end_before"),
                F.count("*").alias("n_windows"),
                F.expr(
                    "if(direction = 'warm', max(average), min(average)) as peak_average"
                ),
            )
        )


def temperature_excursion_stream(
    spark: SparkSession, data_dir: str, margin: float = 1.0
) -> DataFrame:
    """Derive each sensor's limits from its submissions, replay the sensor log, and return the excursions.

    An excursion is ``warm`` or ``cold`` and may be ongoing. Sensors without a history have no limits.
    """
    replay = Replay(spark, "excursions")
    limits = temperature_limits(
        read_table(spark, data_dir, "sensor_submissions"), margin
    )
    averages_job = ClosedWindowAverages(
        replay.of_table(data_dir, "sensor_messages"), f"{replay.root}/averaging"
    )
    excursions_job = Excursions(
        averages_job.closed,
        f"{replay.root}/watching",
        store(limits, f"{replay.root}/limits"),
    )
    replay.run_chain(averages_job.catch_up, excursions_job.catch_up)
    return excursions_job.table.read()
