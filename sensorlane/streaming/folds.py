"""User-defined window aggregation over a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlane.functions.values import is_finite
from sensorlane.operators import closing, codec
from sensorlane.operators.closing import NO_GRACE, ClosingRule
from sensorlane.operators.fold import (
    Fold,
    exponential_smoothing,
    fold_window_spans,
    plan_key_slices,
)
from sensorlane.sources.replay import Replay
from sensorlane.sources.state import merge_latest
from sensorlane.sources.streams import Stream
from sensorlane.streaming.job import DecodingJob, cached
from sensorlane.streaming.progress import OpenWindows, StreamClock

_WINDOW_KEYS = ["partition_no", "msg_key", "start_ms"]
_MERGE_LATEST_STATE = merge_latest(_WINDOW_KEYS, ["n_readings"])


class RunningFold(DecodingJob):
    """Folds each window's finite ``value``s in offset order and appends changed results to ``updates``.

    An open window's state is pickled and restored by the next batch that updates it, so no reading is read twice.
    An update is flagged ``is_sole`` if its window is known to have opened and closed within the same batch.
    """

    def __init__(
        self,
        source: Stream,
        root: str,
        fold: Fold,
        value: str = "temperature",
        rule: ClosingRule = NO_GRACE,
    ):
        super().__init__(source, root)
        self.fold = fold
        self.value = value
        self.rule = rule
        self.clock = StreamClock(self.spark, f"{root}/clock", rule)
        base_schema = "partition_no bigint, msg_key string, start_ms bigint, end_ms bigint, n_readings bigint"
        self.open = OpenWindows(
            self.spark, f"{root}/open-windows", f"{base_schema}, result binary", rule
        )
        self.updates = self.folder(
            "updates", f"{base_schema}, result {fold.result_type}, is_sole boolean"
        )

    def decode(self, messages: DataFrame) -> DataFrame:
        return codec.decode_field(messages, self.value)

    def consume(self, records: DataFrame, batch_id: int) -> None:
        readings = codec.drop_null_keys(records)
        windows = self.rule.windows
        watermarks = self.clock.advance(readings, batch_id)
        # Safe to collect: one row per log partition.
        steps = closing.steps(watermarks).collect()
        oldest_open = {step.partition_no: step.oldest_open for step in steps}
        # Windows that start at or after this time have no state from earlier batches.
        new_start_ms = (
            max((step.was_open for step in steps), default=0)
            + windows.size_ms
            + self.rule.grace_ms
        )

        spans = self.rule.accepted_spans(
            readings.filter(is_finite(self.value)), watermarks
        )
        affected = (
            windows.expand(spans.filter(F.col("first_start") < new_start_ms))
            .select(_WINDOW_KEYS)
            .distinct()
        )
        stored = self.open.read(closing.steps(watermarks), before=batch_id).join(
            affected, _WINDOW_KEYS, "left_semi"
        )
        prior_state = _MERGE_LATEST_STATE(stored).withColumnRenamed("result", "state")
        key_slices = plan_key_slices(readings)
        with cached(
            fold_window_spans(
                spans,
                key_slices,
                self.fold,
                self.value,
                windows,
                prior_state,
                oldest_open,
            )
        ) as folded:
            self.open.add(
                folded.filter("state is not null").withColumn("result", F.col("state")),
                watermarks,
                batch_id,
            )
            is_sole = F.col("state").isNull() & (F.col("start_ms") >= new_start_ms)
            self.updates.append(folded.withColumn("is_sole", is_sole), batch_id)

    def results(self) -> DataFrame:
        """Return the latest update for each window, shuffling only windows that may have multiple updates."""
        updates = self.updates.read()
        is_sole = F.col("is_sole").eqNullSafe(True)
        return (
            updates.filter(is_sole)
            .union(_MERGE_LATEST_STATE(updates.filter(~is_sole)))
            .drop("is_sole")
        )


def user_window_aggregate_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the sensor log and return the latest exponentially smoothed temperature for each window.

    There is no grace period. Windows with no dropped late readings match ``user_window_aggregate``.
    """
    replay = Replay(spark, "running-fold")
    job = RunningFold(
        replay.of_table(data_dir, "sensor_messages"),
        replay.root,
        exponential_smoothing(),
    )
    replay.run(job)
    return job.results().withColumnRenamed("result", "smoothed")
