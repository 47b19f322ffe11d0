"""Streaming hopping-window averages: running updates, final results, and watermarked long windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlane import schemas
from sensorlane.concurrency import together
from sensorlane.functions.time import HOUR_MS, SECOND_MS
from sensorlane.operators import closing, codec
from sensorlane.operators.closing import NO_GRACE, ClosingRule
from sensorlane.operators.series import usable
from sensorlane.operators.windows import (
    HoppingWindows,
    sum_spans_by_window,
    sums_per_span,
    to_averages,
    window_totals,
)
from sensorlane.sources.filesystem import SharedPath
from sensorlane.sources.replay import Replay
from sensorlane.sources.state import KeyedTable, merge_latest, merge_sum
from sensorlane.sources.streams import Stream, StreamFolder
from sensorlane.streaming.average_consumers import AverageLog
from sensorlane.streaming.job import DecodingJob, StatefulJob, StreamJob, cached
from sensorlane.streaming.progress import OpenWindows, ConsumerOffsets, StreamClock

SIX_HOURS = HoppingWindows(6 * HOUR_MS, HOUR_MS)
TWO_MINUTE_GRACE = ClosingRule(grace_ms=120 * SECOND_MS)

_WINDOW_KEYS = ["msg_key", "start_ms", "end_ms"]


class AcceptedReadings(DecodingJob):
    """Applies the window closing rule and appends each micro-batch's partial sums for open windows to ``sums``."""

    def __init__(self, source: Stream, root: str, rule: ClosingRule):
        super().__init__(source, root)
        self.rule = rule
        self.clock = StreamClock(self.spark, f"{root}/clock", rule)
        self.sums = self.folder("sums", schemas.SPAN_SUMS)

    def decode(self, messages: DataFrame) -> DataFrame:
        return codec.decode_field(messages, "temperature")

    def consume(self, records: DataFrame, batch_id: int) -> None:
        readings = codec.drop_null_keys(records)
        watermarks = self.clock.advance(readings, batch_id)
        self.sums.append(
            sums_per_span(self.rule.accepted_spans(readings, watermarks)), batch_id
        )


class AveragePublisher(StatefulJob):
    """Aggregates partial sums per window and publishes updated averages, numbering batches from ``first_batch_id``."""

    def __init__(
        self,
        source: Stream,
        root: str,
        averages: Stream,
        windows: HoppingWindows,
        retention_ms: int | None = None,
        first_batch_id: int = 0,
    ):
        super().__init__(source, root)
        self.averages = averages
        self.windows = windows
        self.retention_ms = retention_ms
        self.first_batch_id = first_batch_id

    def rows(self, messages: DataFrame) -> DataFrame:
        return codec.encode_averages(
            to_averages(window_totals(messages, self.windows, self.retention_ms))
        )

    def write(self, updates: DataFrame, batch_id: int) -> bool:
        return self.averages.append(updates, self.first_batch_id + batch_id)


class RunningAverages:
    """Publishes an updated average to ``averages`` for every window that a micro-batch changes.

    The ``accepting`` job assigns readings to open windows, and ``publishing`` keeps their totals in Spark's state store,
    so batch cost scales with the number of changed windows. Each update carries the timestamp of its latest reading.

    Windows aggregate each key across all partitions, and a partition can lag arbitrarily, so state is retained
    indefinitely by default. Setting ``retention_ms`` bounds the state but drops readings from partitions that lag further.
    """

    def __init__(
        self,
        source: Stream,
        root: str,
        averages: Stream,
        rule: ClosingRule = NO_GRACE,
        retention_ms: int | None = None,
    ):
        self.source = source
        self.averages = averages
        self.rule = rule
        self.retention_ms = retention_ms
        self._root = SharedPath(source.spark, root)
        self._open(next(self._root.names("run-*"), "run-000000-from-0"))

    def catch_up(self) -> None:
        self.accepting.catch_up()
        self.publishing.catch_up()

    def reset(self) -> None:
        """Reset offsets, totals and stream time so the entire source is reprocessed. Stop the jobs first.

        New updates are appended after those already published. The job switches to a new run directory and keeps the old one.
        """
        first_batch_id = (
            self.averages.next_batch_id()
            if isinstance(self.averages, StreamFolder)
            else 0
        )
        run_name = f"run-{self._run_no + 1:06d}-from-{first_batch_id}"
        (self._root / run_name).create()
        self._open(run_name)

    def _open(self, run_name: str) -> None:
        self._run_no, first_batch_id = map(int, run_name.split("-")[1::2])
        root = (self._root / run_name).uri
        windows = self.rule.windows
        self.accepting = AcceptedReadings(self.source, f"{root}/accepting", self.rule)
        self.publishing = AveragePublisher(
            self.accepting.sums,
            f"{root}/publishing",
            self.averages,
            windows,
            self.retention_ms,
            first_batch_id,
        )


class ClosedWindowAverages(DecodingJob):
    """Appends each window's average to ``closed`` once, when its partition's stream time passes window end plus grace.

    Each batch stores partial sums per window, which are aggregated only when the window closes.
    """

    def __init__(self, source: Stream, root: str, rule: ClosingRule = TWO_MINUTE_GRACE):
        super().__init__(source, root)
        self.rule = rule
        self.clock = StreamClock(self.spark, f"{root}/clock", rule)
        window_schema = "partition_no bigint, msg_key string, start_ms bigint, end_ms bigint, n_readings bigint"
        self.open = OpenWindows(
            self.spark,
            f"{root}/open-windows",
            f"{window_schema}, temperature_sum double",
            rule,
        )
        self.closed = self.folder("closed-windows", f"{window_schema}, average double")
        self._add_up = merge_sum(["partition_no", *_WINDOW_KEYS])

    def consume(self, records: DataFrame, batch_id: int) -> None:
        readings = codec.drop_null_keys(records)
        watermarks = self.clock.advance(readings, batch_id)
        sums = sum_spans_by_window(
            self.rule.accepted_spans(readings, watermarks),
            ["partition_no", "msg_key"],
            self.rule.windows,
        )
        advanced_df = closing.steps(watermarks).filter("was_open < oldest_open")
        partials = self.open.read(advanced_df, before=batch_id).union(
            self.open.add(sums, watermarks, batch_id)
        )
        # Safe to broadcast: one row per log partition whose watermark advanced.
        closed_df = (
            partials.join(F.broadcast(advanced_df), "partition_no")
            .filter("start_ms < oldest_open")
            .select(*partials.columns)
        )
        self.closed.append(to_averages(self._add_up(closed_df)), batch_id)

    def open_windows(self) -> DataFrame:
        """Return the sums for windows that are still open."""
        watermarks = closing.get_partition_watermarks(
            self.clock.state.read()
        ).withColumnRenamed("oldest_open", "was_open")
        return self._add_up(self.open.read(watermarks))


class AcceptedSubmissions(StreamJob):
    """Appends valid submissions' partial sums for open windows to ``sums``, and late and duplicate counts to ``drops``.

    Submissions arrive in ID order, so any ID at or below the high-water mark of earlier batches is a duplicate.
    """

    def __init__(self, source: Stream, root: str, rule: ClosingRule):
        super().__init__(source, root)
        self.rule = rule
        self.positions = ConsumerOffsets(self.spark, f"{root}/positions")
        self.clock = StreamClock(self.spark, f"{root}/clock", rule)
        self.sums = self.folder("sums", schemas.SPAN_SUMS)
        counts_schema = "n_repeats bigint, n_partly_dropped bigint, n_fully_dropped bigint, n_dropped_updates bigint"
        self.drops = self.folder("drops", f"batch_id bigint, {counts_schema}")

    def rows(self, messages: DataFrame) -> DataFrame:
        return usable(messages, "temperature").selectExpr(
            "0L partition_no",
            "submission_id msg_offset",
            "sent_at msg_ts",
            "sensor_id msg_key",
            "temperature",
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            self.positions.flag_unread(
                batch_df.groupBy(batch_df.columns).count(), batch_id
            )
        ) as deduped_df:
            spans = self.rule.accepted_spans(
                deduped_df, self.clock.advance(deduped_df.filter("unread"), batch_id)
            )
            together(
                self.spark,
                lambda: self.sums.append(
                    sums_per_span(spans.filter("unread")), batch_id
                ),
                lambda: self.drops.append(self._count_drops(spans, batch_id), batch_id),
                lambda: self.positions.advance(deduped_df, batch_id),
            )

    def _count_drops(self, spans: DataFrame, batch_id: int) -> DataFrame:
        windows = self.rule.windows
        full_spans = windows.with_span(spans.withColumn("kept", windows.span_length()))
        return full_spans.withColumn(
            "lost", F.when(F.col("unread"), windows.span_length() - F.col("kept"))
        ).selectExpr(
            f"{batch_id}L as batch_id",
            "nvl(sum(count - int(unread)), 0) as n_repeats",
            "count_if(lost > 0 and kept > 0) as n_partly_dropped",
            "count_if(lost > 0 and kept = 0) as n_fully_dropped",
            "nvl(sum(lost), 0) as n_dropped_updates",
        )


class AverageTable(StatefulJob):
    """Aggregates partial sums into window averages in ``table``. A watermark evicts state for windows closed by ``rule``."""

    def __init__(self, source: Stream, root: str, rule: ClosingRule):
        super().__init__(source, root)
        self.rule = rule
        schema = "sensor_id string, start_ms bigint, end_ms bigint, n_readings bigint, average double"
        merge_fn = merge_latest(["sensor_id", "start_ms", "end_ms"], ["n_readings"])
        self.table = KeyedTable(self.spark, f"{root}/averages", schema, merge_fn)

    def rows(self, messages: DataFrame) -> DataFrame:
        totals = window_totals(messages, self.rule.windows, self.rule.grace_ms)
        return to_averages(totals).withColumnRenamed("msg_key", "sensor_id")

    def write(self, updates: DataFrame, batch_id: int) -> bool:
        return self.table.upsert(updates, batch_id)


class WatermarkedAverages:
    """Maintains hopping-window averages of submissions in ``table``, accepting late data for ``grace_ms`` past window end.

    Lateness is evaluated per submission, so the result does not depend on micro-batch boundaries. ``drops`` has one row
    per micro-batch, with separate counts for duplicates and for submissions dropped from some or all of their windows.
    """

    def __init__(
        self,
        source: Stream,
        root: str,
        windows: HoppingWindows = SIX_HOURS,
        grace_ms: int = HOUR_MS,
    ):
        rule = ClosingRule(windows, grace_ms)
        self.source = source
        self.accepting = AcceptedSubmissions(source, f"{root}/accepting", rule)
        self.averaging = AverageTable(self.accepting.sums, f"{root}/averaging", rule)
        self.table = self.averaging.table
        self.drops = self.accepting.drops

    def catch_up(self) -> None:
        self.accepting.catch_up()
        self.averaging.catch_up()


def average_temps_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the sensor log into a stream of running averages, log them, and return the latest per key and window.

    Updates are published while their windows are open. The final values match ``no_grace_replay``.
    """
    replay = Replay(spark, "average-temps")
    averages = replay.folder(schemas.AVERAGE_TEMPS, schemas.MESSAGE)
    averaging = RunningAverages(
        replay.of_table(data_dir, "sensor_messages"),
        f"{replay.root}/averaging",
        averages,
    )
    consumer = AverageLog(averages, f"{replay.root}/average-log", has_repeats=False)
    replay.run_chain(
        averaging.accepting.catch_up, averaging.publishing.catch_up, consumer.catch_up
    )
    log_df = consumer.log.read().select(
        *_WINDOW_KEYS, "average", "message", "msg_offset"
    )
    return merge_latest(_WINDOW_KEYS, ["msg_offset"])(log_df).drop("msg_offset")


def reprocess_averages_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reset the running averages after the first batch, and return the latest update per key and window since the reset.

    This is how to reprocess after a bug fix. Updates carry event time, so reprocessing publishes the same results.
    """
    replay = Replay(spark, "reprocess-averages")
    averages = replay.folder(schemas.AVERAGE_TEMPS, schemas.MESSAGE)
    averaging = RunningAverages(
        replay.of_table(data_dir, "sensor_messages"),
        f"{replay.root}/averaging",
        averages,
    )
    for batch_no in replay:
        averaging.catch_up()
        if batch_no == 0:
            averaging.reset()
    averaging.catch_up()
    post_reset_df = averages.read_batches(
        range(averaging.publishing.first_batch_id, averages.next_batch_id())
    )
    updates = codec.decode_averages(post_reset_df).select(
        *_WINDOW_KEYS, "msg_ts", "average", "msg_offset"
    )
    return merge_latest(_WINDOW_KEYS, ["msg_offset"])(updates).drop("msg_offset")


def closed_window_averages_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the sensor log and return the final averages of windows that closed after a two-minute grace period.

    Intended for append-only consumers. Returns one row per partition, key and window, omitting windows that are still
    open when the log ends.
    """
    replay = Replay(spark, "closed-windows")
    job = ClosedWindowAverages(
        replay.of_table(data_dir, "sensor_messages"), replay.root
    )
    replay.run(job)
    return job.closed.read()


def bounded_lateness_average_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the submissions and return six-hour window averages with a one-hour hop and a one-hour grace period.

    Submissions less than an hour late are always included. Later ones are dropped from windows that ended more than an
    hour before the current stream time, which keeps the state bounded.
    """
    replay = Replay(spark, "watermarked-averages")
    job = WatermarkedAverages(
        replay.of_table(data_dir, "sensor_submissions"), replay.root
    )
    replay.run_chain(job.accepting.catch_up, job.averaging.catch_up)
    return job.table.read()
