"""Late-data jobs: audit, correct and tune the streaming averages, which have no grace period."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorlane.operators import audit, codec, lateness, windows
from sensorlane.operators.closing import NO_GRACE
from sensorlane.plans.ingest import materialize_readings
from sensorlane.sources.state import KeyedTable, merge_latest
from sensorlane.sources.tables import read_table
from sensorlane.sources.workspace import materialize, new_workspace

WINDOW_AVERAGE = (
    "msg_key string, start_ms bigint, end_ms bigint, n_readings bigint, average double"
)


def averages_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of window averages. For each key and window, it keeps the row with the most readings."""
    return KeyedTable(
        spark,
        path,
        WINDOW_AVERAGE,
        merge_latest(["msg_key", "start_ms"], ["n_readings"]),
    )


def upsert_corrections(table: KeyedTable, complete_averages: DataFrame) -> DataFrame:
    """Upsert ``complete_averages`` for windows where the table is missing readings, and return the corrections."""
    corrections = materialize(
        lateness.corrections(table.read(), complete_averages), "corrections"
    )
    updates = corrections.withColumnsRenamed(
        {"new_count": "n_readings", "new_average": "average"}
    )
    table.upsert(updates, table.changes.next_batch_id())
    return corrections.drop("end_ms")


def _read_with_stream_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return lateness.with_stream_time(
        materialize_readings(read_table(spark, data_dir, "sensor_messages"))
    )


def _materialize_marks(readings: DataFrame) -> DataFrame:
    return materialize(NO_GRACE.marks(readings), "closing-marks")


def _accepted_spans(readings: DataFrame) -> DataFrame:
    return NO_GRACE.accepted_spans(readings, _materialize_marks(readings))


def live_averages(readings: DataFrame) -> DataFrame:
    """Compute window averages per key, counting each reading only in windows that were open when it arrived."""
    return windows.to_averages(
        windows.sum_spans_by_window(_accepted_spans(readings), ["msg_key"])
    )


def no_grace_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproduce the streaming averages, counting each reading only in windows that were open when it arrived.

    Use this to rebuild or verify published results. See ``operators.closing`` for the window-closing rule.
    """
    return live_averages(
        codec.keyed_readings(read_table(spark, data_dir, "sensor_messages"))
    )


def average_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changelog of a streaming run's running averages, one row per reading and window that accepts it.

    Each row has the count and mean for its partition, key and window immediately after the reading was added.
    """
    readings = materialize_readings(
        read_table(spark, data_dir, "sensor_messages"), "temperature"
    )
    return lateness.compute_average_updates(readings, _materialize_marks(readings))


def late_drop_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the updates and readings that a streaming run drops as late, per key.

    A reading is partially dropped if only some of its windows had closed. Keys with no drops get a row of zeros.
    """
    return lateness.audit_late_drops(_read_with_stream_time(spark, data_dir))


def late_drop_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute late drops to senders, since a clock that runs ahead closes windows for its whole partition.

    Each dropped update is attributed to the key of the reading that closed its window in that partition. There is
    always such a reading, so only keys with ``clock_ahead`` are at fault; the others just preceded a late reading.
    """
    readings = materialize_readings(read_table(spark, data_dir, "sensor_messages"))
    return lateness.attribute_late_drops(
        NO_GRACE.dropped_updates(readings, _materialize_marks(readings)), readings
    )


def average_stream_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile a stored stream of averages with its source readings, and return the mismatched windows.

    A window is ``missing`` or ``unexpected`` if it exists on only one side. A mismatched last published average is
    ``stale`` if it was correct before more readings arrived, and ``wrong`` otherwise.
    """
    readings = materialize_readings(
        read_table(spark, data_dir, "old_sensor_messages"), "temperature"
    )
    return audit.audit_averages(
        _accepted_spans(readings), read_table(spark, data_dir, "average_messages")
    )


def grace_period_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare data loss across grace periods from zero to one hour, to help choose one.

    A key's window counts as hit if any of its readings are dropped, and as lost if all of them are.
    """
    return lateness.evaluate_grace_periods(_read_with_stream_time(spark, data_dir))


def lateness_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lateness percentiles and maximum lateness per partition, relative to stream time.

    On-time readings are included with a lateness of 0. The count and maximum are exact; percentiles are approximate.
    """
    return lateness.lateness_quantiles(_read_with_stream_time(spark, data_dir))


def late_correction_upsert(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Store the streaming averages, upsert corrections for late readings, and return the corrections.

    A correction is an ``insert`` if all of the window's readings were dropped, and an ``update`` if only some were.
    Rerunning with the same ``store_dir`` is a no-op.
    """
    temperatures = materialize_readings(
        read_table(spark, data_dir, "sensor_messages"), "temperature"
    )
    table = averages_table(spark, store_dir or new_workspace(spark, "live-averages"))
    table.upsert_load(live_averages(temperatures), "live")
    return upsert_corrections(table, windows.window_averages(temperatures, ["msg_key"]))
