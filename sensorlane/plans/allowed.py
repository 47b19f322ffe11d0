"""Sensor allowlist jobs: current snapshot, history, maintenance, and validation of readings against the allowlist."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorlane import schemas
from sensorlane.operators import changelog, codec, id_lists
from sensorlane.plans.ingest import materialize_readings
from sensorlane.schemas import LOG_POSITION
from sensorlane.sources.streams import StreamFolder
from sensorlane.sources.tables import read_table
from sensorlane.sources.workspace import new_workspace, store


def allowed_table_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the currently allowed sensors, each with its site and latest change.

    The latest change is chosen by offset, not timestamp. Keys whose latest change is a delete are excluded.
    """
    return changelog.get_current_snapshot(
        read_table(spark, data_dir, "allowed_changes")
    )


def allowed_history_intervals(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Write and return the validity intervals of each sensor's site assignments (SCD Type 2).

    The history supports point-in-time site lookups. Changes apply in timestamp order, with ties going to the higher
    offset. A change that repeats the current site does not start a new interval.
    """
    history = changelog.build_validity_history(
        read_table(spark, data_dir, "allowed_changes")
    )
    return store(history, store_dir or new_workspace(spark, "allowed-history"))


def compact_allowed_changes(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Write and return a compacted changelog that preserves the current snapshot and all of the last day's changes.

    Compaction reduces the data to replay on restart. The input is not modified.
    """
    compacted = changelog.compact(read_table(spark, data_dir, "allowed_changes"))
    return store(compacted, store_dir or new_workspace(spark, "compacted-changes"))


def allowed_list_reconcile(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return the adds and deletes that sync the allowlist with the latest id files, and publish them as messages.

    Only the latest upload of each file name is used, even if it is empty. Each id present on only one side gets a row
    with its ``action``, the site it would be removed from, and the number of files that list it.
    """
    root = store_dir or new_workspace(spark, "reconcile")
    files = read_table(spark, data_dir, "allowed_id_files")
    changes = read_table(spark, data_dir, "allowed_changes")
    actions = store(id_lists.reconcile(files, changes), f"{root}/actions")
    stream = StreamFolder(
        spark, f"{root}/{schemas.ALLOWED_SENSOR_IDS_KEYED}", schemas.LOG_ENTRY
    )
    stream.append(id_lists.to_changelog_messages(actions), stream.next_batch_id())
    return actions


def readings_with_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings from currently allowed sensors, enriched with each sensor's site.

    The join key is the message key, not the payload id. For the site as of the event time, see ``asof_site_lookup``.
    """
    readings = codec.keyed_readings(read_table(spark, data_dir, "sensor_messages"))
    enriched = changelog.with_current_site(
        readings, read_table(spark, data_dir, "allowed_changes")
    )
    return enriched.select(*LOG_POSITION, "msg_key", "site", "temperature", "voltage")


def readings_validity_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each keyed reading with whether its sensor is currently allowed.

    Unlike ``readings_with_site``, this keeps unknown and deleted sensors, with a null site.
    """
    readings = codec.keyed_readings(read_table(spark, data_dir, "sensor_messages"))
    enriched = changelog.with_current_site(
        readings, read_table(spark, data_dir, "allowed_changes"), how="left"
    )
    return enriched.selectExpr(
        *LOG_POSITION, "msg_key", "site", "site is not null as valid"
    )


def asof_site_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each keyed reading against the allowlist with an as-of join on event time.

    A change applies from its timestamp, inclusive. ``change_offset`` is the matched change, which may be a delete.
    """
    changes = read_table(spark, data_dir, "allowed_changes")
    enriched = changelog.with_site_as_of(
        materialize_readings(read_table(spark, data_dir, "sensor_messages")), changes
    )
    return enriched.selectExpr(
        *LOG_POSITION, "msg_key", "change_offset", "site", "site is not null as valid"
    )


def unknown_sensor_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report senders that are not on the allowlist, each with the allowed id it may be a typo of.

    A ``near_match`` differs from the key only in leading or trailing spaces or in ASCII letter case.
    """
    readings = codec.readings(read_table(spark, data_dir, "sensor_messages"))
    return id_lists.find_unknown_senders(
        readings, read_table(spark, data_dir, "allowed_ids")
    )


def silent_allowed_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return allowed sensors with no readings at all, or none in the last 15 minutes of the log.

    ``status`` is ``never_seen`` or ``silent``. Messages that fail to decode do not count as activity.
    """
    readings = codec.readings(read_table(spark, data_dir, "sensor_messages"))
    return id_lists.find_silent_sensors(
        readings, read_table(spark, data_dir, "allowed_changes")
    )
