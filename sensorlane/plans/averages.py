"""Batch temperature averages over five-minute hopping windows with a one-minute hop. Late readings are included."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorlane import schemas
from sensorlane.functions.values import is_finite
from sensorlane.operators import changelog, codec, windows
from sensorlane.plans.ingest import materialize_readings
from sensorlane.sources.replay import split_log
from sensorlane.sources.state import KeyedTable, merge_sum
from sensorlane.sources.tables import read_table
from sensorlane.sources.workspace import new_workspace


def window_sums_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table that accumulates sums and counts per key and window across incremental loads."""
    return KeyedTable(
        spark, path, schemas.WINDOW_SUMS, merge_sum(["msg_key", "start_ms", "end_ms"])
    )


def merge_load(table: KeyedTable, messages: DataFrame, load_name: str) -> None:
    """Merge one load of messages into the table atomically and idempotently, without reading earlier loads."""
    table.upsert_load(
        windows.window_sums(codec.keyed_readings(messages), ["msg_key"]), load_name
    )


def hopping_average_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the reading count and mean temperature for each key and non-empty window.

    These complete averages are a baseline for the streaming results. A single NaN makes the window's mean NaN.
    """
    readings = codec.keyed_readings(read_table(spark, data_dir, "sensor_messages"))
    return windows.window_averages(readings, ["msg_key"])


def hopping_average_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute window averages by payload id, attributing relayed and unkeyed readings to the originating sensor."""
    return windows.window_averages(
        codec.readings(read_table(spark, data_dir, "sensor_messages")), ["id"]
    )


def hottest_sensors_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten keys by average temperature in each window.

    Non-finite averages are excluded. Ranks are unique, with ties broken by ascending key.
    """
    return windows.rank_hottest_keys(hopping_average_backfill(spark, data_dir))


def site_hopping_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute window averages per site, using finite temperatures from sensors allowed there at event time.

    Readings are weighted equally, so sensors that report more often contribute more.
    """
    messages = read_table(spark, data_dir, "sensor_messages")
    readings = materialize_readings(messages, "temperature").filter(
        is_finite("temperature")
    )
    enriched = changelog.with_site_as_of(
        readings, read_table(spark, data_dir, "allowed_changes")
    )
    return windows.group_averages(enriched.filter("site is not null"), "site")


def window_sum_count_merge(
    spark: SparkSession, data_dir: str, n_loads: int = 3
) -> DataFrame:
    """Merge the log into a table of sums and counts in ``n_loads`` incremental loads, and return the table.

    Unlike averages, sums and counts are additive, so a new load never has to rescan earlier readings.
    """
    messages = read_table(spark, data_dir, "sensor_messages")
    table = window_sums_table(spark, new_workspace(spark, "window-sums"))
    load_filters, _ = split_log(messages, "msg_offset", n_loads)
    for load_no, load_filter in enumerate(load_filters):
        merge_load(table, messages.filter(load_filter), f"load-{load_no}")
    return table.read()
