"""Example jobs for the operators that accept user-defined logic: routing, record rules and folds."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlane.functions.values import has_hash_prefix, is_finite, is_low_voltage
from sensorlane.operators import changelog, codec, id_lists
from sensorlane.operators.fold import exponential_smoothing, fold_windows
from sensorlane.operators.routing import (
    RecordRules,
    apply_rules,
    assign_first_matching_branch,
)
from sensorlane.plans.ingest import materialize_readings
from sensorlane.schemas import LOG_POSITION
from sensorlane.sources.tables import read_table
from sensorlane.sources.workspace import new_workspace

# Keep readings above 25 degrees, convert to Fahrenheit, label with the site and rekey by the site's first segment.
WARM_READINGS_BY_BUILDING = RecordRules(
    keep=lambda key, reading: (reading["temperature"] > 25)
    & is_finite(reading["temperature"]),
    map_value=lambda reading: reading.withField(
        "fahrenheit", reading["temperature"] * 1.8 + 32
    ),
    join=lambda value, site: F.struct(
        F.concat(value["id"], F.lit("@"), site).alias("label"),
        value["fahrenheit"].alias("fahrenheit"),
        site,
    ),
    select_key=lambda key, value: F.substring_index(value["site"], "/", 1),
)


def write_branches(
    df: DataFrame, branches: Mapping[str, Column], path: str
) -> DataFrame:
    """Write each row to ``<path>/branch=<name>`` for its first matching condition, and return the written rows."""
    routed = assign_first_matching_branch(df, branches)
    routed.write.partitionBy("branch").parquet(path)
    return df.sparkSession.read.schema(routed.schema).parquet(path)


def route_first_match(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Route each reading to the first matching branch: low voltage, hash-prefixed id, then allowed sensor.

    The output is partitioned by ``branch``. Readings that match no condition are dropped.
    """
    allowlist = id_lists.get_listed_keys(read_table(spark, data_dir, "allowed_ids"))
    readings = changelog.with_allowed_flag(
        codec.readings(read_table(spark, data_dir, "sensor_messages")), allowlist
    )
    branches = {
        "low_voltage": is_low_voltage(),
        "hash_prefix": has_hash_prefix(),
        "allowed": F.col("allowed"),
    }
    routed = write_branches(
        readings, branches, store_dir or new_workspace(spark, "routes")
    )
    return routed.select(*LOG_POSITION, "msg_key", "branch")


def user_record_functions(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Apply the ``WARM_READINGS_BY_BUILDING`` rules, with a Parquet write as the terminal action.

    Use this as a template for your own filter, mapper, joiner and key selector.
    """
    path = store_dir or new_workspace(spark, "records")
    readings = codec.keyed_readings(read_table(spark, data_dir, "sensor_messages"))
    sites = changelog.get_current_snapshot(
        read_table(spark, data_dir, "allowed_changes")
    )
    apply_rules(
        readings,
        sites,
        WARM_READINGS_BY_BUILDING,
        action=lambda records: records.write.parquet(path),
    )
    return spark.read.parquet(path).selectExpr(
        *LOG_POSITION, "key as new_key", "value.label", "value.fahrenheit"
    )


def user_window_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply exponential smoothing to each window's finite temperatures in arrival order.

    Arrival order is only defined within a partition, so the output has one row per partition, key and window. The
    smoothing can be replaced with any other ``Fold``.
    """
    messages = read_table(spark, data_dir, "sensor_messages")
    readings = materialize_readings(messages, "temperature").filter(
        is_finite("temperature")
    )
    return fold_windows(readings, exponential_smoothing()).withColumnRenamed(
        "result", "smoothed"
    )
