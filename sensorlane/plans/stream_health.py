"""Sensor stream health reports: data quality, key/id mismatches, schema drift, partition load and consumer lag."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorlane.operators import codec, links, traffic
from sensorlane.sources.tables import read_table


def strict_decode_stop_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the first offset where strict decoding fails in each partition, and count the messages it blocks.

    This shows the impact of running without a quarantine. ``stop_offset`` is null if all messages are valid.
    """
    return traffic.find_first_decode_failures(
        read_table(spark, data_dir, "sensor_messages")
    )


def message_quality_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the messages per key that are rejected, have fields defaulted to zero, or have a mismatched payload id.

    Zero defaults matter because a missing voltage raises a false alert and a missing temperature lowers the averages.
    """
    return traffic.quality_by_key(read_table(spark, data_dir, "sensor_messages"))


def payload_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and JSON types observed in payloads, and flag whether the schema declares them.

    This detects schema drift after firmware changes. All valid JSON objects are included, even invalid readings.
    """
    return traffic.profile_payload_fields(
        read_table(spark, data_dir, "sensor_messages")
    )


def partition_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report traffic and key skew per partition and minute.

    All messages are counted, regardless of payload. ``top_key`` shows whether a single hot key caused a spike.
    """
    return traffic.partition_load(read_table(spark, data_dir, "sensor_messages"))


def split_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report keys that span multiple partitions and so have no single ordering, stream time or alert throttle.

    ``n_strays`` counts a key's messages outside its ``home_partition``, the partition where it is most frequent.
    """
    return traffic.find_multi_partition_keys(
        read_table(spark, data_dir, "sensor_messages")
    )


def subscriber_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute consumer lag per subscriber and partition: the number of unread messages and the age of the oldest.

    Offsets have gaps, so lag is a message count, not an offset difference. With no commit, all messages are unread.
    """
    messages = read_table(spark, data_dir, "sensor_messages")
    return traffic.compute_consumer_lag(
        messages, read_table(spark, data_dir, "subscriber_commits")
    )


def linked_sensor_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of ids whose averages are mixed because one sensor's readings were sent under another's key.

    Groups are connected components, so two ids that share a relay are in one group. Each is named after its first id.
    """
    readings = codec.keyed_readings(read_table(spark, data_dir, "sensor_messages"))
    return links.find_linked_groups(links.build_id_edges(readings))
