"""Sensor stream monitoring: data quality, schema drift, partition load and consumer lag."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlane.functions import strict_json
from sensorlane.functions.time import MINUTE_MS, period_start
from sensorlane.functions.values import is_finite
from sensorlane.operators.codec import (
    READING_FIELDS,
    CANONICAL_READING_PATTERN,
    decode_messages,
    drop_null_keys,
    rejected,
)
from sensorlane.operators.skew import skew_safe_join


def quality_by_key(messages: DataFrame) -> DataFrame:
    """Count messages, rejections, defaulted values, non-finite readings and id mismatches per key."""
    is_decoded = F.col("reason").isNull()
    return (
        decode_messages(drop_null_keys(messages))
        .groupBy("msg_key")
        .agg(
            F.count("*").alias("n_messages"),
            F.count("reason").alias("n_rejected"),
            F.count_if(is_decoded & F.col("default_voltage")).alias(
                "n_default_voltage"
            ),
            F.count_if(is_decoded & F.col("default_temperature")).alias(
                "n_default_temperature"
            ),
            F.count_if(
                is_decoded & ~(is_finite("temperature") & is_finite("voltage"))
            ).alias("n_not_finite"),
            F.count_if(is_decoded & (F.col("id") != F.col("msg_key"))).alias(
                "n_id_mismatch"
            ),
        )
    )


def _deduplicate_fields(fields: Column) -> Column:
    names = fields["field_name"]
    deduped = F.filter(
        fields,
        lambda f, i: F.array_position(F.reverse(names), f["field_name"])
        == F.size(names) - i,
    )
    return F.when(F.size(F.array_distinct(names)) == F.size(names), fields).otherwise(
        deduped
    )


def profile_payload_fields(messages: DataFrame) -> DataFrame:
    """Return the payload count and the first and last timestamps per top-level field and JSON type.

    Messages are pre-aggregated by field list before the list is exploded. Payloads in the canonical format are
    known to contain the declared fields, so they skip parsing.
    """
    payload = F.col("msg_value")
    parsed = F.col("parsed")
    canonical_fields = F.array(
        *(
            F.struct(
                F.lit(name).alias("field_name"), F.lit(json_type).alias("json_type")
            )
            for name, json_type in zip(READING_FIELDS, ("string", "number", "number"))
        )
    )
    is_oversized = F.octet_length(payload) > strict_json.MAX_PARSED_BYTES
    parse_expr = F.when(
        ~is_oversized & ~strict_json.matches_fully(payload, CANONICAL_READING_PATTERN),
        strict_json.parse_all_fields(payload),
    )
    fields = (
        F.when(is_oversized, strict_json.scan_field_types(payload))
        .when(parsed.isNull(), canonical_fields)
        .when(strict_json.is_object(parsed), strict_json.field_types(parsed))
    )
    return (
        messages.filter(payload.isNotNull())
        .select("msg_ts", payload, parse_expr.alias("parsed"))
        .select("msg_ts", fields.alias("fields"))
        .groupBy("fields")
        .agg(
            F.count("*").alias("n"),
            F.min("msg_ts").alias("first_ts"),
            F.max("msg_ts").alias("last_ts"),
        )
        .select(
            F.inline(_deduplicate_fields(F.col("fields"))), "n", "first_ts", "last_ts"
        )
        .groupBy(
            "field_name",
            "json_type",
            F.col("field_name").isin(*READING_FIELDS).alias("declared"),
        )
        .agg(
            F.sum("n").alias("n_messages"),
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
        )
    )


def find_first_decode_failures(messages: DataFrame) -> DataFrame:
    """Find a strict consumer's first decode failure per partition, with counts of preceding and blocked messages."""
    first_failure = F.min(F.struct(F.col("msg_offset").alias("stop_offset"), "reason"))
    failures = (
        rejected(decode_messages(messages))
        .groupBy("partition_no")
        .agg(first_failure.alias("stop"))
    )
    is_blocked = F.coalesce(F.col("msg_offset") >= F.col("stop_offset"), F.lit(False))
    # The broadcast side has one row per log partition.
    return (
        messages.join(
            F.broadcast(failures.select("partition_no", "stop.*")),
            "partition_no",
            "left",
        )
        .groupBy("partition_no", "stop_offset", "reason")
        .agg(
            F.count_if(~is_blocked).alias("n_before"),
            F.count_if(is_blocked).alias("n_blocked"),
        )
    )


def partition_load(messages: DataFrame) -> DataFrame:
    """Compute message, byte and distinct key counts and the most frequent key per partition and minute."""
    per_key = messages.groupBy(
        "partition_no",
        period_start("msg_ts", MINUTE_MS).alias("minute_start"),
        "msg_key",
    ).agg(
        F.count("*").alias("n"),
        F.expr(
            "sum(nvl(octet_length(msg_key), 0L) + nvl(octet_length(msg_value), 0L))"
        ).alias("n_bytes"),
    )
    top_key = F.min(
        F.when(
            F.col("msg_key").isNotNull(),
            F.struct((-F.col("n")).alias("minus_n"), "msg_key"),
        )
    )
    return per_key.groupBy("partition_no", "minute_start").agg(
        F.sum("n").alias("n_messages"),
        F.sum("n_bytes").alias("n_bytes"),
        F.count("msg_key").alias("n_keys"),
        top_key["msg_key"].alias("top_key"),
        F.coalesce(-top_key["minus_n"], F.lit(0)).alias("top_key_messages"),
    )


def find_multi_partition_keys(messages: DataFrame) -> DataFrame:
    """Find keys with messages in more than one partition.

    ``home_partition`` is the partition with the most messages for the key, with ties broken by lowest partition
    number. ``n_strays`` counts the key's messages in all other partitions.
    """
    per_partition = (
        drop_null_keys(messages)
        .groupBy("msg_key", "partition_no")
        .agg(F.count("*").alias("n"))
    )
    return (
        per_partition.groupBy("msg_key")
        .agg(
            F.count("*").alias("n_partitions"),
            F.min_by("partition_no", F.struct(-F.col("n"), "partition_no")).alias(
                "home_partition"
            ),
            F.sum("n").alias("n_messages"),
            (F.sum("n") - F.max("n")).alias("n_strays"),
        )
        .filter("n_partitions > 1")
    )


def get_committed_offsets(commits: DataFrame) -> DataFrame:
    """Return the latest commit's ``next_offset`` per subscriber and partition, even if it rewinds or is null."""
    return commits.groupBy("subscriber", "partition_no").agg(
        F.max_by("next_offset", "commit_id").alias("next_offset")
    )


def compute_consumer_lag(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """Compute the unread message count and oldest unread timestamp per subscriber and partition.

    Committed offsets split each partition into a few segments. Messages are counted once per segment, regardless
    of the number of subscribers; each subscriber's lag is the sum of the segments from its committed offset onward.
    """
    committed_offsets = get_committed_offsets(commits)
    boundaries = committed_offsets.groupBy("partition_no").agg(
        F.collect_set("next_offset").alias("borders")
    )
    segment_start = F.array_max(
        F.filter("borders", lambda boundary: boundary <= F.col("msg_offset"))
    )
    segments = (
        skew_safe_join(messages, boundaries, "partition_no", "left")
        .groupBy("partition_no", segment_start.alias("segment_start"))
        .agg(F.count("*").alias("n"), F.min("msg_ts").alias("oldest_ts"))
    )
    subscribers = commits.agg(F.collect_set("subscriber")).scalar()
    is_unread = F.col("next_offset").isNull() | (
        F.col("segment_start") >= F.col("next_offset")
    )
    return (
        segments.withColumn("subscribers", subscribers)
        .withColumn("subscriber", F.explode("subscribers"))
        .join(committed_offsets, ["subscriber", "partition_no"], "left")
        .groupBy("subscriber", "partition_no", "next_offset")
        .agg(
            F.sum(F.when(is_unread, F.col("n")).otherwise(0)).alias("n_unread"),
            F.min(F.when(is_unread, F.col("oldest_ts"))).alias("oldest_unread_ts"),
        )
    )
