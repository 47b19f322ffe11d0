"""Decoding and encoding the JSON payloads of sensor and average messages.

Nearly all messages use the canonical format written by ``encode_submissions`` and ``encode_averages``. A fast path
matches it with one regular expression and extracts values by position, several times faster than JSON parsing.
All other messages fall back to the strict parser. Both paths produce the same result.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlane.functions import strict_json
from sensorlane.functions.strict_json import (
    INTEGER,
    NON_FINITE,
    NUMBER,
    STRING_MARKER,
    matches_fully,
    token,
    token_text,
)
from sensorlane.schemas import DEFAULT_PARTITIONS, LOG_POSITION

READING_FIELDS = ("id", "temperature", "voltage")
AVERAGE_FIELDS = ("average", "start", "end")

CANONICAL_READING_PATTERN = (
    rf'\{{"id":"[^"\\\x00-\x1f]*+","temperature":{NUMBER},"voltage":{NUMBER}\}}'
)
CANONICAL_AVERAGE_PATTERN = (
    rf'\{{"average":{NUMBER},"start":{INTEGER},"end":{INTEGER}\}}'
)

_ENVELOPE_COLUMNS = (*LOG_POSITION, "msg_ts", "msg_key")


def _fallback_parser(canonical_pattern: str, fields: Sequence[str]) -> Column:
    """Return null for a canonical payload, otherwise the strict parser's result."""
    payload = F.col("msg_value")
    return F.when(matches_fully(payload, canonical_pattern), None).otherwise(
        strict_json.parse_fields(payload, fields)
    )


def _decode(
    messages: DataFrame, parser: Column, columns: dict[str, Column]
) -> DataFrame:
    """Add ``columns``, which can reference the parser's result as ``parsed``.

    Exploding a single-element array stops the optimizer from inlining the parser into every downstream filter.
    """
    parsed_df = messages.withColumn("parsed", parser).withColumn(
        "parsed", F.explode(F.array("parsed"))
    )
    return parsed_df.withColumns(columns).drop("parsed")


def _value_text(field: str, position_from_end: int) -> Column:
    """Extract a numeric field as text, defaulting to ``0`` if it is missing or null."""
    parsed = F.col("parsed")
    suffix = F.substring_index("msg_value", ":", -position_from_end)
    fast_path_text = F.substring_index(
        suffix, "}" if position_from_end == 1 else ",", 1
    )
    return F.when(parsed.isNull(), fast_path_text).otherwise(
        F.coalesce(token_text(token(parsed, field)), F.lit("0"))
    )


@cache
def _reading_decoder() -> tuple[Column, dict[str, Column]]:
    """Build the expressions that decode a sensor message. Cached to avoid rebuilding them for every micro-batch."""
    parsed = F.col("parsed")
    sensor_id, temperature, voltage = (token(parsed, field) for field in READING_FIELDS)
    number_pattern = f"{STRING_MARKER}?{NUMBER}|{STRING_MARKER}{NON_FINITE}"
    fast_path_id = F.substring_index(F.substring_index("msg_value", '"', 4), '"', -1)
    return _fallback_parser(CANONICAL_READING_PATTERN, READING_FIELDS), {
        "id": F.when(parsed.isNull(), fast_path_id).otherwise(token_text(sensor_id)),
        "temperature": _value_text("temperature", 2).try_cast("double"),
        "voltage": _value_text("voltage", 1).try_cast("double"),
        "default_temperature": parsed.isNotNull() & temperature.isNull(),
        "default_voltage": parsed.isNotNull() & voltage.isNull(),
        "reason": F.when(parsed.isNull(), None)
        .when(F.col("msg_value").isNull(), "null_value")
        .when(~strict_json.is_object(parsed), "malformed")
        .when(
            sensor_id.isNull()
            | ~(
                sensor_id.startswith(STRING_MARKER) | matches_fully(sensor_id, INTEGER)
            ),
            "bad_id",
        )
        .when(
            ~matches_fully(temperature, number_pattern)
            | ~matches_fully(voltage, number_pattern),
            "bad_number",
        ),
    }


@cache
def _average_decoder() -> tuple[Column, dict[str, Column]]:
    """Build the expressions that decode an average message."""
    parsed = F.col("parsed")
    average, start, end = (token(parsed, field) for field in AVERAGE_FIELDS)
    has_payload = F.col("msg_value").isNotNull()
    start_ms = _value_text("start", 2).try_cast("bigint")
    end_ms = _value_text("end", 1).try_cast("bigint")
    valid_average = matches_fully(average, f"{NUMBER}|{STRING_MARKER}{NON_FINITE}")
    valid_bounds = (
        matches_fully(start, INTEGER)
        & matches_fully(end, INTEGER)
        & start_ms.isNotNull()
        & end_ms.isNotNull()
    )
    return _fallback_parser(CANONICAL_AVERAGE_PATTERN, AVERAGE_FIELDS), {
        "average": F.when(has_payload, _value_text("average", 3).try_cast("double")),
        "start_ms": F.when(has_payload, start_ms),
        "end_ms": F.when(has_payload, end_ms),
        "reason": F.when(~has_payload, None)
        .when(parsed.isNotNull() & ~strict_json.is_object(parsed), "malformed")
        .when(~(valid_average & valid_bounds), "bad_number"),
    }


def decode_messages(messages: DataFrame) -> DataFrame:
    """Decode all sensor messages, including invalid ones. Works on batch and streaming input.

    Adds ``id``, ``temperature`` and ``voltage``; ``default_temperature`` and ``default_voltage``, true where the
    value was missing or null and defaulted to 0.0; and ``reason``, which is null for a valid reading and otherwise
    the first of ``null_value``, ``malformed``, ``bad_id`` and ``bad_number`` that applies.
    """
    return _decode(messages, *_reading_decoder())


def decode_field(messages: DataFrame, field: str) -> DataFrame:
    """Like ``decode_messages``, but extract only ``field``. The other fields are still validated."""
    _, columns = _reading_decoder()
    return decode_messages(messages).drop(*(columns.keys() - {field.lower(), "reason"}))


def filter_valid_readings(decoded: DataFrame) -> DataFrame:
    """Return the valid readings from decoded sensor messages."""
    return decoded.filter("reason is null").select(*_ENVELOPE_COLUMNS, *READING_FIELDS)


def rejected(decoded: DataFrame) -> DataFrame:
    """Return invalid messages with their original payload and rejection reason."""
    return decoded.filter("reason is not null").select(
        *_ENVELOPE_COLUMNS, "msg_value", "reason"
    )


def clear_valid_payloads(decoded: DataFrame) -> DataFrame:
    """Set successfully decoded payloads to null, which makes the rows much cheaper to store."""
    return decoded.withColumn(
        "msg_value", F.expr("if(reason is null, null, msg_value)")
    )


def readings(messages: DataFrame) -> DataFrame:
    """Decode raw sensor messages into typed readings, dropping invalid messages."""
    return filter_valid_readings(decode_messages(messages))


def strict_readings(messages: DataFrame) -> DataFrame:
    """Like ``readings``, but fail the job on an invalid message, reporting its partition, offset and reason."""
    error_msg = F.format_string(
        "Cannot decode the message in partition %s at offset %s: %s",
        *LOG_POSITION,
        "reason",
    )
    assert_valid = F.when(F.col("reason").isNull(), True).otherwise(
        F.raise_error(error_msg)
    )
    return (
        decode_messages(messages)
        .filter(assert_valid)
        .select(*_ENVELOPE_COLUMNS, *READING_FIELDS)
    )


def drop_null_keys(messages: DataFrame) -> DataFrame:
    """Drop rows with a null key, which keyed aggregations and joins ignore."""
    return messages.filter("msg_key is not null")


def keyed_readings(messages: DataFrame) -> DataFrame:
    """Decode messages with a non-null key into readings."""
    return readings(drop_null_keys(messages))


def decode_averages(messages: DataFrame) -> DataFrame:
    """Decode every average message into ``average``, ``start_ms``, ``end_ms`` and ``reason``.

    Missing and null fields default to 0. A null payload is valid and decodes to three null values.
    """
    return _decode(messages, *_average_decoder())


def partition_for(key: Column, n_partitions: int) -> Column:
    """Hash a key to its log partition."""
    return F.pmod(F.xxhash64(key), n_partitions)


def encode_submissions(
    submissions: DataFrame, n_partitions: int = DEFAULT_PARTITIONS
) -> DataFrame:
    """Encode each distinct submission as a JSON message keyed by sensor id, with the submission id as its offset.

    Messages with a null key are partitioned by submission id. Null measurements are encoded as 0.0.
    """
    payload = F.struct(
        F.col("sensor_id").alias("id"),
        *(
            F.coalesce(field, F.lit(0.0)).alias(field)
            for field in ("temperature", "voltage")
        ),
    )
    partition_key = F.coalesce("sensor_id", F.col("submission_id").cast("string"))
    return submissions.distinct().select(
        partition_for(partition_key, n_partitions).alias("partition_no"),
        F.col("submission_id").alias("msg_offset"),
        F.col("sent_at").alias("msg_ts"),
        F.col("sensor_id").alias("msg_key"),
        F.to_json(payload, {"ignoreNullFields": "false"}).alias("msg_value"),
    )


def encode_averages(
    averages: DataFrame, n_partitions: int = DEFAULT_PARTITIONS
) -> DataFrame:
    """Encode each row of ``msg_key``, ``msg_ts``, window bounds and ``average`` as a JSON message with no offset."""
    payload = F.struct(
        "average", F.col("start_ms").alias("start"), F.col("end_ms").alias("end")
    )
    return averages.select(
        partition_for(F.col("msg_key"), n_partitions).alias("partition_no"),
        "msg_ts",
        "msg_key",
        F.to_json(payload).alias("msg_value"),
    )
