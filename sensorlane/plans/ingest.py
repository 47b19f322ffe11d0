"""Ingestion jobs: publish submissions, decode messages and load allowlist id files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlane import schemas
from sensorlane.operators import codec, id_lists
from sensorlane.sources.streams import Stream, StreamFolder, staging
from sensorlane.sources.tables import read_table
from sensorlane.sources.workspace import (
    materialize,
    new_workspace,
    parquet_writer,
    store,
)


def publish(submissions: DataFrame, stream: Stream) -> None:
    """Publish submissions as JSON messages keyed by sensor id, skipping those already in the stream."""
    stream.append_new(codec.encode_submissions(submissions), ["msg_offset"])


def decode(
    messages: DataFrame, readings: StreamFolder, quarantine: StreamFolder
) -> None:
    """Decode new messages, appending valid ones to ``readings`` and invalid ones to ``quarantine``.

    A single write, partitioned by validity, feeds both sinks. They must therefore be on the same file system, and
    their files contain the columns of both schemas.
    """
    sinks = {"is_reading=true": readings, "is_reading=false": quarantine}
    for sink in sinks.values():
        if sink.next_batch_id() > 0:
            messages = messages.join(
                sink.read(), list(schemas.LOG_POSITION), "left_anti"
            )
    decoded = codec.clear_valid_payloads(codec.decode_messages(messages))
    columns = dict.fromkeys([*readings.schema.names, *quarantine.schema.names])
    output_df = decoded.select(*columns, F.isnull("reason").alias("is_reading"))
    with staging(readings.root) as staging_dir:
        parquet_writer(output_df).partitionBy("is_reading").parquet(staging_dir.uri)
        for partition in staging_dir.names("is_reading=*"):
            (staging_dir / partition).rename(
                sinks[partition].batch_path(sinks[partition].next_batch_id())
            )


def materialize_readings(messages: DataFrame, *fields: str) -> DataFrame:
    """Materialize keyed readings with only the given payload ``fields``, so repeated reads do not decode again."""
    readings = codec.keyed_readings(messages).select(
        *schemas.LOG_POSITION, "msg_ts", "msg_key", *fields
    )
    return materialize(readings, "readings")


def load_ids(lines: DataFrame, stream: Stream) -> None:
    """Publish the numbered ``lines`` of id files as unkeyed messages, skipping those already in the stream."""
    stream.append_new(id_lists.lines_to_messages(lines), ["file_id", "line_no"])


def publish_readings(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Publish all submissions to the sensor stream, and return the written messages with their parsed payloads.

    Submissions are deduplicated. All of a sensor's messages go to the same partition, which preserves their order.
    """
    root = store_dir or new_workspace(spark, "publish")
    stream = StreamFolder(
        spark, f"{root}/{schemas.RECEIVED_SENSOR_DATA}", schemas.MESSAGE
    )
    publish(read_table(spark, data_dir, "sensor_submissions"), stream)
    payload = F.from_json("msg_value", "id string, temperature double, voltage double")
    return (
        stream.read()
        .withColumn("payload", payload)
        .selectExpr(
            "msg_offset as submission_id",
            "partition_no",
            "msg_ts",
            "msg_key",
            "msg_value",
            "payload.*",
        )
    )


def decode_readings(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Decode the sensor log into a stored table of typed readings and return it. Invalid messages are quarantined.

    If ``strict``, an invalid message instead fails the job with its partition and offset, and nothing is written.
    """
    root = store_dir or new_workspace(spark, "decode")
    readings = StreamFolder(spark, f"{root}/readings", schemas.READING)
    messages = read_table(spark, data_dir, "sensor_messages")
    if strict:
        readings.append_new(codec.strict_readings(messages), schemas.LOG_POSITION)
    else:
        decode(
            messages,
            readings,
            StreamFolder(spark, f"{root}/quarantine", schemas.REJECTED_MESSAGE),
        )
    return readings.read()


def quarantine_bad_messages(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Quarantine undecodable messages, unmodified and with a rejection reason, so they do not block processing.

    ``reason`` is ``null_value``, ``malformed``, ``bad_id`` or ``bad_number``, whichever applies first.
    """
    decoded = codec.decode_messages(read_table(spark, data_dir, "sensor_messages"))
    return store(
        codec.rejected(decoded), store_dir or new_workspace(spark, "quarantine")
    )


def load_allowed_id_files(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load every uploaded file into the unkeyed id stream, one message per line, and return the written messages.

    Lines are loaded verbatim, including blank, whitespace-padded and duplicate lines.
    """
    root = store_dir or new_workspace(spark, "load-ids")
    stream = StreamFolder(
        spark, f"{root}/{schemas.ALLOWED_SENSOR_IDS}", schemas.LOADED_ID
    )
    load_ids(
        id_lists.explode_file_lines(read_table(spark, data_dir, "allowed_id_files")),
        stream,
    )
    return stream.read().select("file_id", "line_no", "msg_key", "msg_value")
