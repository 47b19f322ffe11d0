"""Kafka-backed streams. Requires Spark's ``spark-sql-kafka-0-10`` connector on the classpath."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlane.schemas import DEFAULT_PARTITIONS

CONNECTOR = "kafka"

# The connector sets the record timestamp to the send time, so the event time is stored in a header.
EVENT_TIME_HEADER = "event-time-us"
IDENTITY_HEADER = "identity"


def _header(name: str) -> Column:
    """Return the string value of a record's last header called ``name``, or null if there is none."""
    values = F.filter("headers", lambda header: header["key"] == name)["value"]
    return F.try_element_at(values, F.lit(-1)).cast("string")


def _identity(columns: Sequence[str]) -> Column:
    return F.to_json(F.struct(*columns))


def from_records(records_df: DataFrame) -> DataFrame:
    """Convert Kafka records to messages, decoding the key and value as UTF-8.

    Records without an event-time header, such as those from other producers, fall back to the record timestamp.
    """
    event_time = F.timestamp_micros(_header(EVENT_TIME_HEADER).try_cast("bigint"))
    return records_df.select(
        F.col("partition").cast("bigint").alias("partition_no"),
        F.col("offset").alias("msg_offset"),
        F.coalesce(event_time, "timestamp").alias("msg_ts"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("msg_value"),
    )


def to_records(
    messages_df: DataFrame,
    n_partitions: int = DEFAULT_PARTITIONS,
    dedup_keys: Sequence[str] = (),
) -> DataFrame:
    """Convert messages to Kafka records in partition ``partition_no`` mod ``n_partitions``, or 0 without that column."""
    headers = {EVENT_TIME_HEADER: F.unix_micros("msg_ts").cast("string")}
    if dedup_keys:
        headers[IDENTITY_HEADER] = _identity(dedup_keys)
    header_structs = (
        F.struct(F.lit(name).alias("key"), value.cast("binary").alias("value"))
        for name, value in headers.items()
    )
    partition = (
        F.pmod("partition_no", F.lit(n_partitions))
        if "partition_no" in messages_df.columns
        else F.lit(0)
    )
    return messages_df.select(
        F.col("msg_key").alias("key"),
        F.col("msg_value").alias("value"),
        partition.cast("int").alias("partition"),
        F.array(*header_structs).alias("headers"),
    )


@dataclass(frozen=True)
class KafkaTopic:
    """A ``Stream`` backed by a Kafka topic with ``n_partitions`` partitions. Writes are at-least-once.

    ``start`` sets the starting offsets of a new subscription: ``earliest``, ``latest``, or the connector's JSON of
    per-partition offsets. A subscription with a checkpoint resumes from it instead. ``options`` are passed through
    to the connector, for example ``kafka.security.protocol``, ``minPartitions`` or ``maxOffsetsPerTrigger``.
    """

    spark: SparkSession
    servers: str
    topic: str
    start: str = "earliest"
    options: Mapping[str, str] = field(default_factory=dict)
    n_partitions: int = DEFAULT_PARTITIONS

    def read_options(self) -> dict[str, str]:
        # Topics have few partitions. Splitting their offset ranges lets a large batch use the whole cluster.
        defaults = {"maxRecordsPerPartition": "1000000", "includeHeaders": "true"}
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.topic,
            **defaults,
            **self.options,
        }

    def subscribe_options(self) -> dict[str, str]:
        # Without a rate limit, the whole backlog would be read in one micro-batch.
        return {
            "maxOffsetsPerTrigger": "200000000",
            **self.read_options(),
            "startingOffsets": self.start,
        }

    def write_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.topic,
            "kafka.acks": "all",
            **self.options,
        }

    def read(self) -> DataFrame:
        return from_records(self._records())

    def subscribe(self) -> DataFrame:
        return from_records(
            self.spark.readStream.format(CONNECTOR)
            .options(**self.subscribe_options())
            .load()
        )

    def send(self, messages_df: DataFrame, dedup_keys: Sequence[str] = ()) -> None:
        records_df = to_records(messages_df, self.n_partitions, dedup_keys)
        records_df.write.format(CONNECTOR).options(**self.write_options()).save(
            mode="append"
        )

    def append(self, df: DataFrame, batch_id: int) -> bool:
        self.send(df)
        return True

    def append_new(self, df: DataFrame, dedup_keys: Sequence[str]) -> None:
        """Append rows whose ``dedup_keys`` match no identity header. Only records still in retention are checked."""
        existing_keys_df = self._records().select(
            _header(IDENTITY_HEADER).alias("_held")
        )
        self.send(
            df.join(
                existing_keys_df, _identity(dedup_keys) == F.col("_held"), "left_anti"
            ),
            dedup_keys,
        )

    def _records(self) -> DataFrame:
        return self.spark.read.format(CONNECTOR).options(**self.read_options()).load()
