"""Base classes for streaming jobs: checkpointed subscriptions, message decoding and quarantine."""

from __future__ import annotations

import threading
from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from sensorlane import schemas
from sensorlane.concurrency import together
from sensorlane.operators import codec
from sensorlane.sources.streams import Stream, StreamFolder
from sensorlane.sources.subscriptions import create_subscription

# Lets Spark coalesce the small partitions of a cached batch, which would otherwise each be written as a file.
COALESCE_CACHE_SETTINGS = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
}

# A decoded batch is cached for only a few writes, and compression would account for a third of the caching time.
UNCOMPRESSED_CACHE_SETTINGS = {
    **COALESCE_CACHE_SETTINGS,
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
}

# For jobs that use Spark's state store: keep state on disk instead of the heap, and upload only the changelog.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count for progress metrics costs a lookup on every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # These jobs run in update mode, so a no-data batch would have nothing to write.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}

_QUERY_START_LOCK = threading.Lock()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for reuse across a micro-batch's outputs. Partitions lost by an executor are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def _temporary_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` the user has not set, so that a query can copy them at startup."""
    with _QUERY_START_LOCK:
        unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


class StreamJob(ABC):
    """A stream subscriber that stores its checkpoint, state and outputs under the ``root`` directory.

    After a failure, Spark retries the unfinished micro-batch with the same batch ID. Writes are idempotent because
    each sink skips IDs it has already written, so a job can be stopped at any point and restarted on the same ``root``.
    """

    output_mode = "append"
    settings: Mapping[str, str] = COALESCE_CACHE_SETTINGS

    def __init__(self, source: Stream, root: str):
        self.spark = source.spark
        self.source = source
        self.root = root
        self.subscription = create_subscription(source, f"{root}/bookmark")
        # A stopped query's last foreachBatch call may still be running when the next query retries that micro-batch.
        self._one_batch_at_a_time = threading.Lock()

    def rows(self, messages: DataFrame) -> DataFrame:
        """Transform the source's streaming DataFrame before its micro-batches are passed to ``process``."""
        return messages

    @abstractmethod
    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Write the outputs of one micro-batch."""

    def folder(self, name: str, schema: str) -> StreamFolder:
        """Return an output folder under the job's ``root``."""
        return StreamFolder(self.spark, f"{self.root}/{name}", schema)

    def may_have_news(self) -> bool:
        return self.subscription.may_have_news()

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Run indefinitely if given a trigger ``interval`` such as ``"5 seconds"``, else process the available input.

        A backlog too large for one micro-batch is processed first, in order, in chunks of whole source batches.
        """
        for chunk in self.subscription.backlog():
            self._start_query(chunk, None).awaitTermination()
        return self._start_query(self.subscription.rest(), interval)

    def catch_up(self) -> None:
        """Process all input that has arrived since the job last ran, then stop."""
        if self.may_have_news():
            with self.subscription.catching_up():
                self.start().awaitTermination()

    def _start_query(self, messages: DataFrame, interval: str | None) -> StreamingQuery:
        def process_batch(batch: DataFrame, batch_id: int) -> None:
            with self._one_batch_at_a_time:
                if interval:
                    self.subscription.note_live_batch()
                self.process(batch, batch_id)

        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.rows(messages)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(process_batch)
            .trigger(**trigger)
        )
        with _temporary_defaults(self.spark, self.settings):
            return writer.start(checkpointLocation=f"{self.root}/checkpoint")


class StatefulJob(StreamJob):
    """A job whose ``rows`` are the updates of an aggregation in Spark's state store."""

    output_mode = "update"
    settings = ROCKSDB_STATE_SETTINGS

    @abstractmethod
    def write(self, updates: DataFrame, batch_id: int) -> bool:
        """Write one micro-batch's updates. Return False if the sink already has the batch and did not evaluate it."""

    def process(self, batch: DataFrame, batch_id: int) -> None:
        if not self.write(batch, batch_id):
            # The state store only commits evaluated batches, so force evaluation even though the sink skipped this one.
            batch.write.format("noop").mode("append").save()


class Forward(StreamJob):
    """Forwards source rows to the ``target`` stream."""

    def __init__(self, source: Stream, root: str, target: Stream):
        super().__init__(source, root)
        self.target = target

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.target.append(batch, batch_id)


class DecodingJob(StreamJob):
    """A subscriber that decodes each message once and routes invalid messages to ``quarantine``."""

    settings = UNCOMPRESSED_CACHE_SETTINGS

    def __init__(self, source: Stream, root: str):
        super().__init__(source, root)
        self.quarantine = self.folder("quarantine", schemas.REJECTED_MESSAGE)

    def decode(self, messages: DataFrame) -> DataFrame:
        """Add the payload fields and a rejection ``reason`` (null if valid). Decodes sensor messages by default."""
        return codec.decode_messages(messages)

    @abstractmethod
    def consume(self, records: DataFrame, batch_id: int) -> None:
        """Write the outputs for the valid records of one micro-batch."""

    def process(self, batch: DataFrame, batch_id: int) -> None:
        with cached(codec.clear_valid_payloads(self.decode(batch))) as decoded:
            self.write(decoded, batch_id)

    def write(self, decoded: DataFrame, batch_id: int) -> None:
        """Write the job's outputs and the quarantined messages concurrently."""
        together(
            self.spark,
            lambda: self.consume(
                decoded.filter("reason is null").drop("msg_value", "reason"), batch_id
            ),
            lambda: self.quarantine.append(codec.rejected(decoded), batch_id),
        )
