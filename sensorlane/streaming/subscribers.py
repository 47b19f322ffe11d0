"""Independent subscribers of the sensor stream that resume from committed offsets."""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlane.concurrency import together
from sensorlane.operators import codec
from sensorlane.operators.traffic import get_committed_offsets
from sensorlane.sources.replay import Replay
from sensorlane.sources.streams import Stream
from sensorlane.sources.tables import read_table
from sensorlane.sources.workspace import store
from sensorlane.streaming.job import StreamJob
from sensorlane.streaming.progress import ConsumerOffsets

DELIVERY = "subscriber string, partition_no bigint, msg_offset bigint, id string"


class Subscriber(StreamJob):
    """Delivers unread readings to its own output folder and tracks its own offsets.

    ``committed_offsets`` holds the initial ``next_offset`` per ``subscriber`` and partition. Partitions without a
    committed offset are read from the earliest message.
    """

    def __init__(
        self, source: Stream, root: str, name: str, committed_offsets: DataFrame
    ):
        # Hash the name to get a safe folder name: names may differ only in case or contain any character.
        super().__init__(
            source,
            f"{root}/subscriber-{hashlib.sha256(name.encode()).hexdigest()[:24]}",
        )
        self.name = name
        self.delivered = self.folder("delivered", DELIVERY)
        initial_offsets = committed_offsets.filter(F.col("subscriber") == name).select(
            "partition_no", "next_offset"
        )
        self.positions = ConsumerOffsets(
            self.spark, f"{self.root}/positions", initial=initial_offsets
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        readings = codec.readings(
            self.positions.flag_unread(batch, batch_id).filter("unread")
        )
        self.delivered.append(
            readings.withColumn("subscriber", F.lit(self.name)), batch_id
        )
        self.positions.advance(batch, batch_id)


def resume_subscribers_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the sensor log to each subscriber from its last committed offsets and return the delivered readings.

    The latest commit applies even if it rewinds the offset. No subscriber's progress or failure affects another's.
    """
    replay = Replay(spark, "subscribers")
    source = replay.of_table(data_dir, "sensor_messages")
    commits = read_table(spark, data_dir, "subscriber_commits")
    committed_offsets = store(
        get_committed_offsets(commits), f"{replay.root}/committed"
    )
    # Each subscriber runs as a separate streaming query. The subscriber count does not grow with data volume.
    names = [
        row.subscriber
        for row in committed_offsets.select("subscriber").distinct().collect()
    ]
    subscribers = [
        Subscriber(source, replay.root, name, committed_offsets) for name in names
    ]
    for _ in replay:
        together(spark, *(subscriber.catch_up for subscriber in subscribers))
    deliveries = (subscriber.delivered.read() for subscriber in subscribers)
    return reduce(
        DataFrame.union, deliveries, replay.folder("no-deliveries", DELIVERY).read()
    )
