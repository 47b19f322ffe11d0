"""The end-to-end application: listener, prefix log, alerts, allowlist validation and averages over one sensor stream."""

from __future__ import annotations

import json
import threading
import time
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, field
from datetime import UTC, datetime
from functools import partial, reduce
from urllib.parse import parse_qs, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sensorlane import schemas
from sensorlane.concurrency import together
from sensorlane.operators.closing import NO_GRACE
from sensorlane.operators.codec import drop_null_keys
from sensorlane.operators.windows import count_windows
from sensorlane.sources.kafka import KafkaTopic
from sensorlane.sources.replay import Replay
from sensorlane.sources.streams import Stream, StreamFolder
from sensorlane.sources.tables import read_table
from sensorlane.streaming.alerts import AlertLog, LowVoltageAlerts, ThrottledAlerts
from sensorlane.streaming.allowed import (
    AllowedTable,
    LiveAllowedJoin,
    Rekey,
    ValiditySplit,
    ValidSensorLog,
)
from sensorlane.streaming.archive import Archiver
from sensorlane.streaming.average_consumers import AverageLog, LatestAverages
from sensorlane.streaming.averages import ClosedWindowAverages, RunningAverages
from sensorlane.streaming.job import DecodingJob, Forward, StreamJob
from sensorlane.streaming.logs import HashPrefixLog, ReadingLog
from sensorlane.streaming.sensor_state import LatestState, Sessions
from sensorlane.streaming.traffic import ActiveSensors, ChattyKeys, ResendFilter

STREAM_SCHEMAS = {
    schemas.RECEIVED_SENSOR_DATA: schemas.MESSAGE,
    schemas.LOW_VOLTAGE_ALERT: schemas.MESSAGE,
    schemas.ALLOWED_SENSOR_IDS: schemas.LOADED_ID,
    schemas.ALLOWED_SENSOR_IDS_KEYED: schemas.LOG_ENTRY,
    schemas.AVERAGE_TEMPS: schemas.MESSAGE,
}

# Restart queries at this interval, because a running query lists every batch that has arrived since it started.
RENEWAL_SECONDS = 3600
LATE_START = datetime(2025, 3, 11, tzinfo=UTC)

# Factories for the jobs that can be enabled in the config. Each takes the application and the job's root directory.
OPTIONAL_JOBS: Mapping[str, Callable[[SensorApplication, str], StreamJob]] = {
    "active-sensors": lambda app, root: ActiveSensors(app.sensors, root),
    "archive": lambda app, root: Archiver(app.sensors, root),
    "chatty-keys": lambda app, root: ChattyKeys(app.sensors, root),
    "closed-windows": lambda app, root: ClosedWindowAverages(app.sensors, root),
    "latest-averages": lambda app, root: LatestAverages(
        app.streams[schemas.AVERAGE_TEMPS], root
    ),
    "latest-state": lambda app, root: LatestState(app.sensors, root),
    "live-allowed-join": lambda app, root: LiveAllowedJoin(
        app.sensors, root, app.streams[schemas.ALLOWED_SENSOR_IDS]
    ),
    "resend-filter": lambda app, root: ResendFilter(app.sensors, root),
    "sessions": lambda app, root: Sessions(app.sensors, root),
    "throttled-alerts": lambda app, root: ThrottledAlerts(app.sensors, root),
    "validity-split": lambda app, root: ValiditySplit(
        app.sensors, root, app.allowed.table
    ),
}


@dataclass(frozen=True)
class ApplicationConfig:
    """Configuration for the application's storage and its five streams.

    Attributes:
        root: a directory on shared storage for checkpoints, state, logs and quarantined messages.
        streams: maps each stream name to a directory or ``kafka://host:port[,host:port]/topic[?partitions=12]``.
            Defaults to ``<root>/<name>``; a Kafka URL without a topic uses the stream name.
        start: starting offsets for new sensor stream subscriptions: ``earliest``, ``latest``, or explicit offsets for
            a Kafka topic. Checkpointed offsets always take precedence. The other streams are read from the beginning,
            because the tables built from them must be complete.
        kafka_options: additional options for the Kafka connector.
        extras: names of the ``OPTIONAL_JOBS`` to enable. Each stores its files in ``<root>/<name>``.
        listener_start: starting offsets for the listener. Defaults to ``start``.
        window_retention_ms: how long window totals are retained; indefinitely by default. See ``RunningAverages``.
    """

    root: str
    streams: Mapping[str, str] = field(default_factory=dict)
    start: str = "earliest"
    kafka_options: Mapping[str, str] = field(default_factory=dict)
    extras: Sequence[str] = ()
    listener_start: str | None = None
    window_retention_ms: int | None = None

    def __post_init__(self):
        if unknown := sorted(set(self.streams) - set(STREAM_SCHEMAS)):
            raise ValueError(
                f"Unknown streams {unknown}; the application has {sorted(STREAM_SCHEMAS)}"
            )
        if unknown := sorted(set(self.extras) - set(OPTIONAL_JOBS)):
            raise ValueError(
                f"Unknown extras {unknown}; the application has {sorted(OPTIONAL_JOBS)}"
            )

    @classmethod
    def from_json(cls, text: str) -> ApplicationConfig:
        return cls(**json.loads(text))

    def open(self, spark: SparkSession, name: str, start: str | None = None) -> Stream:
        """Open the named stream. If given, ``start`` overrides the starting offsets for new subscriptions."""
        location = self.streams.get(name, f"{self.root}/{name}")
        start = start or (
            self.start if name == schemas.RECEIVED_SENSOR_DATA else "earliest"
        )
        url = urlsplit(location)
        if url.scheme != "kafka":
            return StreamFolder(spark, location, STREAM_SCHEMAS[name], start)
        n_partitions = int(
            parse_qs(url.query).get("partitions", [schemas.DEFAULT_PARTITIONS])[0]
        )
        return KafkaTopic(
            spark,
            url.netloc,
            url.path.strip("/") or name,
            start,
            self.kafka_options,
            n_partitions,
        )


class SharedSubscription(DecodingJob):
    """Reads and decodes the sensor stream once, then fans out to several jobs that write their outputs concurrently."""

    def __init__(self, source: Stream, root: str, jobs: Sequence[DecodingJob]):
        super().__init__(source, root)
        self.paths = jobs

    def consume(self, records: DataFrame, batch_id: int) -> None:
        together(
            self.spark, *(partial(job.consume, records, batch_id) for job in self.paths)
        )


class SensorApplication:
    """Orchestrates all streaming jobs. The listener and the optional jobs track their own offsets."""

    def __init__(self, spark: SparkSession, config: ApplicationConfig):
        self.spark = spark
        self.streams = {name: config.open(spark, name) for name in STREAM_SCHEMAS}
        root = config.root
        self.sensors = sensors = self.streams[schemas.RECEIVED_SENSOR_DATA]
        keyed_ids = self.streams[schemas.ALLOWED_SENSOR_IDS_KEYED]
        averages = self.streams[schemas.AVERAGE_TEMPS]

        self.rekey = Rekey(
            self.streams[schemas.ALLOWED_SENSOR_IDS], f"{root}/rekey", keyed_ids
        )
        self.allowed = AllowedTable(keyed_ids, f"{root}/allowed-table")
        listener_source = config.open(
            spark, schemas.RECEIVED_SENSOR_DATA, config.listener_start
        )
        self.listener = ReadingLog(listener_source, f"{root}/listener")
        self.prefix_log = HashPrefixLog(sensors, f"{root}/hash-prefix")
        self.valid_log = ValidSensorLog(
            sensors, f"{root}/valid-sensors", self.allowed.table
        )
        self.alert_log = AlertLog(sensors, f"{root}/alert-trace")
        self.alerting = LowVoltageAlerts(
            sensors, f"{root}/alerting", self.streams[schemas.LOW_VOLTAGE_ALERT]
        )
        self.averaging = RunningAverages(
            sensors, f"{root}/averaging", averages, NO_GRACE, config.window_retention_ms
        )
        fan_out_jobs = [
            self.averaging.accepting,
            self.prefix_log,
            self.valid_log,
            self.alert_log,
            self.alerting,
        ]
        self.processing = SharedSubscription(
            sensors, f"{root}/processing", fan_out_jobs
        )
        self.average_log = AverageLog(
            averages, f"{root}/average-log", has_repeats=False
        )
        self.extras = {
            name: OPTIONAL_JOBS[name](self, f"{root}/{name}") for name in config.extras
        }

    def load_allowed_ids(self) -> None:
        """Update the allowlist table with all available IDs."""
        self.rekey.catch_up()
        self.allowed.catch_up()

    def catch_up(self) -> None:
        """Process all available input through every job, allowed IDs first, then stop."""
        for step in self.steps():
            step()

    def steps(self) -> list[Callable[[], None]]:
        """Return the steps of ``catch_up`` in dependency order; each reads the previous step's output."""
        downstream_jobs = (self.average_log, *self.extras.values())
        return [
            partial(
                together, self.spark, self.listener.catch_up, self._process_readings
            ),
            self.averaging.publishing.catch_up,
            partial(together, self.spark, *(job.catch_up for job in downstream_jobs)),
        ]

    def _process_readings(self) -> None:
        self.load_allowed_ids()
        self.processing.catch_up()

    @contextmanager
    def running(
        self, trigger_interval: str = "5 seconds"
    ) -> Iterator[list[StreamingQuery]]:
        """Run all jobs for the duration of the ``with`` block and yield their queries, upstream first."""
        self.load_allowed_ids()
        with ExitStack() as stack:
            queries = []
            core_jobs = (
                self.rekey,
                self.allowed,
                self.listener,
                self.processing,
                self.averaging.publishing,
            )
            for job in (*core_jobs, self.average_log, *self.extras.values()):
                queries.append(job.start(trigger_interval))
                stack.callback(queries[-1].stop)
            yield queries

    def run(
        self,
        trigger_interval: str = "5 seconds",
        stop_event: threading.Event | None = None,
    ) -> None:
        """Run until ``stop_event`` is set or a job fails. The error is raised after all other jobs have stopped."""
        stop_event = stop_event or threading.Event()
        while not stop_event.is_set():
            with self.running(trigger_interval) as queries:
                restart_deadline = time.monotonic() + RENEWAL_SECONDS
                while (
                    all(query.isActive for query in queries)
                    and time.monotonic() < restart_deadline
                ):
                    if stop_event.wait(timeout=1):
                        return
                terminated_queries = [query for query in queries if not query.isActive]
            for query in terminated_queries:
                query.awaitTermination()
            if terminated_queries:
                return

    def tally(self) -> DataFrame:
        """Return the row count of each output per key."""

        def count_by_key(output: Stream) -> DataFrame:
            return output.read().groupBy("msg_key").count()

        outputs = {
            "n_received": count_by_key(self.listener.log),
            "n_hash_prefix": count_by_key(self.prefix_log.log),
            "n_alerts": count_by_key(self.alerting.alerts),
            "n_valid": count_by_key(self.valid_log.log),
            "n_windows": count_windows(
                self.average_log.log.read(), self.averaging.rule.windows
            ),
            "n_rejected": count_by_key(self.processing.quarantine),
        }
        labelled_dfs = (
            drop_null_keys(counts).withColumn("output", F.lit(name))
            for name, counts in outputs.items()
        )
        agg_exprs = (
            F.expr(f"sum(if(output = '{name}', count, 0)) as {name}")
            for name in outputs
        )
        return reduce(DataFrame.union, labelled_dfs).groupBy("msg_key").agg(*agg_exprs)


def _create_app_with_allowed_ids(
    spark: SparkSession, data_dir: str, config: ApplicationConfig
) -> SensorApplication:
    """Create an application and seed its raw ID stream with the stored allowed IDs."""
    application = SensorApplication(spark, config)
    null_lineage_columns = dict.fromkeys(
        ("file_id", "line_no"), F.lit(None).cast("bigint")
    )
    raw_ids = read_table(spark, data_dir, "allowed_ids").withColumns(
        null_lineage_columns
    )
    application.streams[schemas.ALLOWED_SENSOR_IDS].append(raw_ids, 0)
    return application


def _drain(queries: Sequence[StreamingQuery]) -> None:
    for query in queries:
        query.processAllAvailable()


def sensor_application_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the sensor log through the application, restarting between batches, and return output counts per key.

    The jobs filter independently, so sensors that are not on the allowlist still produce alerts and windows.
    """
    replay = Replay(spark, "application")
    streams = {
        schemas.RECEIVED_SENSOR_DATA: replay.of_table(
            data_dir, "sensor_messages"
        ).root.uri
    }
    application = _create_app_with_allowed_ids(
        spark, data_dir, ApplicationConfig(replay.root, streams)
    )
    replay.run_chain(*application.steps())
    return application.tally()


def late_start_application_stream(
    spark: SparkSession, data_dir: str, cutoff: datetime = LATE_START
) -> DataFrame:
    """Start the application on a backlog, with the listener at the latest offsets, and return the lines of four outputs.

    Each partition's backlog is everything before its first message timestamped at or after ``cutoff``. The other jobs
    process the backlog, while the listener's ``received`` output only has messages that arrived after it first started.
    """
    log_df = read_table(spark, data_dir, "sensor_messages")
    end_offsets = (
        log_df.filter(F.col("msg_ts") >= cutoff)
        .groupBy("partition_no")
        .agg(F.min("msg_offset").alias("backlog_end"))
    )
    # Safe to broadcast: one row per log partition.
    joined_df = log_df.join(F.broadcast(end_offsets), "partition_no", "left")
    replay = Replay(spark, "late-start")
    sensors = replay.of_log(
        joined_df.filter("msg_offset >= backlog_end").drop("backlog_end"),
        schemas.RECEIVED_SENSOR_DATA,
    )
    sensors.append(
        joined_df.filter("backlog_end is null or msg_offset < backlog_end"), 0
    )

    application = _create_app_with_allowed_ids(
        spark, data_dir, ApplicationConfig(replay.root, listener_start="latest")
    )
    application.catch_up()
    replay.run_chain(*application.steps())
    outputs = {
        "received": application.listener.log.read(),
        "hash_prefix": application.prefix_log.log.read(),
        "alert": application.alerting.alerts.read().withColumnRenamed(
            "msg_value", "message"
        ),
        "valid": application.valid_log.log.read(),
    }
    output_columns = (*schemas.LOG_POSITION, "message")
    labelled_dfs = (
        df.select(F.lit(name).alias("output_name"), *output_columns)
        for name, df in outputs.items()
    )
    return reduce(DataFrame.union, labelled_dfs)


def live_broker_run(
    spark: SparkSession, data_dir: str, config: ApplicationConfig | None = None
) -> DataFrame:
    """Smoke-test a new deployment by starting the application and publishing the stored logs while it runs.

    ``config`` specifies the Kafka topics and starting offsets; if omitted, directories are used instead of topics.
    Unlike ``SensorApplication.run``, this stops once the log is consumed. Returns the message count per key for
    each of the five streams.
    """
    replay = Replay(spark, "live-run")
    application = _create_app_with_allowed_ids(
        spark, data_dir, config or ApplicationConfig(f"{replay.root}/application")
    )
    producer = Forward(
        replay.of_table(data_dir, "sensor_messages"),
        f"{replay.root}/producer",
        application.sensors,
    )
    with application.running("200 milliseconds") as queries:
        # A subscription starting at "latest" must resolve its starting offsets before the first message is sent.
        _drain(queries)
        for _ in replay:
            producer.catch_up()
            _drain(queries)
    streams = application.streams.items()
    labelled_dfs = (
        stream.read().select(F.lit(name).alias("stream"), "msg_key")
        for name, stream in streams
    )
    return (
        reduce(DataFrame.union, labelled_dfs)
        .groupBy("stream", "msg_key")
        .agg(F.count("*").alias("n_messages"))
    )
