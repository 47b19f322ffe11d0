"""Replay stored logs as streams."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sensorlane import schemas
from sensorlane.concurrency import together
from sensorlane.sources.filesystem import SharedPath
from sensorlane.sources.streams import StreamFolder
from sensorlane.sources.tables import read_table
from sensorlane.sources.workspace import new_workspace, parquet_writer

# Maps each stored log table to the stream it was copied from.
STREAM_BY_TABLE = {
    "sensor_messages": schemas.RECEIVED_SENSOR_DATA,
    "allowed_ids": schemas.ALLOWED_SENSOR_IDS,
    "allowed_changes": schemas.ALLOWED_SENSOR_IDS_KEYED,
    "average_messages": schemas.AVERAGE_TEMPS,
    "sensor_submissions": "sensor-submissions",
}

# Number of replay batches when the caller does not specify one.
BATCHES_SETTING = "spark.sensorlane.replayBatches"
DEFAULT_BATCHES = 3

# Below this row count, the per-file overhead outweighs the gain in read parallelism.
_MIN_FILE_ROWS = 20_000


class Resumable(Protocol):
    def catch_up(self) -> None:
        """Process the input that has arrived since the last call."""


def split_log(
    log_df: DataFrame, arrival: str, n_splits: int
) -> tuple[list[Column], int]:
    """Return predicates that split a log into consecutive, similarly sized ``arrival`` ranges, and its row count."""
    if n_splits == 1:
        return [F.lit(True)], log_df.count()
    quantiles = [index / n_splits for index in range(1, n_splits)]
    bounds, n_rows = log_df.agg(
        F.percentile_approx(arrival, quantiles, 30 * n_splits), F.count("*")
    ).first()
    lower_predicates = [
        F.lit(True),
        *(F.col(arrival) > bound for bound in bounds or ()),
    ]
    upper_predicates = [
        *(F.col(arrival) <= bound for bound in bounds or ()),
        F.lit(True),
    ]
    return [
        lower & upper for lower, upper in zip(lower_predicates, upper_predicates)
    ], n_rows


class Replay:
    """Replays stored logs, unchanged and in arrival order, into stream folders in a new workspace.

    Each log is split into ``n_batches`` batches of roughly equal size, regardless of log or cluster size.
    Each iteration publishes the next batch of every log, so the loop body controls what runs between batches::

        for _ in replay:
            job.catch_up()
    """

    def __init__(self, spark: SparkSession, label: str, n_batches: int | None = None):
        self.spark = spark
        self.root = new_workspace(spark, label)
        self.n_batches = n_batches or int(
            spark.conf.get(BATCHES_SETTING, str(DEFAULT_BATCHES))
        )
        self._staged: list[tuple[StreamFolder, SharedPath]] = []

    def folder(self, name: str, schema: str | StructType) -> StreamFolder:
        """Return an empty stream in the replay's workspace for a job's output."""
        return StreamFolder(self.spark, f"{self.root}/{name}", schema)

    def of_log(
        self, log_df: DataFrame, name: str, arrival: str = "msg_offset"
    ) -> StreamFolder:
        """Stage ``log_df`` in batches ordered by the ``arrival`` column and return the stream that will receive them."""
        predicates, n_rows = split_log(log_df, arrival, self.n_batches)
        # Cap the rows per file so that a log with a few large partitions still yields enough files for all cores.
        rows_per_file = max(
            math.ceil(
                n_rows / self.spark.sparkContext.defaultParallelism / self.n_batches
            ),
            _MIN_FILE_ROWS,
        )
        staging_dir = SharedPath(self.spark, f"{self.root}/_waiting/{name}")

        def stage_batch(batch_no: int, batch_df: DataFrame) -> None:
            if not batch_df.isEmpty():
                writer = parquet_writer(batch_df).option(
                    "maxRecordsPerFile", rows_per_file
                )
                writer.parquet((staging_dir / f"batch_no={batch_no}").uri)

        # Write each batch separately. A single partitioned write would first sort the messages in every task.
        together(
            self.spark,
            *(
                partial(stage_batch, batch_no, log_df.filter(predicate))
                for batch_no, predicate in enumerate(predicates)
            ),
        )
        stream = self.folder(name, log_df.schema)
        self._staged.append((stream, staging_dir))
        return stream

    def of_table(self, data_dir: str, table: str) -> StreamFolder:
        """Stage an input table and return the stream that will receive it."""
        arrival = "submission_id" if table == "sensor_submissions" else "msg_offset"
        return self.of_log(
            read_table(self.spark, data_dir, table), STREAM_BY_TABLE[table], arrival
        )

    def __iter__(self) -> Iterator[int]:
        first_ids = [stream.next_batch_id() for stream, _ in self._staged]
        for batch_no in range(self.n_batches):
            for (stream, staging_dir), first_id in zip(self._staged, first_ids):
                batch_dir = staging_dir / f"batch_no={batch_no}"
                if batch_dir.exists():
                    batch_dir.rename(stream.batch_path(first_id + batch_no))
            yield batch_no

    def run(self, *jobs: Resumable) -> None:
        """Replay all batches through ``jobs`` sequentially. Jobs stop after each batch and resume from checkpoints."""
        for _ in self:
            for job in jobs:
                job.catch_up()

    def run_chain(self, *steps: Callable[[], None]) -> None:
        """Replay all batches through concurrent ``steps``, each consuming the previous one's output a batch behind."""
        for _ in self:
            together(self.spark, *steps)
        for start_index in range(1, len(steps)):
            together(self.spark, *steps[start_index:])
