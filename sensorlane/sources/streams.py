"""The ``Stream`` interface and a file-based implementation that stores batches as Parquet directories."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sensorlane.sources.filesystem import SharedPath
from sensorlane.sources.workspace import parquet_writer

BATCHES_PER_RANGE = 1000

# monotonically_increasing_id() stores the row index within a task in this many low bits.
_ROW_BITS = 33
_MAX_TASKS = 1 << 20


class Stream(Protocol):
    """An append-only log that jobs write to and subscribe to: a ``StreamFolder`` or a ``KafkaTopic``."""

    spark: SparkSession

    def read(self) -> DataFrame:
        """Read the stream's current contents as a batch DataFrame."""

    def subscribe(self) -> DataFrame:
        """Read the stream as a streaming DataFrame."""

    def append(self, df: DataFrame, batch_id: int) -> bool:
        """Append a micro-batch's output. Return False if the stream detects that the batch was already written.

        Messages without ``msg_offset`` are assigned offsets greater than all existing ones.
        """

    def append_new(self, df: DataFrame, dedup_keys: Sequence[str]) -> None:
        """Append a batch job's output, skipping rows whose ``dedup_keys`` are known to exist in the stream."""


def _with_offsets(df: DataFrame, first_offset: int) -> DataFrame:
    """Add unique offsets without a shuffle. Row indexes are interleaved across tasks to conserve the 64-bit range.

    The write fails if it has more than ``_MAX_TASKS`` tasks or if an offset would overflow.
    """
    task_index = F.shiftright("msg_offset", _ROW_BITS)
    row_index = F.col("msg_offset").bitwiseAND((1 << _ROW_BITS) - 1)
    offset = F.when(
        task_index < _MAX_TASKS,
        F.try_add(row_index * _MAX_TASKS + task_index, F.lit(first_offset)),
    )
    overflow_error = F.raise_error(
        F.lit(f"No unique offsets are left, or the batch has over {_MAX_TASKS} tasks")
    )
    numbered_df = df.withColumn("msg_offset", F.monotonically_increasing_id())
    return numbered_df.withColumn("msg_offset", F.coalesce(offset, overflow_error))


def _glob_numbers_from(min_value: int, width: int) -> str:
    """Build a glob that matches numbers of at least ``min_value``, zero-padded to ``width`` digits."""
    digits = f"{min_value:0{width}d}"
    greater_globs = (
        f"{digits[:index]}[{int(digit) + 1}-9]*"
        for index, digit in enumerate(digits)
        if digit != "9"
    )
    return _glob_any_of([digits, *greater_globs])


def _glob_any_of(patterns: Iterable[str]) -> str:
    return "{" + ",".join(dict.fromkeys(patterns)) + "}"


def read_folders(
    spark: SparkSession, schema: StructType, folders: Iterable[SharedPath]
) -> DataFrame:
    """Read the given Parquet directories, or return an empty DataFrame if there are none."""
    if paths := [folder.uri for folder in folders]:
        return spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)
    null_exprs = (
        f"cast(null as {field.dataType.simpleString()}) as `{field.name}`"
        for field in schema
    )
    return spark.range(0).selectExpr(*null_exprs).filter("false")


@contextmanager
def staging(root: SharedPath) -> Iterator[SharedPath]:
    """Yield a unique hidden staging path under ``root``. It is deleted on exit, along with any remaining contents."""
    staging_dir = root / f"_staged-{uuid.uuid4().hex}"
    try:
        yield staging_dir
    finally:
        staging_dir.remove()


class StreamFolder:
    """A stream stored as one subdirectory per batch, with exactly-once appends for one writer at a time.

    Each batch is written to a hidden staging directory and committed by renaming it, so readers never see a partial
    batch. Retries after a failure are detected by batch ID. Like streaming checkpoints, this requires a file system
    with atomic directory renames. Batches are grouped in ranges of 1,000, so finding the latest ones does not list
    the full history. ``start`` is the starting position of a new subscription: ``earliest`` or ``latest``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        start: str = "earliest",
    ):
        if start not in ("earliest", "latest"):
            raise ValueError(
                f"The folder {path} can only be read from its beginning or its end, not from {start}"
            )
        self.spark = spark
        self.root = SharedPath(spark, path)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.start = start

    def batch_path(self, batch_id: int) -> SharedPath:
        return (
            self.root
            / f"range-{batch_id // BATCHES_PER_RANGE:09d}/batch-{batch_id:012d}"
        )

    def newest_first(self, end_id: int | None = None) -> Iterator[int]:
        """Yield committed batch IDs in descending order, limited to those below ``end_id`` if given."""
        for range_dir in self.root.names("range-*"):
            if (
                end_id is None
                or int(range_dir.removeprefix("range-")) * BATCHES_PER_RANGE < end_id
            ):
                batch_ids = (
                    int(name.removeprefix("batch-"))
                    for name in self.root.names(f"{range_dir}/batch-*")
                )
                yield from (
                    batch_id
                    for batch_id in batch_ids
                    if end_id is None or batch_id < end_id
                )

    def next_batch_id(self) -> int:
        return next(self.newest_first(), -1) + 1

    def has_label(self, label: str) -> bool:
        """Return whether a batch was appended with this label."""
        return any(self.root.names(f"range-*/batch-*/_{label}"))

    def read(self) -> DataFrame:
        return read_folders(
            self.spark, self.schema, [self.root] if self.root.exists() else []
        )

    def read_batches(self, batch_ids: Iterable[int]) -> DataFrame:
        """Read the given batches, which must be committed."""
        return read_folders(self.spark, self.schema, map(self.batch_path, batch_ids))

    def subscribe(self, start_id: int = 0) -> DataFrame:
        """Read existing and future batches from ``start_id`` onward as a streaming DataFrame."""
        return self._stream(
            _glob_numbers_from(start_id // BATCHES_PER_RANGE, 9),
            _glob_numbers_from(start_id, 12),
        )

    def subscribe_to(self, batch_ids: Sequence[int]) -> DataFrame:
        """Read only the given batches as a streaming DataFrame."""
        range_glob = _glob_any_of(
            f"{batch_id // BATCHES_PER_RANGE:09d}" for batch_id in batch_ids
        )
        return self._stream(
            range_glob, _glob_any_of(f"{batch_id:012d}" for batch_id in batch_ids)
        )

    def append(self, df: DataFrame, batch_id: int, label: str | None = None) -> bool:
        target_dir = self.batch_path(batch_id)
        if target_dir.exists():
            return False
        if "msg_offset" in self.schema.names and "msg_offset" not in df.columns:
            df = _with_offsets(df, self._next_offset())
        with staging(self.root) as staging_dir:
            parquet_writer(df.select(*self.schema.names)).parquet(staging_dir.uri)
            if label:
                (staging_dir / f"_{label}").touch()
            staging_dir.rename(target_dir)
        return True

    def append_new(self, df: DataFrame, dedup_keys: Sequence[str]) -> None:
        batch_id = self.next_batch_id()
        if batch_id > 0:
            df = df.join(self.read(), list(dedup_keys), "left_anti")
            if df.isEmpty():
                return
        self.append(df, batch_id)

    def _stream(self, range_glob: str, batch_glob: str) -> DataFrame:
        pattern = f"{self.root.uri}/range-{range_glob}/batch-{batch_glob}"
        return self.spark.readStream.schema(self.schema).parquet(
            pattern, recursiveFileLookup=True
        )

    def _next_offset(self) -> int:
        for batch_id in self.newest_first():
            max_offset = (
                self.read_batches([batch_id]).agg(F.max("msg_offset")).first()[0]
            )
            if max_offset is not None:
                return max_offset + 1
        return 0
