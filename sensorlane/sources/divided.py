"""Partitioned storage whose partitions, such as hours or hash buckets, are read and overwritten independently."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Iterator, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sensorlane.concurrency import together
from sensorlane.sources.filesystem import SharedPath
from sensorlane.sources.streams import StreamFolder, read_folders, staging
from sensorlane.sources.workspace import parquet_writer

_OVERWRITE_MARKER = "_whole"


class PartitionedFolder:
    """A dataset with one stream folder per value of the integer ``partition_col``, which is not stored in the files.

    Each batch (part) appends to or overwrites its partition. It is committed with an atomic rename, so readers see
    each row once even if a writer fails. The next write deletes superseded batches that this instance wrote.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, partition_col: str):
        self.spark = spark
        self.root = SharedPath(spark, path)
        self.schema = StructType.fromDDL(schema)
        self.column = partition_col
        self._written: dict[int, list[SharedPath]] = {}
        self._replaced: list[tuple[int, SharedPath]] = []

    def divisions(self) -> list[int]:
        return self._divisions_in(self.root)

    def parts(self, partition: int, before: int | None = None) -> Iterator[SharedPath]:
        """Yield a partition's active batch folders, newest first, optionally as they were prior to batch ``before``."""
        folder = self._folder(partition)
        for batch_dir in map(folder.batch_path, folder.newest_first(before)):
            yield batch_dir
            if self.is_whole(batch_dir):
                return

    @staticmethod
    def is_whole(batch_dir: SharedPath) -> bool:
        return (batch_dir / _OVERWRITE_MARKER).exists()

    def read(
        self, partitions: Iterable[int] | None = None, before: int | None = None
    ) -> DataFrame:
        """Read the given partitions, or all of them by default. Other partitions are pruned without being listed."""
        partitions = self.divisions() if partitions is None else partitions
        batch_dirs = (
            batch_dir
            for partition in partitions
            for batch_dir in self.parts(partition, before)
        )
        return read_folders(self.spark, self.schema, batch_dirs)

    def write(
        self, df: DataFrame, batch_id: int, replacing: Collection[int] = ()
    ) -> list[int]:
        """Append ``df`` to its partitions, overwriting those in ``replacing``, and return the affected partitions.

        Batch ids must increase. Partitions that already contain this batch are skipped, so retries are idempotent.
        """
        while self._replaced and self._replaced[0][0] < batch_id:
            self._replaced.pop(0)[1].remove()
        return self._write(df, lambda partition: batch_id, replacing)

    def rewrite(self, df: DataFrame) -> list[int]:
        """Overwrite each partition present in ``df``, using its next batch id, and return the affected partitions."""
        return self._write(df, self._next_part_no, None)

    def merge(
        self, file_counts: Mapping[int, int], repartition_cols: Sequence[str]
    ) -> None:
        """Compact each partition in ``file_counts`` into that many files, distributing rows by ``repartition_cols``.

        Each partition is written separately, so rows stream to files without a sort and no task buffers a whole file.
        """

        def compact(partition: int, staging_dir: SharedPath) -> None:
            df = self.read([partition])
            n_files = file_counts[partition]
            repartitioned = (
                df.repartition(n_files, *repartition_cols)
                if n_files > 1
                else df.coalesce(1)
            )
            parquet_writer(repartitioned).parquet(
                (staging_dir / f"{self.column}={partition}").uri
            )

        with staging(self.root) as staging_dir:
            largest_first = sorted(file_counts, key=file_counts.get, reverse=True)
            together(
                self.spark,
                *(
                    partial(compact, partition, staging_dir)
                    for partition in largest_first
                ),
            )
            self._publish(staging_dir, self._next_part_no, None)

    def _write(
        self,
        df: DataFrame,
        get_batch_id: Callable[[int], int],
        replacing: Collection[int] | None,
    ) -> list[int]:
        with staging(self.root) as staging_dir:
            parquet_writer(df.select(*self.schema.names, self.column)).partitionBy(
                self.column
            ).parquet(staging_dir.uri)
            return self._publish(staging_dir, get_batch_id, replacing)

    def _publish(
        self,
        staging_dir: SharedPath,
        get_batch_id: Callable[[int], int],
        replacing: Collection[int] | None,
    ) -> list[int]:
        replacing = self._divisions_in(staging_dir) if replacing is None else replacing
        for partition in replacing:
            (staging_dir / f"{self.column}={partition}/{_OVERWRITE_MARKER}").touch()
        partitions = self._divisions_in(staging_dir)
        for partition in partitions:
            target = self._folder(partition).batch_path(
                batch_id := get_batch_id(partition)
            )
            if not target.exists():
                (staging_dir / f"{self.column}={partition}").rename(target)
                if partition in replacing:
                    self._replaced += (
                        (batch_id, batch_dir)
                        for batch_dir in self._written.pop(partition, ())
                    )
                self._written.setdefault(partition, []).append(target)
        return partitions

    def _next_part_no(self, partition: int) -> int:
        return self._folder(partition).next_batch_id()

    def _folder(self, partition: int) -> StreamFolder:
        return StreamFolder(
            self.spark, f"{self.root.uri}/{self.column}={partition}", self.schema
        )

    def _divisions_in(self, folder: SharedPath) -> list[int]:
        return sorted(
            int(name.partition("=")[2]) for name in folder.names(f"{self.column}=*")
        )
