"""File system operations used by the jobs, backed by Spark's Hadoop FileSystem API."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

from pyspark.sql import SparkSession


class SharedPath:
    """A path on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, uri: str):
        self.spark = spark
        self.uri = uri

    @cached_property
    def _path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.uri)

    @cached_property
    def _files(self):
        return self._path.getFileSystem(
            self.spark.sparkContext._jsc.hadoopConfiguration()
        )

    @property
    def name(self) -> str:
        return self.uri.rpartition("/")[2]

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self.spark, f"{self.uri}/{name}")

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def names(self, pattern: str) -> Iterator[str]:
        """Yield the base names of paths under this directory that match the glob ``pattern``, in descending path order.

        Names are fetched lazily, so a caller that stops early avoids the cost of fetching them all.
        """
        statuses = self._files.globStatus((self / pattern)._path) or []
        return (
            statuses[index].getPath().getName()
            for index in reversed(range(len(statuses)))
        )

    def files(self) -> Iterator[tuple[SharedPath, int]]:
        """Recursively yield every file, including hidden ones, with its modification time in epoch milliseconds."""
        for status in self._files.listStatus(self._path):
            path = SharedPath(self.spark, status.getPath().toString())
            yield from (
                path.files()
                if status.isDirectory()
                else [(path, status.getModificationTime())]
            )

    def n_bytes(self) -> int:
        return self._files.getContentSummary(self._path).getLength()

    def copy(self, target: SharedPath) -> None:
        """Copy this file to ``target``."""
        copy = self.spark._jvm.org.apache.hadoop.fs.FileUtil.copy
        copy(
            self._files,
            self._path,
            target._files,
            target._path,
            False,
            False,
            self._files.getConf(),
        )

    def create(self) -> None:
        """Create this directory and its parents if they do not exist."""
        self._files.mkdirs(self._path)

    def touch(self) -> None:
        self._files.createNewFile(self._path)

    def rename(self, target: SharedPath) -> None:
        """Move this file or directory to ``target``, which must not exist yet."""
        self._files.mkdirs(target._path.getParent())
        if target.exists() or not self._files.rename(self._path, target._path):
            raise OSError(f"Cannot move {self.uri} to {target.uri}")

    def remove(self) -> None:
        self._files.delete(self._path, True)
