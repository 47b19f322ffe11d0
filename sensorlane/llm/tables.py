"""Helpers for reading corpus tables, checkpointing intermediate results and building document keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlane.sources.filesystem import SharedPath
from sensorlane.sources.workspace import materialize

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
DOCUMENT_KEY_TYPE = "struct<doc_id: bigint, digest: bigint>"

_MIN_TASK_BYTES = 1 << 19
# Spark can already split files that are larger than a typical Parquet row group.
_ROW_GROUP_BYTES = 128 << 20
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a directory.

    A small table with few files is repartitioned across the cores, as text processing costs far more than the shuffle.
    """
    path = f"{data_dir}/{name}.parquet"
    n_cores = spark.sparkContext.defaultParallelism
    df = spark.read.parquet(path)
    n_files = len(df.inputFiles())
    n_bytes = SharedPath(spark, path).n_bytes()
    n_partitions = min(n_cores, n_bytes // _MIN_TASK_BYTES)
    return (
        df.repartition(n_partitions)
        if 2 * n_files <= n_partitions and n_bytes < n_files * _ROW_GROUP_BYTES
        else df
    )


def document_key() -> Column:
    """Build a key that identifies a document even if ``doc_id`` is null or non-unique. Duplicate rows share a key."""
    # Match the stored type exactly, so joins on the key need no cast and can reuse an earlier shuffle.
    return F.struct("doc_id", F.xxhash64("text")).cast(DOCUMENT_KEY_TYPE)


def checkpoint_and_clean_shuffle(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint directory and delete the shuffle files used to compute it.

    Spark would otherwise keep them until its next garbage collection, so shuffle files from all phases would pile up.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_SETTING)
    conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        return materialize(df, label)
    finally:
        conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> list:
    """Collect a small model or plan DataFrame to the driver. Raise ``ValueError`` if it exceeds ``max_rows`` rows."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"There are more than {max_rows} {description}")
    return rows
