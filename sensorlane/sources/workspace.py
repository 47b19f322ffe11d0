"""Working directories on the cluster's shared storage."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Parquet attempts dictionary encoding on every column. On these mostly unique ones, it wastes a third of the write.
_HIGH_CARDINALITY_COLUMNS = (
    "msg_offset",
    "msg_ts",
    "msg_value",
    "message",
    "submission_id",
    "sent_at",
    "temperature_sum",
    "average",
)


def shared_root(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local sessions fall back to a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="sensorlane-"))
    return sc.getCheckpointDir()


def new_workspace(spark: SparkSession, label: str) -> str:
    """Return a unique working directory path."""
    return f"{shared_root(spark)}/sensorlane/{label}-{uuid.uuid4().hex}"


def parquet_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer for ``df`` with Parquet dictionary encoding disabled on high-cardinality columns."""
    return df.write.options(
        **{
            f"parquet.enable.dictionary#{name}": "false"
            for name in _HIGH_CARDINALITY_COLUMNS
        }
    )


def store(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a new Parquet table and read it back. Fails if ``path`` exists."""
    parquet_writer(df).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Compute ``df`` once and truncate its lineage by writing it to shared storage, which survives executor loss.

    The planner then knows its actual size and broadcasts it exactly when it is small enough.
    """
    return store(df, new_workspace(df.sparkSession, label))
