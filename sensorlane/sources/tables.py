"""Read the Parquet input tables with explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorlane import schemas

SCHEMAS = {
    "sensor_messages": schemas.MESSAGE,
    "sensor_submissions": schemas.SUBMISSION,
    "allowed_id_files": schemas.ID_FILE,
    "allowed_ids": schemas.LOG_ENTRY,
    "allowed_changes": schemas.LOG_ENTRY,
    "average_messages": schemas.MESSAGE,
    "old_sensor_messages": schemas.MESSAGE,
    "subscriber_commits": schemas.COMMIT,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a directory."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
