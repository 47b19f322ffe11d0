"""SparkSession setup for the library's jobs. These settings affect only performance and display, not results."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Static settings that Spark reads only at session startup.
STARTUP_SETTINGS = {
    # Recording the Python call site of every column expression triples the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A single micro-batch generates more classes than the default codegen cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Disable the Spark UI so that jobs do not open a web port unless configured to.
    "spark.ui.enabled": "false",
}

SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Unlike the default INT96, this type has column statistics, so timestamp filters can skip Parquet row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def create_session(
    name: str = "sensorlane", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session, applying ``SQL_DEFAULTS`` for keys not set in ``settings`` or the cluster config."""
    spark = (
        SparkSession.builder.appName(name)
        .config(map={**STARTUP_SETTINGS, **(settings or {})})
        .getOrCreate()
    )
    defaults = dict(SQL_DEFAULTS)
    if spark.sparkContext.master.startswith("local"):
        # Streaming state cannot be coalesced, so the default 200 partitions would put 200 state stores on one machine.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark
