"""Repair and redrive quarantined messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlane import schemas
from sensorlane.operators import codec
from sensorlane.sources.streams import Stream, StreamFolder
from sensorlane.sources.tables import read_table
from sensorlane.sources.workspace import materialize, new_workspace

_POSITION = list(schemas.LOG_POSITION)
_JSON_WHITE_SPACE = " \t\r\n"


class Quarantine:
    """Dead-letter store of the ``rejected`` messages any job has written to ``path``, minus those ``released``."""

    def __init__(self, spark: SparkSession, path: str):
        self.rejected = StreamFolder(spark, path, schemas.REJECTED_MESSAGE)
        self.released = StreamFolder(
            spark, f"{path}-released", "partition_no bigint, msg_offset bigint"
        )

    def read(self) -> DataFrame:
        """Return the messages still in quarantine, unmodified."""
        return self.rejected.read().join(self.released.read(), _POSITION, "left_anti")

    def redrive(self, repair_expr: Column, target: Stream) -> DataFrame:
        """Repair quarantined messages, publish those that now decode to ``target``, and release them.

        ``repair_expr`` computes the new payload from a message's columns and ``reason``. Messages are released only
        after they are published, and publishing is idempotent, so a run can be retried after failing at any point.
        Returns the log positions of the messages still in quarantine, each with its current rejection ``reason``.
        """
        repaired = self.read().withColumn("msg_value", repair_expr).drop("reason")
        validated = materialize(
            codec.decode_messages(repaired).select(*repaired.columns, "reason"),
            "repaired",
        )
        recovered = validated.filter("reason is null").drop("reason")
        target.append_new(recovered, _POSITION)
        self.released.append_new(recovered, _POSITION)
        return validated.filter("reason is not null").select(*_POSITION, "reason")


def id_from_key() -> Column:
    """Build a repair that appends the key as ``id`` to keyed ``bad_id`` payloads. The last duplicate field is used."""
    payload = F.rtrim("msg_value", F.lit(_JSON_WHITE_SPACE))
    json_prefix = F.rtrim(
        F.left(payload, F.length(payload) - 1), F.lit(_JSON_WHITE_SPACE)
    )
    separator = F.when(json_prefix.endswith("{"), "").otherwise(",")
    id_suffix = F.substr(F.to_json(F.struct(F.col("msg_key").alias("id"))), F.lit(2))
    is_repairable = (F.col("reason") == "bad_id") & F.isnotnull("msg_key")
    return F.when(is_repairable, F.concat(json_prefix, separator, id_suffix)).otherwise(
        F.col("msg_value")
    )


def redrive_quarantined_messages(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Redrive quarantined messages, replacing missing or invalid ids with the message key, and report each outcome.

    ``outcome`` is ``recovered``, with the published message's decoded values, or ``kept``, with a rejection reason.
    """
    root = store_dir or new_workspace(spark, "redrive")
    quarantine = Quarantine(spark, f"{root}/quarantine")
    rejected = codec.rejected(
        codec.decode_messages(read_table(spark, data_dir, "sensor_messages"))
    )
    quarantine.rejected.append_new(rejected, _POSITION)
    stream = StreamFolder(spark, f"{root}/recovered-sensor-data", schemas.MESSAGE)
    reasons = quarantine.redrive(id_from_key(), stream)

    failed = (
        quarantine.read()
        .drop("msg_value", "reason")
        .withColumn("outcome", F.lit("kept"))
        .join(reasons, _POSITION)
    )
    recovered = codec.readings(stream.read()).withColumn("outcome", F.lit("recovered"))
    return failed.unionByName(recovered, allowMissingColumns=True)
