"""Tests for the physical plan properties that jobs depend on at scale."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from sensorlane import catalog
from sensorlane.operators import changelog, codec
from sensorlane.sources.replay import Replay
from sensorlane.sources.tables import read_table
from sensorlane.streaming.archive import Archiver
from tests.support import (
    MIDNIGHT_MS,
    assert_rows,
    at,
    final_plan,
    make_df,
    message,
    settings,
)

JOBS = catalog.jobs()
NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def test_payload_is_parsed_once_with_multiple_filters(spark, small_tables):
    readings = codec.keyed_readings(read_table(spark, small_tables, "sensor_messages"))
    plan = final_plan(readings.filter("voltage < 3 and temperature > 0 and id <> 'x'"))
    assert plan.count("from_json(") == 1
    assert "PushedFilters: [IsNotNull(msg_key)]" in plan


def test_readings_are_exploded_into_windows_after_last_shuffle(spark, small_tables):
    plan = final_plan(JOBS["hopping_average_backfill"](spark, small_tables))
    assert plan.index("explode(sequence(") < plan.index("Exchange")
    assert (
        "ReadSchema: struct<msg_ts:timestamp,msg_key:string,msg_value:string>" in plan
    )


def test_rank_limit_is_applied_before_shuffle(spark, small_tables):
    plan = final_plan(JOBS["hottest_sensors_per_window"](spark, small_tables))
    assert re.search(r"WindowGroupLimit .* Partial", plan)


def test_late_readings_are_detected_without_shuffling_the_log(spark, small_tables):
    plan = final_plan(JOBS["no_grace_replay"](spark, small_tables))
    scan_to_aggregate = plan[plan.index("partial_count(1)") : plan.index("FileScan")]
    assert "BroadcastHashJoin" in scan_to_aggregate and not re.search(
        "Exchange|Sort", scan_to_aggregate
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_skew_join_splits_hot_key_when_table_cannot_be_broadcast(spark, how):
    df = spark.range(300_000).selectExpr(
        "if(id % 3 = 0, 'hot', string(id)) as msg_key", "md5(string(id)) as filler"
    )
    changes = spark.range(1000).selectExpr(
        "id msg_offset", "now() msg_ts", "string(id) msg_key", "'site' msg_value"
    )
    skew_settings = {
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "256k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    with settings(spark, {**NO_BROADCASTS, **skew_settings}):
        joined = changelog.with_current_site(df, changes, how=how)
        assert "skew=true" in final_plan(joined.agg(F.max("filler"), F.max("site")))
        aggregated = joined.groupBy("msg_key").agg(
            F.max(F.concat("filler", "site")).alias("last")
        )
        assert "skew=true" in final_plan(aggregated.filter("last = ''"))


@pytest.mark.parametrize(
    "name",
    [
        "decode_readings",
        "average_changelog",
        "late_drop_audit",
        "asof_site_lookup",
        "site_hopping_average",
        "user_window_aggregate",
    ],
)
def test_job_parses_each_payload_once_with_hot_keys(
    spark, odd_tables, hot_keys, monkeypatch, name
):
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path):
        plans.append(writer._df._jdf.queryExecution().sparkPlan().toString())
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    plans.append(final_plan(JOBS[name](spark, odd_tables)))
    assert sum(plan.count("from_json(") for plan in plans) == 1


def test_replay_and_compaction_do_not_sort_messages(spark, root, monkeypatch):
    messages = [
        message(offset, 0 if offset else 3600, str(offset**5)) for offset in range(2000)
    ]
    replay = Replay(spark, "test")
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path):
        plans.append(writer._df._jdf.queryExecution().sparkPlan().toString())
        original_write(writer, path)

    def run_with_plan_capture(action):
        with monkeypatch.context() as patch:
            patch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
            patch.setattr(
                DataFrameWriter,
                "partitionBy",
                lambda *_: pytest.fail("A partitioned write sorts its rows"),
            )
            return action()

    job = Archiver(
        run_with_plan_capture(lambda: replay.of_log(make_df(spark, messages), "log")),
        root,
    )
    replay.run(job)
    job.file_bytes = (
        sum(part.n_bytes() for part in job.hours.parts(MIDNIGHT_MS)) // 2 + 1
    )
    run_with_plan_capture(job.merge)
    assert len(plans) > replay.n_batches and not any("Sort" in plan for plan in plans)
    rows_per_file = (
        job.read(end=at(3600)).groupBy(F.input_file_name()).count().collect()
    )
    assert len(rows_per_file) == 2 and all(row["count"] > 800 for row in rows_per_file)
    assert_rows(job.read().drop("hour_start"), messages)
