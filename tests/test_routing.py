"""Tests for user-defined routing branches and record rules."""

from __future__ import annotations

from pyspark.sql import functions as F

from sensorlane import schemas
from sensorlane.operators import codec
from sensorlane.operators.routing import (
    RecordRules,
    apply_rules,
    assign_first_matching_branch,
    for_each,
    python_rule,
)
from sensorlane.plans.custom_logic import write_branches
from sensorlane.sources.streams import StreamFolder
from sensorlane.streaming.job import DecodingJob
from tests.support import assert_rows, make_df, message


def test_rows_are_partitioned_by_first_matching_branch(spark, tmp_path):
    df = make_df(spark, [(1,), (5,), (50,), (None,)], "n bigint")
    branches = {
        "small": F.col("n") < 3,
        "medium": F.col("n") < 10,
        "never": F.col("n") < 2,
    }
    assert_rows(
        write_branches(df, branches, str(tmp_path / "out")),
        [(1, "small"), (5, "medium")],
    )
    assert_rows(spark.read.parquet(str(tmp_path / "out" / "branch=medium")), [(5,)])


def test_rules_and_action_accept_python_callables(spark, tmp_path):
    rules = RecordRules(
        keep=python_rule(
            lambda key, reading: key != "muted" and reading.voltage.is_integer(),
            "boolean",
        ),
        map_value=python_rule(lambda reading: f"{reading.temperature:+.0f}", "string"),
        join=python_rule(lambda value, site: f"{value} in {site.title()}", "string"),
        select_key=python_rule(lambda key, value: key[::-1], "string"),
    )
    readings = [("ab", 7.2, 3), ("ab", 8, 3.5), ("muted", 9, 3), ("x", 1, 3)]
    messages = [message(offset, 0, *reading) for offset, reading in enumerate(readings)]
    sites = make_df(
        spark, [("ab", "cellar"), ("muted", "attic")], "msg_key string, site string"
    )
    action = for_each(
        lambda record: (tmp_path / f"{record.msg_offset}-{record.key}").write_text(
            record.value
        )
    )
    apply_rules(codec.readings(make_df(spark, messages)), sites, rules, action)
    assert {file.name: file.read_text() for file in tmp_path.iterdir()} == {
        "0-ba": "+7 in Cellar"
    }


def test_branch_routing_works_in_custom_streaming_job(spark, tmp_path):
    class TemperatureRouter(DecodingJob):
        def consume(self, records, batch_id):
            branches = {
                "frost": F.col("temperature") < 0,
                "cool": F.col("temperature") < 10,
            }
            for name in branches:
                branch_records = assign_first_matching_branch(records, branches).filter(
                    F.col("branch") == name
                )
                self.folder(name, schemas.READING).append(branch_records, batch_id)

    job = TemperatureRouter(
        StreamFolder(spark, str(tmp_path / "source"), schemas.MESSAGE),
        str(tmp_path / "weather"),
    )
    for offset, temperature in enumerate([-3, 4, 25]):
        job.source.append(
            make_df(spark, [message(offset, 0, "a", temperature)]), offset
        )
        job.catch_up()
    for name, temperature in [("frost", -3.0), ("cool", 4.0)]:
        assert_rows(
            job.folder(name, schemas.READING).read().select("temperature"),
            [(temperature,)],
        )
