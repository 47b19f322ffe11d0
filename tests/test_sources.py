"""Tests for stream folders, keyed tables, checkpoint directories and Kafka record mapping."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from sensorlane import schemas
from sensorlane.sources import kafka
from sensorlane.sources.replay import BATCHES_SETTING, Replay
from sensorlane.sources.state import (
    MicroBatchState,
    KeyedTable,
    merge_latest,
    merge_sum,
)
from sensorlane.sources.streams import StreamFolder
from sensorlane.sources.workspace import CHECKPOINT_SETTING, materialize, shared_root
from tests.support import (
    assert_rows,
    at,
    make_df,
    message,
    collect_sorted_rows,
    settings,
)

COUNTS = "key string, n bigint"


def test_append_skips_duplicate_batch_id(spark, tmp_path):
    folder = StreamFolder(spark, str(tmp_path / "stream"), COUNTS)
    assert collect_sorted_rows(folder.read()) == []
    assert folder.append(make_df(spark, [("a", 1)], COUNTS), 0)
    assert not folder.append(make_df(spark, [("b", 2)], COUNTS), 0)
    assert collect_sorted_rows(folder.read()) == [("a", 1)]


def test_failed_append_commits_no_data(spark, tmp_path):
    folder = StreamFolder(spark, str(tmp_path), COUNTS)
    failing_df = spark.range(100).selectExpr(
        "'a' as key", "if(id = 99, raise_error('lost'), id) as n"
    )
    with pytest.raises(Exception, match="lost"):
        folder.append(failing_df, 0)
    assert (
        list(folder.newest_first()) == [] and collect_sorted_rows(folder.read()) == []
    )


def test_assigned_offsets_are_unique_and_increase_across_batches(spark, tmp_path):
    folder = StreamFolder(spark, str(tmp_path), "msg_offset bigint, batch bigint")
    for batch_id, size in enumerate([50, 0, 1, 50]):
        folder.append(
            spark.range(size).select(F.lit(batch_id).cast("bigint").alias("batch")),
            batch_id,
        )
    offsets, batches = zip(*collect_sorted_rows(folder.read()))
    assert len(set(offsets)) == 101 and list(batches) == sorted(batches)


def test_table_applies_inserts_updates_and_deletes_across_snapshots(spark, tmp_path):
    schema = "key string, value string, version bigint"
    merge = merge_latest(["key"], ["version"])
    table = KeyedTable(
        spark, str(tmp_path), schema, merge, deleted="value is null", snapshot_every=2
    )
    changes = [("a", "1"), ("b", "2"), ("a", None), ("c", None), ("a", "")]
    for batch_id, change in enumerate(changes):
        table.upsert(make_df(spark, [(*change, batch_id)], schema), batch_id)
    assert list(table.snapshots.versions.newest_first()) == [3, 1]
    assert collect_sorted_rows(table.read()) == [("a", "", 4), ("b", "2", 1)]
    assert collect_sorted_rows(table.read(through=2)) == [("b", "2", 1)]
    assert collect_sorted_rows(table.read(through=-1)) == []


def test_keep_history_allows_time_travel_after_snapshots_expire(spark, tmp_path):
    table = KeyedTable(
        spark,
        str(tmp_path),
        COUNTS,
        merge_sum(["key"]),
        snapshot_every=1,
        keep_history=True,
    )
    for batch_id in (0, 3, 4, 9, 10):
        table.upsert(make_df(spark, [("a", 1)], COUNTS), batch_id)
    assert list(table.snapshots.versions.newest_first()) == [10, 9, 4]
    assert [
        collect_sorted_rows(table.read(through=version)) for version in (3, 8, None)
    ] == [[("a", 2)], [("a", 3)], [("a", 5)]]


def test_table_prunes_changes_covered_by_all_retained_snapshots(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), COUNTS, merge_sum(["key"]), snapshot_every=2
    )
    for batch_id in range(11):
        table.upsert(make_df(spark, [("a", 1)], COUNTS), batch_id)
    assert list(table.snapshots.versions.newest_first()) == [9, 7, 5]
    assert list(table.changes.newest_first()) == [10, 9, 8, 7, 6]
    assert [
        collect_sorted_rows(table.read(through=version)) for version in (6, None)
    ] == [[("a", 7)], [("a", 11)]]
    with pytest.raises(ValueError, match="no longer"):
        table.read(through=4)


def test_append_raises_when_offsets_could_collide(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("sensorlane.sources.streams._MAX_TASKS", 4)
    folder = StreamFolder(spark, str(tmp_path), "msg_offset bigint, id bigint")
    folder.append(spark.range(0, 40, numPartitions=4), 0)
    assert folder.read().select("msg_offset").distinct().count() == 40
    with pytest.raises(Exception, match="No unique offsets"):
        folder.append(spark.range(0, 40, numPartitions=5), 1)


def test_batch_and_load_upserts_are_idempotent(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), COUNTS, merge_sum(["key"]), snapshot_every=2
    )
    for _ in range(2):
        table.upsert(make_df(spark, [("a", 1)], COUNTS), 0)
    for name, n in [
        ("tuesday", 10),
        ("monday/*", 100),
        ("tuesday", 10),
        ("monday/*", 100),
    ]:
        table.upsert_load(make_df(spark, [("a", n)], COUNTS), name)
    assert collect_sorted_rows(table.read()) == [("a", 111)]


def test_state_prunes_only_versions_written_by_current_run(spark, tmp_path):
    MicroBatchState(spark, str(tmp_path), COUNTS).save(
        make_df(spark, [("earlier run", 0)], COUNTS), 0
    )
    state = MicroBatchState(spark, str(tmp_path), COUNTS)
    for batch_id in range(6):
        state.save(make_df(spark, [("this run", batch_id)], COUNTS), batch_id)
    assert list(state.versions.newest_first()) == [5, 4, 3, 0]
    assert collect_sorted_rows(state.read(before=5)) == [("this run", 4)]


def test_replay_delivers_rows_exactly_once_in_order(spark):
    log = [message(offset**3, 0, "a", partition=offset % 3) for offset in range(60)]
    replay = Replay(spark, "test", n_batches=4)
    stream = replay.of_log(make_df(spark, reversed(log)), "log")
    batches = [
        [
            offset
            for offset, in collect_sorted_rows(
                stream.read_batches([batch_id]).select("msg_offset")
            )
        ]
        for batch_id in replay
    ]
    assert (
        sum(batches, []) == [offset for _, offset, *_ in log]
        and min(map(len, batches)) >= 10
    )
    assert_rows(stream.read(), log)


def test_replay_uses_configured_batch_count(spark):
    with settings(spark, {BATCHES_SETTING: "7"}):
        replay = Replay(spark, "test")
    stream = replay.of_log(spark.range(700), "log", arrival="id")
    assert list(replay) == list(range(7)) and stream.read().count() == 700


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(10), "test").inputFiles()
    assert files and all(spark.conf.get(CHECKPOINT_SETTING) in file for file in files)


@pytest.mark.parametrize(
    ("master", "configured", "expected"),
    [("yarn", "hdfs://shared/", "hdfs://shared"), ("yarn", None, None)],
)
def test_cluster_requires_configured_checkpoint_dir(master, configured, expected):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    session = SimpleNamespace(
        conf={CHECKPOINT_SETTING: configured}, sparkContext=context
    )
    if expected:
        assert shared_root(session) == expected
    else:
        with pytest.raises(ValueError, match=CHECKPOINT_SETTING):
            shared_root(session)


def test_local_session_creates_default_checkpoint_dir():
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: checkpoint_dirs[-1] if checkpoint_dirs else None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    assert Path(shared_root(SimpleNamespace(conf={}, sparkContext=context))).is_dir()


def test_kafka_round_trip_preserves_partition_and_timestamp(spark):
    messages = [(3, 7, at(0.000001), "kühl", None)]
    records = kafka.to_records(make_df(spark, messages)).withColumns(
        {
            "key": F.expr("binary(key)"),
            "value": F.expr("binary(value)"),
            "offset": F.lit(7).cast("bigint"),
        }
    )
    records = records.withColumn("timestamp", F.lit(at(999)))
    assert (
        kafka.from_records(records).dtypes == make_df(spark, [], schemas.MESSAGE).dtypes
    )
    assert collect_sorted_rows(kafka.from_records(records)) == messages
    headerless_records = records.withColumn(
        "headers", F.when(F.lit(False), F.col("headers"))
    )
    assert collect_sorted_rows(kafka.from_records(headerless_records)) == [
        (3, 7, at(999), "kühl", None)
    ]
    assert (
        kafka.to_records(make_df(spark, messages), n_partitions=2).first()["partition"]
        == 1
    )


def test_kafka_options(spark):
    # The broker address is a placeholder; no connection is made.
    topic = kafka.KafkaTopic(
        spark,
        "broker.invalid:9092",
        "readings",
        "latest",
        {"kafka.security.protocol": "SSL"},
    )
    common_options = {
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "kafka.security.protocol": "SSL",
    }
    assert (
        topic.subscribe_options().items()
        >= {
            **common_options,
            "subscribe": "readings",
            "startingOffsets": "latest",
        }.items()
    )
    assert topic.write_options() == {
        **common_options,
        "topic": "readings",
        "kafka.acks": "all",
    }
