"""Tests for long-running streaming jobs: crash recovery, backlog processing and long batch histories."""

from __future__ import annotations

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import StreamingQueryException

from sensorlane import schemas
from sensorlane.operators.closing import NO_GRACE
from sensorlane.operators.fold import exponential_smoothing
from sensorlane.sources.filesystem import SharedPath
from sensorlane.sources.state import KeyedTable, merge_latest
from sensorlane.sources.streams import StreamFolder
from sensorlane.sources.subscriptions import MAX_BATCH_BYTES_SETTING
from sensorlane.streaming import (
    alerts,
    allowed,
    application,
    archive,
    average_consumers,
    averages,
    excursions,
    folds,
    logs,
    sensor_state,
    subscribers,
    traffic,
)
from sensorlane.streaming.job import Forward, StreamJob
from tests.support import (
    assert_rows,
    at,
    make_df,
    message,
    collect_sorted_rows,
    send,
    settings,
)

MESSAGES = schemas.MESSAGE, [message(0, 0, "#a", voltage=2.5), message(1, 900, "b")]
AVERAGES = schemas.MESSAGE, [
    (0, 0, at(0), "a", '{"average":1.5,"start":0,"end":300000}')
]
SUMS = schemas.SPAN_SUMS, [("a", 0, 60_000, 3.0, 2, at(0))]
SUBMISSIONS = schemas.SUBMISSION, [(0, at(0), "a", 1.0, 3.0)]
CLOSED = (
    "partition_no bigint, msg_key string, start_ms bigint, end_ms bigint, average double",
    [(0, "a", 0, 9, 50.0)],
)


def output(source: StreamFolder, name: str = "output") -> StreamFolder:
    return StreamFolder(source.spark, f"{source.root.uri}-{name}", schemas.MESSAGE)


def allowed_table(source: StreamFolder) -> KeyedTable:
    schema = "msg_key string, msg_offset bigint"
    table = KeyedTable(
        source.spark,
        f"{source.root.uri}-allowed",
        schema,
        merge_latest(["msg_key"], ["msg_offset"]),
    )
    table.upsert(make_df(source.spark, [("b", 0)], schema), 0)
    return table


def limits(source: StreamFolder) -> list:
    return [
        make_df(
            source.spark,
            [("a", 0.0, 30.0)],
            "msg_key string, lower double, upper double",
        )
    ]


def name_and_commits(source: StreamFolder) -> list:
    return [
        "name",
        make_df(
            source.spark,
            [],
            "subscriber string, partition_no bigint, next_offset bigint",
        ),
    ]


def one_log(source: StreamFolder) -> list:
    return [[logs.ReadingLog(source, f"{source.root.uri}-log")]]


# Job class -> (input schema and rows, factory for extra constructor arguments, output getter, expected row count).
JOBS = {
    Forward: (MESSAGES, lambda source: [output(source)], lambda job: job.target, 2),
    alerts.AlertLog: (MESSAGES, None, lambda job: job.log, 1),
    alerts.AlertTally: (MESSAGES, None, lambda job: job.table, 2),
    alerts.LowVoltageAlerts: (
        MESSAGES,
        lambda source: [output(source)],
        lambda job: job.alerts,
        1,
    ),
    alerts.ThrottledAlerts: (MESSAGES, None, lambda job: job.alerts, 1),
    allowed.AllowedTable: (MESSAGES, None, lambda job: job.table, 2),
    allowed.LiveAllowedJoin: (
        MESSAGES,
        lambda source: [output(source, "ids")],
        lambda job: job.held,
        2,
    ),
    allowed.Rekey: (
        MESSAGES,
        lambda source: [output(source)],
        lambda job: job.target,
        2,
    ),
    allowed.ValiditySplit: (
        MESSAGES,
        lambda source: [allowed_table(source)],
        lambda job: job.valid,
        1,
    ),
    allowed.ValidSensorLog: (
        MESSAGES,
        lambda source: [allowed_table(source)],
        lambda job: job.log,
        1,
    ),
    application.SharedSubscription: (
        MESSAGES,
        one_log,
        lambda job: job.paths[0].log,
        2,
    ),
    archive.Archiver: (MESSAGES, None, lambda job: job, 2),
    average_consumers.AverageLog: (AVERAGES, None, lambda job: job.log, 1),
    average_consumers.LatestAverages: (AVERAGES, None, lambda job: job.table, 1),
    averages.AcceptedReadings: (
        MESSAGES,
        lambda source: [NO_GRACE],
        lambda job: job.sums,
        2,
    ),
    averages.AcceptedSubmissions: (
        SUBMISSIONS,
        lambda source: [NO_GRACE],
        lambda job: job.drops,
        1,
    ),
    averages.AveragePublisher: (
        SUMS,
        lambda source: [output(source), NO_GRACE.windows],
        lambda job: job.averages,
        2,
    ),
    averages.AverageTable: (SUMS, lambda source: [NO_GRACE], lambda job: job.table, 2),
    averages.ClosedWindowAverages: (MESSAGES, None, lambda job: job.closed, 5),
    excursions.Excursions: (CLOSED, limits, lambda job: job.table, 1),
    folds.RunningFold: (
        MESSAGES,
        lambda source: [exponential_smoothing()],
        lambda job: job.updates,
        10,
    ),
    logs.HashPrefixLog: (MESSAGES, None, lambda job: job.log, 1),
    logs.ReadingLog: (MESSAGES, None, lambda job: job.log, 2),
    sensor_state.LatestState: (MESSAGES, None, lambda job: job.table, 2),
    sensor_state.Sessions: (MESSAGES, None, lambda job: job.table, 2),
    subscribers.Subscriber: (MESSAGES, name_and_commits, lambda job: job.delivered, 2),
    traffic.ActiveSensors: (MESSAGES, None, lambda job: job.table, 10),
    traffic.ChattyKeys: (MESSAGES, None, lambda job: job.summary, 3),
    traffic.ResendFilter: (MESSAGES, None, lambda job: job.kept, 2),
}


def run_job(
    spark, folder, kind: type[StreamJob], stop_before_commit: bool
) -> list[tuple]:
    (schema, rows), make_args, get_output, _ = JOBS[kind]
    source = StreamFolder(spark, str(folder / "source"), schema)
    send(source, rows)
    failing, resumed = (
        kind(source, str(folder / "job"), *(make_args(source) if make_args else ()))
        for _ in range(2)
    )
    if stop_before_commit:

        def process_and_fail(batch, batch_id):
            kind.process(failing, batch, batch_id)
            raise ConnectionError("the machine is gone")

        failing.process = process_and_fail
        with pytest.raises(StreamingQueryException, match="the machine is gone"):
            failing.catch_up()
    resumed.catch_up()
    return collect_sorted_rows(get_output(resumed).read())


@pytest.fixture(scope="module")
def runs(spark, tmp_path_factory):
    """Run each job with and without an injected failure. Runs are concurrent, since each leaves most cores idle."""
    with ThreadPoolExecutor(6) as pool:
        cases = [
            (kind, inject_failure) for kind in JOBS for inject_failure in (True, False)
        ]
        return {
            case: pool.submit(run_job, spark, tmp_path_factory.mktemp("run"), *case)
            for case in cases
        }


@pytest.mark.parametrize("kind", JOBS, ids=lambda kind: kind.__name__)
def test_job_recovers_from_failure_between_write_and_commit(runs, kind):
    resumed, baseline = (
        runs[kind, inject_failure].result() for inject_failure in (True, False)
    )
    assert resumed == baseline and len(resumed) == JOBS[kind][-1]


def test_recovery_cases_cover_every_concrete_job_class():
    def get_class_hierarchy(kind: type) -> set[type]:
        return {kind}.union(*map(get_class_hierarchy, kind.__subclasses__()))

    assert {
        kind for kind in get_class_hierarchy(StreamJob) if not inspect.isabstract(kind)
    } == set(JOBS)


def test_backlog_is_processed_in_order_without_splitting_batches(
    spark, new_stream, root
):
    job = Forward(new_stream("source"), root, new_stream("target"))
    batch_ids = [0, 9, 999, 1000, 12_345]
    for batch_id in batch_ids:
        job.source.append(
            make_df(
                spark, [message(2 * batch_id + n, 0, str(batch_id)) for n in (0, 1)]
            ),
            batch_id,
        )
    with settings(
        spark,
        {MAX_BATCH_BYTES_SETTING: str(job.source.batch_path(0).n_bytes() * 5 // 2)},
    ):
        job.catch_up()
    consumed_batch_ids = [
        {int(row.msg_key) for row in job.target.read_batches([i]).collect()}
        for i in range(3)
    ]
    assert consumed_batch_ids == [{0, 9}, {999, 1000}, {12_345}]
    assert_rows(job.target.read(), job.source.read())


def test_restarted_job_does_not_list_old_batches(spark, new_stream, root, monkeypatch):
    source = new_stream("source")
    target = new_stream("target")
    for batch_id in range(0, 30_000, 100):
        source.batch_path(batch_id).create()
    Forward(source, root, target).catch_up()
    send(source, [message(0, 0, "new")])
    # This batch is only picked up if the job lists the old batches again.
    source.append(make_df(spark, [message(1, 0, "old")]), 50)

    listings, names = [], SharedPath.names
    monkeypatch.setattr(
        SharedPath,
        "names",
        lambda path, pattern: listings.append(pattern) or names(path, pattern),
    )
    Forward(source, root, target).catch_up()
    assert {pattern for pattern in listings if "batch" in pattern} == {
        "range-000000029/batch-*"
    }
    assert collect_sorted_rows(target.read().select("msg_key")) == [("new",)]


def test_running_job_advances_bookmark_only_past_committed_batches(
    spark, new_stream, root
):
    job = Forward(new_stream("source"), root, new_stream("target"))
    query = job.start("50 milliseconds")
    for offset in range(5):
        send(job.source, [message(offset, 0, "a")])
        query.processAllAvailable()
    query.stop()
    assert list(SharedPath(spark, f"{root}/bookmark").names("from-*")) == ["from-3"]
    job.catch_up()
    assert_rows(job.target.read(), job.source.read())
