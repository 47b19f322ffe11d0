"""Compare iterative operators with Python reference implementations, on the in-memory and distributed paths."""

from __future__ import annotations

import random
import uuid
from collections import defaultdict
from statistics import fmean, stdev

import pytest

from sensorlane import schemas
from sensorlane.operators import alerts, clipping, links
from sensorlane.plans.temperatures import sensor_offset_calibration
from sensorlane.sources.tables import read_table
from tests.support import assert_rows, at, make_df, settings


@pytest.fixture(params=["in memory", "distributed"])
def either_path(request):
    if request.param == "distributed":
        request.getfixturevalue("hot_keys")


def means_by(pairs) -> dict:
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return {key: fmean(values) for key, values in groups.items()}


def test_clipping_stops_on_convergence_or_after_ten_passes(spark, either_path):
    rng = random.Random(2)
    series = {
        "one at a time": [rng.random() for _ in range(200)]
        + [10.0**power for power in range(2, 28, 2)],
        "error codes": [rng.gauss(20, 1) for _ in range(300)] + [85.0, 85.0, -127.0],
        "constant": [0.1] * 7,
        "single": [5.0],
    }
    expected = []
    for sensor, values in series.items():
        inliers, passes = values, 0
        while len(inliers) > 1 and passes < 10:
            mean, threshold = fmean(inliers), 3 * stdev(inliers) + 1e-9
            remaining = [value for value in inliers if abs(value - mean) <= threshold]
            if remaining == inliers:
                break
            inliers, passes = remaining, passes + 1
        expected.append(
            (
                sensor,
                len(inliers),
                len(values) - len(inliers),
                passes,
                fmean(inliers),
                min(inliers),
                max(inliers),
            )
        )
    assert expected[0][3] == 10

    rows = enumerate(
        (sensor, value) for sensor, values in series.items() for value in values
    )
    submissions = make_df(
        spark,
        [(n, at(n), sensor, value, 3.0) for n, (sensor, value) in rows],
        schemas.SUBMISSION,
    )
    assert_rows(clipping.clipped_baselines(submissions), expected)


def test_finds_connected_components_in_long_chains_stars_and_cycles(spark):
    chain = [f"c{i:03d}" for i in range(150)]
    random.Random(4).shuffle(chain)
    spokes = [f"h{i:03d}" for i in range(100)]
    cycle = [("x", "y"), ("y", "z"), ("z", "x")]
    edges = [
        *zip(chain, chain[1:]),
        *((spoke, "hub") for spoke in spokes),
        ("🌡", "\uffff"),
        *cycle,
    ]
    components = [chain, [*spokes, "hub"], ["🌡", "\uffff"], ["x", "y", "z"]]
    actual = links.find_linked_groups(
        make_df(spark, map(sorted, edges), "low string, high string")
    )
    assert_rows(
        actual,
        [
            (node, min(component), len(component))
            for component in components
            for node in component
        ],
    )


def check_throttle_under_load(spark, hours: int) -> int:
    """Check throttling of many out-of-order alerts against a Python loop and return the number of Spark jobs run."""
    rng = random.Random(hours)
    alert_rows = []
    expected = []
    last_emitted = {"hot": -500}
    for offset in range(3000):
        key = "hot" if offset % 20 else rng.choice("abc")
        seconds = (
            (offset * hours * 3600 // 3000 - rng.choice([0, 0, 30, 900])) // 30 * 30
        )
        alert_rows.append((0, offset, at(seconds), key, f"alert {offset}"))
        if key not in last_emitted or seconds >= last_emitted[key] + 600:
            last_emitted[key] = seconds
            expected.append(alert_rows[-1])
    initial_state = make_df(
        spark,
        [(0, "hot", at(-500))],
        "partition_no bigint, msg_key string, last_ts timestamp",
    )
    job_group = uuid.uuid4().hex
    spark.sparkContext.setJobGroup(job_group, "throttle")
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "97"}):
        assert_rows(
            alerts.throttle(make_df(spark, alert_rows), initial_state, 600_000),
            expected,
        )
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    return len(spark.sparkContext.statusTracker().getJobIdsForGroup(job_group))


def test_throttle_job_count_at_most_doubles_from_one_hour_to_one_day(
    spark, either_path
):
    assert check_throttle_under_load(spark, 24) <= 2 * check_throttle_under_load(
        spark, 1
    )
