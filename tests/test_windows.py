"""Tests for hopping windows, late data handling and user-defined folds."""

from __future__ import annotations

import math
import random
from collections import defaultdict

import pytest

from sensorlane import schemas
from sensorlane.operators import codec
from sensorlane.operators.closing import ClosingRule, steps
from sensorlane.operators.fold import Fold, fold_windows
from sensorlane.operators.windows import (
    HoppingWindows,
    count_windows,
    sum_spans_by_window,
    window_averages,
    window_totals,
)
from sensorlane.plans.late_data import late_drop_causes
from tests.support import (
    MIDNIGHT_MS,
    assert_rows,
    at,
    final_plan,
    make_df,
    message,
    collect_sorted_rows,
    write_tables,
)


def make_keyed_readings(spark, messages):
    return codec.keyed_readings(make_df(spark, messages))


@pytest.mark.parametrize(
    ("seconds", "minutes"), [(600, [6, 7, 8, 9, 10]), (599.999999, [5, 6, 7, 8, 9])]
)
def test_window_start_is_inclusive_and_end_is_exclusive(spark, seconds, minutes):
    starts = window_averages(
        make_keyed_readings(spark, [message(0, seconds, "a")]), ["msg_key"]
    ).select("start_ms")
    assert collect_sorted_rows(starts) == [
        (MIDNIGHT_MS + minute * 60_000,) for minute in minutes
    ]


def test_no_window_starts_before_the_epoch(spark):
    epoch = -MIDNIGHT_MS / 1000
    readings = make_keyed_readings(
        spark, [message(0, epoch + 70, "a"), message(1, epoch - 1, "a")]
    )
    assert_rows(
        window_averages(readings, ["msg_key"]).select("start_ms", "n_readings"),
        [(0, 1), (60_000, 1)],
    )


@pytest.mark.parametrize(("size_ms", "advance_ms"), [(10, 0), (10, 11)])
def test_hopping_windows_reject_invalid_advance(size_ms, advance_ms):
    with pytest.raises(ValueError):
        HoppingWindows(size_ms, advance_ms)


def test_window_totals_shuffles_before_exploding_spans(spark):
    spans = [("a", 0, 60_000, 3.0, 2, at(0)), ("a", 60_000, 120_000, 4.0, 1, at(1))]
    totals = window_totals(make_df(spark, spans, schemas.SPAN_SUMS)).select(
        "start_ms", "temperature_sum", "n_readings"
    )
    plan = final_plan(totals)
    assert plan.index("explode(sequence(") < plan.index("Exchange")
    assert_rows(totals, [(0, 3.0, 2), (60_000, 7.0, 3), (120_000, 4.0, 1)])


def test_count_windows_is_exact_for_arbitrary_start_times(spark):
    starts = [
        None,
        -(2**63),
        2**63 - 1,
        -1,
        1,
        59_999,
        *range(-200 * 60_000, 200 * 60_000, 60_000),
    ]
    updates = make_df(
        spark,
        [("b", 0), *(("a", start) for start in starts * 2)],
        "msg_key string, start_ms bigint",
    )
    assert_rows(count_windows(updates), [("a", len(starts)), ("b", 1)])


SIZE_ADVANCE_GRACE = [
    (300, 60, 0),
    (300, 60, 45),
    (100, 40, 7),
    (60, 60, 0),
    (90, 1, 0),
    (100, 40, 130),
]


def simulate_sequential_updates(
    size: int, advance: int, grace: int
) -> tuple[list[tuple], list[tuple], list[tuple]]:
    """Return an out-of-order log and its accepted and dropped window updates.

    Each message's temperature equals its offset.
    """
    rng = random.Random(size + grace)
    events = [
        (n, n * 3 - rng.choice([0, 0, 20, 100, 400]), rng.choice("aab"), n % 2)
        for n in range(400)
    ]
    stream_time, accepted, dropped = {}, [], []
    for offset, seconds, key, partition in events:
        stream_time[partition] = max(stream_time.get(partition, seconds), seconds)
        for start in range(seconds // advance * advance, seconds - size, -advance):
            target = (
                accepted if start + size + grace > stream_time[partition] else dropped
            )
            target.append((key, MIDNIGHT_MS + start * 1000, offset))
    return (
        [message(n, seconds, key, n, partition=p) for n, seconds, key, p in events],
        accepted,
        dropped,
    )


@pytest.mark.parametrize(("size", "advance", "grace"), SIZE_ADVANCE_GRACE)
def test_late_data_handling_matches_sequential_processing(spark, size, advance, grace):
    log, accepted, dropped = simulate_sequential_updates(size, advance, grace)
    values_by_window = defaultdict(list)
    for key, start_ms, offset in accepted:
        values_by_window[key, start_ms].append(float(offset))

    readings = make_keyed_readings(spark, log)
    rule = ClosingRule(HoppingWindows(size * 1000, advance * 1000), grace * 1000)
    assert_rows(
        sum_spans_by_window(
            rule.accepted_spans(readings, rule.marks(readings)),
            ["msg_key"],
            rule.windows,
        ).drop("end_ms"),
        [
            (*window, sum(values), len(values))
            for window, values in values_by_window.items()
        ],
    )
    actual_dropped = rule.dropped_updates(readings, rule.marks(readings))
    assert_rows(actual_dropped.select("msg_key", "start_ms", "msg_offset"), dropped)


@pytest.mark.parametrize(("size", "advance", "grace"), SIZE_ADVANCE_GRACE[:3])
def test_earlier_marks_carry_stream_time_across_batches(spark, size, advance, grace):
    log, accepted, _ = simulate_sequential_updates(size, advance, grace)
    expected = [update for update in accepted if 200 <= update[2] < 230]
    readings = make_keyed_readings(spark, log[200:230])
    rule = ClosingRule(HoppingWindows(size * 1000, advance * 1000), grace * 1000)
    marks = rule.marks(
        readings, earlier=rule.marks(make_keyed_readings(spark, log[:200]))
    )
    updates = rule.windows.expand(rule.accepted_spans(readings, marks))
    assert_rows(updates.select("msg_key", "start_ms", "msg_offset"), expected)
    min_updated_start_ms = min(start_ms for _, start_ms, _ in expected)
    assert (
        min_updated_start_ms - size * 1000
        <= min(row.was_open for row in steps(marks).collect())
        <= min_updated_start_ms
    )


@pytest.mark.parametrize("merge", [None, lambda left, right: left + right])
def test_fold_accumulates_arbitrary_state_in_arrival_order(spark, hot_keys, merge):
    def add(acc, value):
        acc.append(int(value))
        return acc

    fold = Fold(start=list, add=add, finish=str, merge=merge, result_type="string")
    messages = [
        message(n, 59 - n % 60, "hot" if n % 50 else "rare", temperature=n)
        for n in range(200)
    ]
    folded = fold_windows(
        make_keyed_readings(spark, reversed(messages)),
        fold,
        windows=HoppingWindows(60_000, 60_000),
    )
    expected = [
        ("hot", 196, str([n for n in range(200) if n % 50])),
        ("rare", 4, "[0, 50, 100, 150]"),
    ]
    assert_rows(folded.select("msg_key", "n_readings", "result"), expected)


@pytest.mark.parametrize("merge", [None, lambda left, right: left + right])
@pytest.mark.parametrize(
    ("result_type", "special"), [("double", math.nan), ("bigint", 2**53 + 1)]
)
def test_fold_preserves_special_values_with_and_without_hot_key_splitting(
    spark, hot_keys, merge, result_type, special
):
    fold = Fold(
        float,
        lambda total, value: total + value,
        lambda total: special if total else None,
        merge,
        result_type,
    )
    messages = [
        message(n, n % 2 * 60, "hot" if n > 1 else "rare", ["NaN", 0][n % 2])
        for n in range(200)
    ]
    folded = fold_windows(
        make_keyed_readings(spark, messages),
        fold,
        windows=HoppingWindows(60_000, 60_000),
    )
    results = [(MIDNIGHT_MS, special), (MIDNIGHT_MS + 60_000, None)]
    expected = [(key, *result) for key in ("hot", "rare") for result in results]
    assert_rows(folded.select("msg_key", "start_ms", "result"), expected)


def test_late_drop_causes_flags_only_clocks_running_ahead(spark, tmp_path):
    readings = [(seconds, "punctual") for seconds in range(0, 1800, 10)]
    readings[30], readings[150] = (300 + 400, "fast"), (1500 - 200, "late")
    data_dir = write_tables(
        tmp_path,
        sensor_messages=[message(n, *reading) for n, reading in enumerate(readings)],
    )
    causes = late_drop_causes(spark, data_dir).select(
        "msg_key", "lead_ms", "clock_ahead"
    )
    assert collect_sorted_rows(causes) == [
        ("fast", 390_000, True),
        ("punctual", -10_000, False),
    ]
