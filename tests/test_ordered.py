"""Tests that sliced window functions match their unsliced equivalents for any slice boundaries."""

from __future__ import annotations

import random
import statistics

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F
from sensorlane.operators.ordered import MAX_SLICES, SLICE, OrderedGroups
from tests.support import assert_rows, final_plan, make_df, collect_sorted_rows

SCHEMA = "key string, step bigint, value bigint"


def make_groups_with_boundaries(spark, boundaries) -> OrderedGroups:
    hashed = make_df(spark, boundaries, "key string, step bigint").select(
        F.xxhash64("key"), "step"
    )
    return OrderedGroups(("key",), ("step",), tuple(collect_sorted_rows(hashed)))


places = st.tuples(st.sampled_from(["a", "b", ""]), st.integers(0, 25))


@settings(
    max_examples=10,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(
    values=st.dictionaries(places, st.none() | st.integers(-9, 9), min_size=20),
    cuts=st.sets(places, min_size=8),
)
def test_sliced_window_matches_native_window_for_any_boundaries(spark, values, cuts):
    df = make_df(
        spark, [(*position, value) for position, value in values.items()], SCHEMA
    )
    groups = make_groups_with_boundaries(spark, cuts)
    shifted = groups.neighbours(
        df, back=("value", -3), previous=("step", -1), ahead=("value", 2)
    )
    sliced = groups.running(
        shifted, sums={"total": F.col("value")}, maxima={"peak": F.col("value")}
    )
    window = Window.partitionBy("key").orderBy("step")
    native_exprs = (
        F.lag("value", 3),
        F.lag("step"),
        F.lead("value", 2),
        F.sum("value"),
        F.max("value"),
    )
    assert_rows(
        sliced.drop(SLICE),
        df.select("*", *(expr.over(window) for expr in native_exprs)),
    )


def test_hot_key_is_split_evenly_despite_ties_and_outliers(spark):
    df = spark.range(1_200_000).selectExpr(
        "if(id % 3 = 0, 'hot', string(id % 1000)) as key",
        "if(id = 3, 1L << 60, 5) as instant",
        "id",
    )
    groups = OrderedGroups.measure(df, ["key"], ["instant", "id"])
    slice_sizes = groups.sliced(df).groupBy(*groups.slice_keys).count()
    assert slice_sizes.agg(F.max("count")).first()[0] < 130_000
    assert slice_sizes.filter("key <> 'hot'").count() == 1000


def test_small_groups_need_only_one_shuffle(spark):
    df = spark.range(200_000).selectExpr("string(id % 50) as key", "id as step")
    groups = OrderedGroups.measure(df, ["key"], ["step"])
    windowed = groups.running(
        groups.neighbours(df, before=("step", -1)), sums={"total": F.col("before")}
    )
    assert final_plan(windowed.filter("total < 0")).count("Exchange") == 1


def test_slice_lookup_is_correct_at_max_slices(spark):
    groups = make_groups_with_boundaries(
        spark, [("a", 3 * step) for step in range(1, MAX_SLICES)]
    )
    df = spark.range(3 * MAX_SLICES).selectExpr("'a' as key", "id as step")
    running_counts = groups.running(df, sums={"n": F.lit(1)})
    assert running_counts.filter(f"{SLICE} <> step div 3 or n <> step + 1").isEmpty()
