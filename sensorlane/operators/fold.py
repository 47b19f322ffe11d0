"""User-defined window aggregations, built from an initializer and an update function applied in arrival order."""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, replace
from functools import reduce
from itertools import groupby, islice
from operator import itemgetter
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from sensorlane.operators.ordered import SLICE, OrderedGroups
from sensorlane.operators.windows import FIVE_MINUTES, HoppingWindows

_SENDER_KEY = ["msg_key", "partition_no"]
_ROWS_PER_BATCH = 10_000
_UPDATES_PER_CHUNK = 100_000
_OFFSET_SENTINEL = -(2**63)


@dataclass(frozen=True)
class Fold:
    """A user-defined aggregation implemented with arbitrary Python functions.

    Attributes:
        start: Creates the initial state of an empty window.
        add: Takes a state and the next value and returns the updated state.
        finish: Converts the final state to a result of the Spark type ``result_type``.
        merge: Combines the partial states of two consecutive segments, each folded from ``start``. This lets
            multiple tasks aggregate the same window of a hot key. Without it each window must be processed
            sequentially, so a hot key's windows are distributed across tasks that stream their readings.
    """

    start: Callable[[], Any]
    add: Callable[[Any, Any], Any]
    finish: Callable[[Any], Any] = lambda state: state
    merge: Callable[[Any, Any], Any] | None = None
    result_type: str = "double"

    def unfinished(self) -> Fold:
        """Return a copy of this fold that outputs its pickled state, so aggregation can resume later."""
        return replace(self, finish=cloudpickle.dumps, result_type="binary")


def exponential_smoothing(alpha: float = 0.2) -> Fold:
    """Build an exponential smoothing fold with smoothing factor ``alpha``, seeded with the first value."""
    decay = 1 - alpha

    def add(state, value):
        if state is None:
            return value, value, 1
        level, first_value, count = state
        return decay * level + alpha * value, first_value, count + 1

    def merge(earlier, later):
        # The later segment was seeded with its own first value, not the earlier level; that error decays each step.
        level, first_value, count = later
        return (
            level + decay**count * (earlier[0] - first_value),
            earlier[1],
            earlier[2] + count,
        )

    return Fold(start=lambda: None, add=add, finish=itemgetter(0), merge=merge)


def fold_windows(
    readings: DataFrame,
    fold: Fold,
    value_col: str = "temperature",
    windows: HoppingWindows = FIVE_MINUTES,
) -> DataFrame:
    """Fold keyed readings in offset order, returning ``n_readings`` and ``result`` per partition, key and window.

    Results are passed to Spark losslessly: NaN stays distinct from None, and integers keep 64-bit precision.
    """
    return fold_window_spans(
        windows.with_span(readings), plan_key_slices(readings), fold, value_col, windows
    ).drop("state")


def plan_key_slices(readings: DataFrame) -> OrderedGroups:
    """Plan how ``fold_window_spans`` distributes these keyed readings across tasks."""
    return OrderedGroups.measure(
        readings, _SENDER_KEY, ["msg_offset"], small_tasks=True
    )


def fold_window_spans(
    spans: DataFrame,
    groups: OrderedGroups,
    fold: Fold,
    value_col: str,
    windows: HoppingWindows,
    previous_states: DataFrame | None = None,
    oldest_open: Mapping[int, int] | None = None,
) -> DataFrame:
    """Like ``fold_windows``, for readings that already have a window span.

    Windows that start at or after their partition's ``oldest_open`` also return their pickled ``state``. Pass those
    rows as ``previous_states`` in a later call to resume their aggregation.
    """
    oldest_open = oldest_open or {}
    default_exprs = ("cast(null as binary) as state", "1L as n_readings")
    spans = spans.selectExpr(
        *_SENDER_KEY,
        "msg_offset",
        "first_start",
        "last_start",
        f"`{value_col}` as item",
        *default_exprs,
    )
    spans = spans.where("first_start <= last_start")
    if previous_states is not None:
        seed_exprs = (
            f"{_OFFSET_SENTINEL}L",
            "start_ms",
            "start_ms",
            "null",
            "state",
            "n_readings",
        )
        spans = spans.union(previous_states.selectExpr(*_SENDER_KEY, *seed_exprs))

    non_skewed = spans.where(~groups.in_cut_group()) if groups.is_cut else spans
    folded = _fold_segments(
        groups.in_order(non_skewed, _SENDER_KEY),
        _SENDER_KEY,
        fold,
        windows,
        oldest_open,
    )
    if groups.is_cut and fold.merge is not None:
        slices = groups.in_order(
            groups.sliced(spans.where(groups.in_cut_group())), groups.slice_keys
        )
        partial_states = _fold_segments(
            slices, groups.slice_keys, fold.unfinished(), windows, {}
        )
        folded = folded.union(_merge_slices(partial_states, fold, oldest_open))
    elif groups.is_cut:
        window_keys = [*_SENDER_KEY, "window"]
        exploded = windows.expand(spans.where(groups.in_cut_group())).withColumnRenamed(
            "start_ms", "window"
        )
        exploded = groups.in_order(
            exploded.selectExpr("*", "window as first_start", "window as last_start"),
            window_keys,
        )
        folded = folded.union(
            _fold_segments(exploded, window_keys, fold, windows, oldest_open).drop(
                "window"
            )
        )
    return folded.select(
        "partition_no",
        "msg_key",
        "start_ms",
        windows.end_ms(),
        "n_readings",
        "result",
        "state",
    )


def _fold_segments(
    sorted_df: DataFrame,
    key_cols: list[str],
    fold: Fold,
    windows: HoppingWindows,
    oldest_open: Mapping[int, int],
) -> DataFrame:
    """Fold every window of each segment. A task holds one segment's window states, never all of its readings."""
    start = fold.start
    add = fold.add
    n_keys = len(key_cols)
    advance_ms = windows.advance_ms
    chunk_size = max(_UPDATES_PER_CHUNK * advance_ms // windows.size_ms, 1)

    def to_python_list(column: pa.Array) -> list:
        """Convert via NumPy where safe: it is several times faster, but would turn numeric nulls into NaN."""
        is_non_null_numeric = (
            column.type in (pa.int64(), pa.float64()) and not column.null_count
        )
        if is_non_null_numeric or column.type in (pa.string(), pa.binary()):
            return column.to_numpy(zero_copy_only=False).tolist()
        return column.to_pylist()

    def group_by_window(batch: pa.RecordBatch) -> Iterator[tuple]:
        """Return (segment key, window start, reading count, previous state, values) per segment and window."""
        key_arrays = batch.columns[:n_keys]
        key_codes = [
            array.dictionary_encode("encode").indices.to_numpy() for array in key_arrays
        ]
        is_segment_start = np.diff(key_codes, prepend=-1).any(axis=0)
        segment_keys = list(
            zip(
                *(
                    to_python_list(array.filter(is_segment_start))
                    for array in key_arrays
                )
            )
        )

        # Repeat each row once per window in its span. The sort is stable, so a window's rows stay in offset order.
        first_start, last_start, counts = (
            batch[name].to_numpy()
            for name in ("first_start", "last_start", "n_readings")
        )
        lengths = (last_start - first_start) // advance_ms + 1
        row_idx = np.repeat(np.arange(len(batch)), lengths)
        starts = (
            first_start[row_idx]
            + (np.arange(len(row_idx)) - (lengths.cumsum() - lengths)[row_idx])
            * advance_ms
        )
        segment_ids = (is_segment_start.cumsum() - 1)[row_idx]
        order = np.lexsort((starts, segment_ids))
        row_idx, starts = row_idx[order], starts[order]
        group_offsets = np.flatnonzero(
            np.diff([segment_ids, starts], prepend=-1).any(axis=0)
        )

        is_reading = batch["state"].is_null().to_numpy(zero_copy_only=False)[row_idx]
        values = to_python_list(batch["item"].take(row_idx[is_reading]))
        bounds = [
            0,
            *np.add.reduceat(is_reading, group_offsets, dtype=np.int64)
            .cumsum()
            .tolist(),
        ]
        return zip(
            [
                segment_keys[segment_id]
                for segment_id in segment_ids[group_offsets].tolist()
            ],
            starts[group_offsets].tolist(),
            np.add.reduceat(counts[row_idx], group_offsets).tolist(),
            to_python_list(batch["state"].take(row_idx[group_offsets])),
            (values[low:high] for low, high in zip(bounds, bounds[1:])),
        )

    def fold_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        chunks = (
            batch.slice(offset, chunk_size)
            for batch in batches
            for offset in range(0, len(batch), chunk_size)
        )
        for key, groups in groupby(
            (group for chunk in chunks for group in group_by_window(chunk)),
            key=itemgetter(0),
        ):
            window_states = {}
            for _, start_ms, n_readings, pickled, values in groups:
                count, state = window_states.get(start_ms) or (
                    0,
                    start() if pickled is None else pickle.loads(pickled),
                )
                window_states[start_ms] = count + n_readings, reduce(add, values, state)
            yield key, window_states

    input_df = sorted_df.select(
        *key_cols, "first_start", "last_start", "item", "state", "n_readings"
    )
    return _build_window_results(input_df, fold_batches, key_cols, fold, oldest_open)


def _merge_slices(
    states: DataFrame, fold: Fold, oldest_open: Mapping[int, int]
) -> DataFrame:
    """Merge each window's partial states, one per slice, in slice order."""
    merge = fold.merge
    window_keys = [*_SENDER_KEY, "start_ms"]

    def merge_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for (*sender_key, start_ms), slices in groupby(
            rows, key=itemgetter(slice(len(window_keys)))
        ):
            total, state = 0, None
            for *_, n_readings, pickled in slices:
                state = (
                    merge(state, pickle.loads(pickled))
                    if total
                    else pickle.loads(pickled)
                )
                total += n_readings
            yield sender_key, {start_ms: (total, state)}

    sorted_df = (
        states.repartition(*window_keys)
        .sortWithinPartitions(*window_keys, SLICE)
        .select(*window_keys, "n_readings", "result")
    )
    return _build_window_results(
        sorted_df, merge_batches, _SENDER_KEY, fold, oldest_open
    )


def _build_window_results(
    df: DataFrame,
    aggregate_fn: Callable[[Iterator[pa.RecordBatch]], Iterator[tuple]],
    key_cols: list[str],
    fold: Fold,
    oldest_open: Mapping[int, int],
) -> DataFrame:
    """Build one row per window. ``aggregate_fn`` maps a task's batches to ``(key, {start_ms: (count, state)})``."""
    finish = fold.finish
    partition_idx = key_cols.index("partition_no")
    types = {
        "start_ms": "bigint",
        "n_readings": "bigint",
        "state": "binary",
        "result": fold.result_type,
    }
    schema = df.select(
        *key_cols,
        *(F.lit(None).cast(dtype).alias(name) for name, dtype in types.items()),
    ).schema
    row_type = pa.struct(to_arrow_schema(schema))

    def generate_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for key, window_states in aggregate_fn(batches):
            watermark = oldest_open.get(key[partition_idx], math.inf)
            for start_ms, (count, state) in window_states.items():
                # Pickle the state first, because finish() may mutate it.
                pickled = cloudpickle.dumps(state) if start_ms >= watermark else None
                yield *key, start_ms, count, pickled, finish(state)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = generate_rows(batches)
        while chunk := list(islice(rows, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_struct_array(pa.array(chunk, row_type))

    return df.mapInArrow(map_batches, schema)
