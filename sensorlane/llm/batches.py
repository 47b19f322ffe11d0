"""Helpers for running vectorized Arrow and NumPy code on size-bounded batches inside Spark tasks."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise, starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Bytes of text per slice. Working memory is a small multiple of this or of the longest text, whichever is larger.
SLICE_BYTES = 1 << 21

_MAX_CACHE_BYTES = 48 << 20
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 * SLICE_BYTES


class PickleByValue:
    """Broadcast wrapper that serializes ``value`` with its code, like a task closure. Workers receive ``value``."""

    def __init__(self, value: object):
        self._value = value

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self._value),)


class BoundedCache:
    """Cache of computed values by word, cleared when it reaches its memory limit."""

    def __init__(self):
        self._known = None

    def values(
        self, distinct_words: pa.Array, compute: Callable[[list[str]], pa.Array]
    ) -> pa.Array:
        cache_indices = np.full(len(distinct_words), -1)
        cached_batches = []
        if self._known is not None and self._known.nbytes < _MAX_CACHE_BYTES:
            cached_batches = [self._known]
            # Build the hash table on the requested words and probe with the cached ones to keep it small.
            matches = pc.index_in(self._known["word"], distinct_words)
            cache_indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
                matches.is_valid()
            ).to_numpy()
        missing = distinct_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = sum(map(len, cached_batches)) + np.arange(
            len(missing)
        )
        values = compute(missing.to_numpy(zero_copy_only=False).tolist())
        self._known = pa.concat_batches(
            [*cached_batches, pa.record_batch({"word": missing, "value": values})]
        )
        return self._known["value"].take(cache_indices)


def text_or_empty(column: str = "text") -> Column:
    """Return the column as valid UTF-8, replacing null with an empty string."""
    return F.coalesce(F.make_valid_utf8(column), F.lit(""))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless already configured, since several copies of a batch are in memory at once."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, str(_BATCH_BYTES))


def map_batches(
    df: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str | StructType,
) -> DataFrame:
    """Run ``mapInArrow`` with a capped batch size, for rows that contain full texts."""
    limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(function, schema)


def iter_slices(texts: pa.Array, n_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive slices of about ``n_bytes`` without splitting a text, then release unused Arrow memory."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64)
    slice_starts = np.flatnonzero(run_start_mask((np.cumsum(sizes) - sizes) // n_bytes))
    yield from starmap(slice, pairwise([*slice_starts.tolist(), len(texts)]))
    pa.default_memory_pool().release_unused()


def sliced(
    batches: Iterable[pa.RecordBatch], column: str, n_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each contains about ``n_bytes`` of ``column``."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_slices(batch[column], n_bytes)
    )


def with_text_metrics(
    docs: DataFrame, metrics_fn: Callable[[pa.Array], dict], schema: str
) -> DataFrame:
    """Add or replace the columns in ``schema``, computing them from ``text`` without a shuffle.

    ``metrics_fn`` is broadcast along with its model, so each worker loads it once and reuses its caches across tasks.
    """
    limit_arrow_batch_size(docs.sparkSession)
    broadcast_fn = docs.sparkSession.sparkContext.broadcast(PickleByValue(metrics_fn))

    @F.arrow_udf(schema)
    def measure_texts(texts: pa.Array) -> pa.Array:
        batches = [
            pa.record_batch(broadcast_fn.value(texts[row_slice]))
            for row_slice in iter_slices(texts)
        ]
        return pa.concat_batches(batches).to_struct_array()

    # Mark the UDF nondeterministic, or the optimizer may inline it into a later filter and evaluate it twice.
    metrics_df = docs.withColumn(
        "_measures", measure_texts.asNondeterministic()(text_or_empty())
    )
    metric_names = metrics_df.schema["_measures"].dataType.names
    return metrics_df.withColumns(
        {name: F.col("_measures")[name] for name in metric_names}
    ).drop("_measures")


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that no key spans two batches. Input must be sorted by the numeric column ``key``."""
    pending = None
    for batch in batches:
        rows = batch if pending is None else pa.concat_batches([pending, batch])
        keys = rows[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start:
            yield rows[:last_group_start]
        pending = rows[last_group_start:]
    if pending is not None:
        yield pending


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the start of each run of equal values."""
    starts = np.ones(len(values), dtype=bool)
    starts[1:] = values[1:] != values[:-1]
    return starts


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert the sizes of contiguous items to their start offsets, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def bounds_to_segment_ids(bounds: np.ndarray) -> np.ndarray:
    """Return each item's segment index, where consecutive ``bounds`` delimit the segments."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``start .. start + size - 1`` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum the rows of ``values`` between consecutive ``bounds``. An empty segment sums to zero."""
    sums = np.zeros(
        (len(bounds) - 1, *values.shape[1:]),
        dtype=np.result_type(values.dtype, np.int64),
    )
    non_empty = np.diff(bounds) > 0
    if non_empty.any():
        sums[non_empty] = np.add.reduceat(
            values, bounds[:-1][non_empty], dtype=sums.dtype
        )
    return sums


def factorize_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Assign a zero-based code to each distinct pair from two arrays of small non-negative integers."""
    return (
        pa.array((first.astype(np.int64) << 32) | second)
        .dictionary_encode()
        .indices.to_numpy()
    )


def doubling_steps(length: int) -> Iterator[int]:
    """Yield increments that grow a window from one item to ``length`` items, at most doubling it each time."""
    width = 1
    while width < length:
        step = min(width, length - width)
        yield step
        width += step


def coverage_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of length ``size`` that is true at positions inside any range ``[start, end)``."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0
