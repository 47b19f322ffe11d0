"""Remove long byte sequences that occur more than once, using a sparse suffix array.

Only suffixes that start at a seed are sorted (see ``seeds``), since both occurrences of a repeat contain a seed at
the same offset. Spark partitions the suffixes into buckets by their leading bytes, and each task orders its buckets
with deep-shallow sorting. The reversed text before each suffix is also sorted, so comparing adjacent entries gives
the length of a match in both directions.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlane.llm.batches import run_start_mask
from sensorlane.llm.deep_shallow import KEY_BYTES, deep_shallow_order
from sensorlane.llm.seeds import MAX_GROUP_ROWS, RepeatSearch, Units, remove_repeats
from sensorlane.llm.words import to_flat_bytes

MIN_BYTES = 400

# Padding after the end of a string. This byte never occurs in valid UTF-8.
_END_SENTINEL = np.uint8(0xFF)


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = MIN_BYTES, max_group: int = MAX_GROUP_ROWS
) -> DataFrame:
    """Remove every sequence of ``min_bytes`` or more UTF-8 bytes that also occurs elsewhere in any document.

    All occurrences are removed, including overlapping ones. Adds ``removed``, the maximal ``[start, end)`` ranges of
    removed bytes, and ``kept_text``, which is binary because a range may split a multi-byte character. Existing
    columns with those names are replaced. Null texts stay null.

    Ids do not affect matching and may be null or non-unique. Duplicate rows count as repeats of each other.
    ``max_group`` only affects how the work is partitioned.
    """
    search = RepeatSearch(
        window=min_bytes,
        seed=max(1, min_bytes // 4),
        units=_byte_units,
        cut=_slice_bytes,
        compare=partial(repeated_ranges, min_bytes=min_bytes),
        spare_first=False,
        max_group=max_group,
    )
    return remove_repeats(docs, search, _remove_byte_ranges)


def repeated_ranges(
    contexts: pa.RecordBatch, min_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the range of each context covered by matches of at least ``min_bytes`` bytes at other positions.

    Suffixes that share a prefix of a given length form an LCP (longest common prefix) interval of the suffix array.
    Intervals are traversed from widest to narrowest. Within each, a suffix's longest match to the left is with one
    of its two neighbours when sorted by the reversed preceding text.
    """
    seeds, seed_offsets, sizes = (
        contexts[name].to_numpy() for name in ("seed", "lead", "size")
    )
    reversed_prefixes, suffixes = _split_contexts_at_seed(
        contexts["context"], seed_offsets, sizes, min_bytes
    )
    suffix_array = deep_shallow_order(suffixes, seeds)
    prefix_ranks = np.argsort(deep_shallow_order(reversed_prefixes, seeds))

    repeats_in_doc = contexts["starts"].value_lengths().to_numpy() > 1
    match_starts = np.where(repeats_in_doc, 0, sizes).astype(np.int64)
    match_ends = np.where(repeats_in_doc, sizes, 0).astype(np.int64)
    lcp = _common_prefix_lengths(suffixes, suffix_array, np.roll(suffix_array, 1))
    is_interval_start = run_start_mask(seeds)
    while (
        non_singleton := ~(is_interval_start & np.append(is_interval_start[1:], True))
    ).any():
        suffix_array = suffix_array[non_singleton]
        lcp = lcp[non_singleton]
        is_interval_start = is_interval_start[non_singleton]
        interval_ids = np.cumsum(is_interval_start) - 1
        interval_lcp = np.minimum.reduceat(
            np.where(is_interval_start, min_bytes, lcp),
            np.flatnonzero(is_interval_start),
        )[interval_ids]

        sorted_rows = suffix_array[
            np.lexsort((prefix_ranks[suffix_array], interval_ids))
        ]
        pair_indices = np.flatnonzero(~is_interval_start)
        left_lengths = _common_prefix_lengths(
            reversed_prefixes, sorted_rows[pair_indices], sorted_rows[pair_indices - 1]
        )
        right_lengths = interval_lcp[pair_indices]
        is_match = left_lengths + right_lengths >= min_bytes
        for rows in (
            sorted_rows[pair_indices[is_match]],
            sorted_rows[pair_indices[is_match] - 1],
        ):
            match_starts[rows] = np.minimum(
                match_starts[rows], seed_offsets[rows] - left_lengths[is_match]
            )
            match_ends[rows] = np.maximum(
                match_ends[rows], seed_offsets[rows] + right_lengths[is_match]
            )
        is_interval_start |= lcp == interval_lcp
    return match_starts, match_ends


def _split_contexts_at_seed(
    contexts: pa.Array, seed_offsets: np.ndarray, sizes: np.ndarray, min_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split contexts at the seed into byte matrices of reversed prefixes and suffixes. Each row ends in a sentinel."""
    width = (min_bytes // KEY_BYTES + 1) * KEY_BYTES
    data, offsets = to_flat_bytes(contexts)
    windows = sliding_window_view(np.pad(data, width), width)
    seed_positions = offsets[:-1] + seed_offsets
    column_indices = np.arange(width, dtype=np.int32)
    reversed_prefixes = np.where(
        column_indices < seed_offsets[:, None],
        windows[seed_positions, ::-1],
        _END_SENTINEL,
    )
    suffixes = np.where(
        column_indices < (sizes - seed_offsets)[:, None],
        windows[seed_positions + width],
        _END_SENTINEL,
    )
    return reversed_prefixes, suffixes


def _common_prefix_lengths(
    strings: np.ndarray, left_indices: np.ndarray, right_indices: np.ndarray
) -> np.ndarray:
    left_rows = strings[left_indices]
    return (
        (left_rows != strings[right_indices]) | (left_rows == _END_SENTINEL)
    ).argmax(axis=1)


def _byte_units(texts: pa.Array) -> Units:
    data, bounds = to_flat_bytes(texts)
    return Units(data, np.arange(len(data) + 1), data, bounds)


def _slice_bytes(context: Column, start: Column, count: Column) -> Column:
    return F.substring(context, start + 1, count)


def _remove_byte_ranges(text: bytes, removed: list[tuple[int, int]]) -> bytes:
    starts, ends = zip(*removed, strict=True)
    return b"".join(
        text[start:end]
        for start, end in zip((0, *ends), (*starts, len(text)), strict=True)
    )
