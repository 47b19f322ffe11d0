"""Candidate generation for exact substring deduplication, using winnowed seeds.

A window is a fixed number of units (words or bytes). Winnowing (Schleimer, Wilkerson and Aiken, 2003) selects the
n-gram with the minimum hash in each window as its seed. Identical windows select the same seed at the same offset,
and adjacent windows usually share a seed, so a small set of seeds covers every window with no false negatives.

The first pass shuffles only seed hashes to find those that occur more than once. Only these seeds get a context: the
span of text covered by the windows that selected the seed. The operators compare a seed's contexts unit by unit, so
a hash collision costs an extra comparison but never changes the result.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlane.llm.batches import (
    doubling_steps,
    map_batches,
    sizes_to_offsets,
    bounds_to_segment_ids,
    run_start_mask,
    sliced,
    text_or_empty,
    rebatch_by_key,
)
from sensorlane.llm.tables import (
    DOCUMENT_KEY_TYPE,
    document_key,
    checkpoint_and_clean_shuffle,
)
from sensorlane.operators.skew import skew_safe_join

MAX_GROUP_ROWS = 1000

_CONTEXT_SCHEMA = f"doc {DOCUMENT_KEY_TYPE}, starts array<int>, seed bigint, lead int, size int, context binary"
_REPEAT_SCHEMA = f"doc {DOCUMENT_KEY_TYPE}, starts array<int>, size int"
_MAX_CACHED_CONTEXTS = 100_000
# Small enough that a slice's hashes stay in the CPU cache between passes.
_WINNOW_SLICE_BYTES = 1 << 18
_ODD_MULTIPLIER = 0x9E3779B97F4A7C15


class Units(NamedTuple):
    """A batch of texts flattened into one sequence of units."""

    data: np.ndarray
    offsets: (
        np.ndarray
    )  # start offset of each unit in ``data``, followed by the end offset of the last unit
    hashes: np.ndarray
    bounds: (
        np.ndarray
    )  # index of each text's first unit, followed by the total unit count


class Seeds(NamedTuple):
    """The seeds of a batch of texts, each with its text index, first unit index and context range."""

    hashes: np.ndarray
    owners: np.ndarray
    places: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


@dataclass(frozen=True)
class RepeatSearch:
    """Configuration for a repeated substring search.

    ``compare`` receives complete groups of contexts, sorted by ``seed``. A context has ``size`` units, of which
    ``lead`` precede the seed, and occurs at each offset in ``starts`` within document ``doc``. ``compare`` returns
    the repeated range of each context, which may be empty.
    """

    window: int
    seed: int
    units: Callable[[pa.Array], Units]
    cut: Callable[
        [Column, Column, Column], Column
    ]  # slice function: (context, zero-based start unit, unit count)
    compare: Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]]
    spare_first: bool  # if true, only matches in a document with a smaller id count; otherwise any other match does
    max_group: int = MAX_GROUP_ROWS

    def __post_init__(self):
        if not 1 <= self.seed <= self.window:
            raise ValueError("A seed has at least one unit, and no more than a window")


def remove_repeats(
    docs: DataFrame,
    search: RepeatSearch,
    remove_ranges: Callable[[bytes, list[tuple[int, int]]], bytes],
) -> DataFrame:
    """Add ``removed``, the maximal ranges of repeated units, and binary ``kept_text``, built by ``remove_ranges``."""

    @F.arrow_udf("kept_text binary, removed array<struct<start: int, end: int>>")
    def strip_repeats(texts: pa.Array, repeats: pa.Array) -> pa.Array:
        removed = _merge_ranges(repeats)
        kept_texts = [
            remove_ranges(text.as_py(), ranges) if ranges else None
            for text, ranges in zip(texts, removed, strict=True)
        ]
        ranges_type = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))
        columns = {
            "kept_text": pa.array(kept_texts, pa.binary()),
            "removed": pa.array(removed, ranges_type),
        }
        return pa.record_batch(columns).to_struct_array()

    df = docs.drop("kept_text", "removed").select(
        document_key().alias("doc"), F.struct("*").alias("row")
    )
    df = skew_safe_join(df, _find_repeats(docs, search), "doc", "left")
    text = F.make_valid_utf8("row.text").cast("binary")
    df = df.withColumn(
        "cut",
        strip_repeats.asNondeterministic()(
            F.when(F.isnotnull("repeats"), text), "repeats"
        ),
    )
    return df.select(
        "row.*", F.coalesce("cut.kept_text", text).alias("kept_text"), "cut.removed"
    )


def _find_repeats(docs: DataFrame, search: RepeatSearch) -> DataFrame:
    """Return the ``repeats`` of each ``doc`` that has any, as unsorted and possibly overlapping unit ranges."""
    texts = docs.select(document_key().alias("doc"), text_or_empty().alias("text"))
    if search.spare_first:
        texts = texts.filter("doc.doc_id is not null")
    shared_seeds = checkpoint_and_clean_shuffle(
        _shared_seeds(texts, search), "shared-seeds"
    )
    contexts = checkpoint_and_clean_shuffle(
        _extract_contexts(skew_safe_join(texts, shared_seeds, "doc"), search),
        "contexts",
    )
    groups, duplicate_dfs = _split_skewed_groups(
        contexts.filter("seed is not null"), search
    )
    known_repeats = (
        df.select("doc", "starts", "size")
        for df in (contexts.filter("seed is null"), *duplicate_dfs)
    )
    repeats = reduce(DataFrame.union, known_repeats, _compare_contexts(groups, search))
    spans = F.expr(
        "transform(starts, start -> named_struct('start', start, 'end', start + size))"
    )
    return checkpoint_and_clean_shuffle(
        repeats.groupBy("doc").agg(F.flatten(F.collect_set(spans)).alias("repeats")),
        "repeats",
    )


def _merge_ranges(repeats: pa.Array) -> list[list[tuple[int, int]]]:
    """Merge the overlapping or adjacent ranges in each list of ``repeats`` and return them sorted."""
    row_indices = pc.list_parent_indices(repeats).to_numpy()
    starts, ends = (
        np.sort((row_indices << 32) | repeats.flatten().field(name).to_numpy())
        for name in ("start", "end")
    )
    is_range_start = starts > np.append(-1, ends)[:-1]
    merged = [[] for _ in range(len(repeats))]
    for start, end in zip(
        starts[is_range_start].tolist(),
        ends[np.roll(is_range_start, -1)].tolist(),
        strict=True,
    ):
        merged[start >> 32].append((start & 0xFFFFFFFF, end & 0xFFFFFFFF))
    return merged


def winnow(units: Units, window_size: int, seed_length: int) -> Seeds:
    """Select the seeds of all windows that lie within a single text. Hash ties go to the leftmost position."""
    hashes = units.hashes.astype(np.uint64)
    for level, step in enumerate(doubling_steps(seed_length), 1):
        hashes = (
            hashes[:-step] * np.uint64(_ODD_MULTIPLIER * (2 * level + 1) % 2**64)
            + hashes[step:]
        )
    hashes *= np.uint64(_ODD_MULTIPLIER)

    # Pack the position into the low 32 bits of each key, so a window's minimum key also gives the seed's position.
    min_keys = (hashes & np.uint64(0xFFFFFFFF << 32)) | np.arange(
        len(hashes), dtype=np.uint64
    )
    for step in doubling_steps(window_size - seed_length + 1):
        min_keys = np.minimum(min_keys[:-step], min_keys[step:])

    run_starts = np.flatnonzero(run_start_mask(min_keys))
    positions = (min_keys[run_starts] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    text_indices = np.searchsorted(units.bounds, positions, side="right") - 1
    starts = np.maximum(run_starts, units.bounds[text_indices])
    ends = np.minimum(
        np.append(run_starts, len(min_keys))[1:] + window_size - 1,
        units.bounds[text_indices + 1],
    )
    has_full_window = ends - starts >= window_size
    return Seeds(
        *(
            values[has_full_window]
            for values in (
                hashes[positions].view(np.int64),
                text_indices,
                positions,
                starts,
                ends,
            )
        )
    )


def _shared_seeds(texts: DataFrame, search: RepeatSearch) -> DataFrame:
    """Return each document's ``seeds`` that also occur elsewhere.

    A task that sees a seed twice already knows it is shared. It sends one unsalted row to match rows from other
    tasks and salts the rest, so a passage common to many documents does not skew a single partition.
    """

    def emit_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        emitted_seeds = np.empty(0, np.int64)
        for batch in sliced(batches, "text"):
            hashes, text_indices = _sorted_seeds(batch, search)
            is_first = run_start_mask(hashes)
            is_new_text = is_first | run_start_mask(text_indices)
            group_ids = np.cumsum(is_first) - 1
            seeds = hashes[is_first]
            was_emitted = _is_in(seeds, emitted_seeds)
            is_known_shared = was_emitted | (
                np.bincount(group_ids[is_new_text] if search.spare_first else group_ids)
                > 1
            )
            emitted_seeds = seeds[is_known_shared]
            is_salted = ~is_first | was_emitted[group_ids]
            columns = {
                "seed": hashes,
                "known": is_known_shared[group_ids],
                "salted": is_salted,
            }
            deduped_columns = {
                name: values[is_new_text] for name, values in columns.items()
            }
            yield pa.record_batch(
                {"doc": batch["doc"].take(text_indices[is_new_text]), **deduped_columns}
            )

    # Salting depends on row order, so sort to ensure that a retried task salts the same rows.
    sorted_texts = texts.sortWithinPartitions("doc")
    seeds = map_batches(
        sorted_texts,
        emit_seeds,
        f"doc {DOCUMENT_KEY_TYPE}, seed bigint, known boolean, salted boolean",
    )
    seed_window = Window.partitionBy("seed", F.when(F.col("salted"), F.hash("doc")))
    shared_seeds = seeds.withColumn("places", F.count("*").over(seed_window)).filter(
        "known or places > 1"
    )
    return shared_seeds.groupBy("doc").agg(F.collect_set("seed").alias("seeds"))


def _sorted_seeds(
    batch: pa.RecordBatch, search: RepeatSearch
) -> tuple[np.ndarray, np.ndarray]:
    """Return a batch's seed hashes and their row indices, sorted by hash and then by row."""
    hashes, text_indices, row_offset = [], [], 0
    for chunk in sliced([batch], "text", _WINNOW_SLICE_BYTES):
        seeds = winnow(search.units(chunk["text"]), search.window, search.seed)
        hashes.append(seeds.hashes)
        text_indices.append(seeds.owners + row_offset)
        row_offset += len(chunk)
    hashes = np.concatenate(hashes)
    text_indices = np.concatenate(text_indices)
    order = np.argsort(hashes, kind="stable")
    return hashes[order], text_indices[order]


def _is_in(values: np.ndarray, value_set: np.ndarray | pa.Array) -> np.ndarray:
    return pc.is_in(values, value_set=pa.array(value_set)).to_numpy(
        zero_copy_only=False
    )


def _extract_contexts(texts: DataFrame, search: RepeatSearch) -> DataFrame:
    """Extract the contexts of each text's ``seeds``, with one row per distinct context even if a phrase repeats.

    Each task caches its recent contexts. A context that the cache identifies as a duplicate is repeated in full and
    cannot contribute new matches, so its ``seed`` and ``context`` are set to null. This keeps heavily duplicated
    text out of the shuffle.
    """

    def extract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        cache = {}
        for batch in sliced(batches, "text", _WINNOW_SLICE_BYTES):
            units = search.units(batch["text"])
            seeds = winnow(units, search.window, search.seed)
            is_shared = _is_in(seeds.hashes, batch["seeds"].flatten())
            hashes, text_indices, positions, starts, ends = (
                values[is_shared] for values in seeds
            )
            byte_slices = map(
                slice, units.offsets[starts].tolist(), units.offsets[ends].tolist()
            )
            contexts = zip(
                (positions - starts).tolist(),
                map(units.data.tobytes().__getitem__, byte_slices),
                strict=True,
            )
            distinct_keys, order, bounds = _group_indices(
                zip(text_indices.tolist(), contexts, strict=True)
            )
            first_indices, contexts = order[bounds[:-1]], [
                context for _, context in distinct_keys
            ]
            docs = batch["doc"].take(text_indices[first_indices])
            if len(cache) > _MAX_CACHED_CONTEXTS:
                cache.clear()
            is_duplicate = (
                _seen_with_smaller_id(cache, contexts, docs)
                if search.spare_first
                else _seen_twice_before(cache, contexts)
            )
            is_duplicate = np.fromiter(is_duplicate, bool, len(contexts))
            yield pa.record_batch(
                {
                    "doc": docs,
                    "starts": pa.ListArray.from_arrays(
                        bounds,
                        (starts - units.bounds[text_indices])[order].astype(np.int32),
                    ),
                    "seed": pa.array(hashes[first_indices], mask=is_duplicate),
                    "lead": (positions - starts)[first_indices].astype(np.int32),
                    "size": (ends - starts)[first_indices].astype(np.int32),
                    "context": pa.array(
                        [text for _, text in contexts], pa.binary(), mask=is_duplicate
                    ),
                }
            )

    return map_batches(texts, extract_partition, _CONTEXT_SCHEMA)


def _group_indices(keys: Iterable[Hashable]) -> tuple[list, np.ndarray, np.ndarray]:
    """Return the distinct ``keys``, the input indices ordered by group, and the group offsets into those indices."""
    key_to_group = {}
    group_ids = np.fromiter(
        (key_to_group.setdefault(key, len(key_to_group)) for key in keys), np.int64
    )
    return (
        list(key_to_group),
        np.argsort(group_ids, kind="stable"),
        sizes_to_offsets(np.bincount(group_ids)).astype(np.int32),
    )


def _seen_with_smaller_id(
    min_doc_ids: dict, contexts: list[tuple], docs: pa.Array
) -> Iterator[bool]:
    """Yield whether each context was already seen in a document with a smaller id."""
    for context, doc_id in zip(
        contexts, docs.field("doc_id").to_numpy().tolist(), strict=True
    ):
        if not (is_duplicate := min_doc_ids.get(context, doc_id) < doc_id):
            min_doc_ids[context] = doc_id
        yield is_duplicate


def _seen_twice_before(counts: dict, contexts: list[tuple]) -> Iterator[bool]:
    """Yield whether each context was already seen twice. The first two occurrences match each other downstream."""
    for context in contexts:
        counts[context] = count = counts.get(context, 0) + 1
        yield count > 2


def _split_skewed_groups(
    contexts: DataFrame, search: RepeatSearch
) -> tuple[DataFrame, list[DataFrame]]:
    """Split skewed seed groups to fit in a task. Return the regrouped contexts and any duplicates found.

    In a group of more than ``max_group`` rows, identical contexts are resolved by aggregation, and the distinct ones
    are rekeyed with longer seeds. Each iteration halves the part of a window outside the seed, so few are needed.
    """
    group_dfs = []
    duplicate_dfs = []
    seed_length = search.seed
    while True:
        group_sizes = contexts.groupBy("seed").count()
        hot_seeds = checkpoint_and_clean_shuffle(
            group_sizes.filter(F.col("count") > search.max_group).select("seed"),
            "crowded-seeds",
        )
        if hot_seeds.isEmpty():
            return reduce(DataFrame.unionByName, group_dfs, contexts), duplicate_dfs
        group_dfs.append(skew_safe_join(contexts, hot_seeds, "seed", "left_anti"))

        hot_contexts = skew_safe_join(contexts, hot_seeds, "seed", "left_semi")
        context_keys = ["seed", "lead", "context"]
        context_stats = hot_contexts.groupBy(context_keys).agg(
            F.min("doc.doc_id").alias("first"), F.sum(F.size("starts")).alias("places")
        )
        hot_contexts = checkpoint_and_clean_shuffle(
            skew_safe_join(hot_contexts, context_stats, context_keys),
            "crowded-contexts",
        )
        duplicate_dfs.append(
            hot_contexts.filter(
                "doc.doc_id > first" if search.spare_first else "places > 1"
            )
        )
        if seed_length == search.window:
            return reduce(DataFrame.unionByName, group_dfs), duplicate_dfs

        step = (search.window - seed_length + 1) // 2
        seed_length += step
        first_occurrences = (
            hot_contexts.filter("doc.doc_id <=> first")
            .drop("first", "places")
            .distinct()
        )
        contexts = checkpoint_and_clean_shuffle(
            _extend_seeds(first_occurrences, search, step, seed_length), "contexts"
        )


def _extend_seeds(
    contexts: DataFrame, search: RepeatSearch, step: int, seed_length: int
) -> DataFrame:
    """Rekey each context by extending its seed ``step`` units to ``seed_length``, once leftward and once rightward.

    Every window contains at least one of the two extended seeds, so identical windows still share a key.
    """
    seed_offset, size = F.col("place"), F.col("size")
    extensions = contexts.select(
        "*", F.posexplode(F.array(F.col("lead") - step, "lead")).alias("side", "place")
    )
    start = F.greatest(seed_offset + seed_length - search.window, F.lit(0))
    end = F.least(seed_offset + search.window, size)
    return extensions.filter(
        (seed_offset >= 0) & (seed_offset + seed_length <= size)
    ).select(
        "doc",
        F.transform("starts", lambda offset: offset + start).alias("starts"),
        F.xxhash64(
            "seed",
            "side",
            search.cut(F.col("context"), seed_offset, F.lit(seed_length)),
        ).alias("seed"),
        (seed_offset - start).alias("lead"),
        (end - start).alias("size"),
        search.cut(F.col("context"), start, end - start).alias("context"),
    )


def _compare_contexts(contexts: DataFrame, search: RepeatSearch) -> DataFrame:
    """Compare contexts by seed without materializing pairs, and map their repeated ranges to document offsets."""

    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "seed"):
            match_starts, match_ends = search.compare(batch)
            matched_rows = np.flatnonzero(match_starts < match_ends)
            docs = batch["doc"].take(matched_rows)
            starts = batch["starts"].take(matched_rows)
            positions = (
                starts.flatten().to_numpy()
                + match_starts[matched_rows][
                    bounds_to_segment_ids(starts.offsets.to_numpy())
                ]
            )
            starts = pa.ListArray.from_arrays(
                starts.offsets, positions.astype(np.int32)
            )
            yield pa.record_batch(
                {
                    "doc": docs,
                    "starts": starts,
                    "size": (match_ends - match_starts)[matched_rows].astype(np.int32),
                }
            )

    return (
        contexts.repartition("seed")
        .sortWithinPartitions("seed")
        .mapInArrow(compare_partition, _REPEAT_SCHEMA)
    )
