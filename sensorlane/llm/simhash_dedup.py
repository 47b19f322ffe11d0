"""Near-duplicate detection using SimHash fingerprints and multi-index hashing.

Two fingerprints within a small Hamming distance are closer still in at least one segment (Norouzi, Punjani and
Fleet, "Fast Search in Hamming Space with Multi-Index Hashing", 2012). Each segment therefore has its own hash table,
each fingerprint probes a small Hamming ball around each of its segments, and candidates are verified against the
full distance. No pair within the threshold is missed.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlane.llm.batches import (
    sizes_to_offsets,
    bounds_to_segment_ids,
    with_text_metrics,
)
from sensorlane.llm.components import with_component_ids
from sensorlane.llm.tables import document_key, checkpoint_and_clean_shuffle
from sensorlane.llm.words import Words
from sensorlane.operators.skew import skew_safe_join

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
MAX_BUCKET = 64

_BITS = 64
_HASH_SEED = 42


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return the key ``doc``, ``doc_id``, bigint ``fingerprint``, ``component_id`` and ``root`` of each input row.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits, and ``component_id`` is the
    smallest ``doc_id`` in the connected component. Texts that are null or have no words get fingerprint zero, so they
    share a component. Duplicate rows and ids each get their own output row. Documents with null ids are matched as
    usual, and ``component_id`` is null only if every id in the component is. ``root`` is the component's minimum
    fingerprint, which identifies it even in that case.
    """
    nodes = with_fingerprints(
        docs.select(document_key().alias("doc"), "text"), shingle_words
    )
    nodes = checkpoint_and_clean_shuffle(
        nodes.selectExpr("doc", "doc.doc_id", "fingerprint as node"), "fingerprints"
    )
    distinct_fingerprints = checkpoint_and_clean_shuffle(
        nodes.selectExpr("node as fingerprint").distinct(), "distinct-fingerprints"
    )
    groups = with_component_ids(
        nodes, find_hamming_pairs(distinct_fingerprints, max_distance), "doc_id"
    )
    return groups.selectExpr(
        "doc", "doc_id", "node as fingerprint", "component_id", "root"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one unchanged row per ``find_near_duplicate_groups`` group, choosing the smallest ``doc_id``."""
    representatives = find_near_duplicate_groups(
        docs, shingle_words, max_distance
    ).filter("doc_id <=> component_id")
    representatives = (
        representatives.groupBy("root").agg(F.min("doc").alias("_doc")).select("_doc")
    )
    keyed_docs = docs.select(
        document_key().alias("_doc"), F.struct("*").alias("row")
    ).dropDuplicates(["_doc"])
    return keyed_docs.join(representatives, "_doc", "left_semi").select("row.*")


def with_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add the SimHash ``fingerprint``: a bit is set if it is set in more than half of the XXH64 shingle hashes.

    A shingle is ``shingle_words`` consecutive words, or all words of a shorter text, joined by spaces, with ASCII
    letters lowercased. Repeated shingles count once per occurrence.
    """

    def compute_fingerprints(texts: pa.Array) -> dict:
        return {"fingerprint": _majority_bits(*_shingle_hashes(texts, shingle_words))}

    return with_text_metrics(docs, compute_fingerprints, "fingerprint bigint")


def _shingle_hashes(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all shingles and the index of each text's first shingle."""
    words = Words.of(pc.ascii_lower(texts))
    n_words = np.diff(words.bounds)
    bounds = sizes_to_offsets(
        np.maximum(n_words - shingle_words + 1, np.minimum(n_words, 1))
    )
    text_indices = bounds_to_segment_ids(bounds)
    first_words = np.arange(len(text_indices)) + (words.bounds - bounds)[text_indices]
    starts = words.offsets[first_words]
    ends = (
        words.offsets[
            np.minimum(first_words + shingle_words, words.bounds[text_indices + 1])
        ]
        - 1
    )
    shingles = map(
        words.data.tobytes().__getitem__,
        map(slice, memoryview(starts), memoryview(ends)),
    )
    return (
        np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)),
            np.uint64,
            len(text_indices),
        ),
        bounds,
    )


def _majority_bits(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    sizes = np.diff(bounds)
    non_empty = np.flatnonzero(sizes)
    fingerprints = np.zeros(len(sizes), np.uint64)
    for bit in np.arange(_BITS, dtype=np.uint64):
        votes = np.add.reduceat((hashes >> bit) & np.uint64(1), bounds[non_empty])
        fingerprints[non_empty] |= (2 * votes > sizes[non_empty]).astype(
            np.uint64
        ) << bit
    return fingerprints.view(np.int64)


def find_hamming_pairs(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    max_bucket_size: int = MAX_BUCKET,
) -> DataFrame:
    """Find all pairs ``one < other`` of distinct ``fingerprint`` values that differ in at most ``max_distance`` bits.

    Large clusters of near duplicates create a few hot buckets. A bucket with more than ``max_bucket_size``
    fingerprints is not scanned. Instead, its entries and probes each enumerate half of the remaining distance in the
    bits outside the segment and are joined on the full value. Either way, the candidates per probe are bounded.
    """
    index = _explode_bucket_keys(
        fingerprints, [(mask, 0) for mask, _ in _segments(max_distance)]
    ).toDF("segment", "key", "other")
    probes = _explode_bucket_keys(
        fingerprints,
        [
            (mask, flip)
            for mask, radius in _segments(max_distance)
            for flip in _hamming_ball(mask, radius)
        ],
    ).toDF("segment", "key", "one")
    bucket_keys = ["segment", "key"]
    hot_buckets = checkpoint_and_clean_shuffle(
        index.groupBy(bucket_keys)
        .count()
        .filter(F.col("count") > max_bucket_size)
        .drop("count"),
        "crowded-buckets",
    )

    candidates = [
        skew_safe_join(
            probes,
            skew_safe_join(index, hot_buckets, bucket_keys, "left_anti"),
            bucket_keys,
        ).select("one", "other")
    ]
    if not hot_buckets.isEmpty():
        hot_entries, hot_probes = (
            skew_safe_join(df, hot_buckets, bucket_keys, "left_semi")
            for df in (index, probes)
        )
        candidates.append(_meet_in_the_middle(hot_entries, hot_probes, max_distance))
    verified_pairs = reduce(DataFrame.union, candidates).filter(
        f"bit_count(one ^ other) between 1 and {max_distance}"
    )
    return verified_pairs.selectExpr(
        "least(one, other) as one", "greatest(one, other) as other"
    ).distinct()


def _segments(max_distance: int) -> list[tuple[int, int]]:
    """Return each segment's bit mask and search radius. A pair outside every radius exceeds ``max_distance``."""
    n_segments = max_distance // 2 + 1
    bounds = [_BITS * i // n_segments for i in range(n_segments + 1)]
    return [
        ((1 << bounds[i + 1]) - (1 << bounds[i]), (max_distance - i) // n_segments)
        for i in range(n_segments)
    ]


def _hamming_ball(mask: int, radius: int) -> list[int]:
    """Return every XOR mask that flips at most ``radius`` of the bits in ``mask``."""
    bits = [1 << position for position in range(_BITS) if mask >> position & 1]
    return [
        sum(subset) for size in range(radius + 1) for subset in combinations(bits, size)
    ]


def _bigint_array(values: list[int]) -> Column:
    return F.lit(np.array(values, np.uint64).view(np.int64))


def _explode_bucket_keys(
    fingerprints: DataFrame, segment_flips: list[tuple[int, int]]
) -> DataFrame:
    """Explode each fingerprint into bucket keys, given pairs of a segment mask and at most one bit to flip.

    Bits are only cleared: if two fingerprints differ in a bit, the one that has it set probes the other's bucket.
    """
    masks, bits = (
        _bigint_array(list(values)) for values in zip(*segment_flips, strict=True)
    )
    exploded = fingerprints.select(
        "fingerprint", F.inline(F.arrays_zip(masks, bits)).alias("segment", "flip")
    )
    exploded = exploded.filter("fingerprint & flip = flip")
    return exploded.selectExpr(
        "segment", "(fingerprint & segment) ^ flip as key", "fingerprint"
    )


def _meet_in_the_middle(
    entries: DataFrame, probes: DataFrame, max_distance: int
) -> DataFrame:
    """Find candidate pairs in hot buckets: entries and probes whose Hamming balls outside the segment intersect."""

    def flips_outside_segment(radius: int) -> Column:
        masks = [mask for mask, _ in _segments(max_distance)]
        balls = F.array(
            *(_bigint_array(_hamming_ball(~mask, max(radius, 0))) for mask in masks)
        )
        return F.map_from_arrays(_bigint_array(masks), balls)[F.col("segment")]

    entry_radius = max_distance // 2
    probe_radius = max_distance - entry_radius
    probe_flips = F.when(
        F.expr("one & segment = key"), flips_outside_segment(probe_radius)
    ).otherwise(flips_outside_segment(probe_radius - 1))
    entries = entries.withColumn("flip", F.explode(flips_outside_segment(entry_radius)))
    probes = probes.withColumn("flip", F.explode(probe_flips))
    return (
        probes.selectExpr("segment", "((one & ~segment) | key) ^ flip as point", "one")
        .join(
            entries.selectExpr("segment", "other ^ flip as point", "other"),
            ["segment", "point"],
        )
        .select("one", "other")
    )
