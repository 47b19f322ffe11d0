"""Remove passages that already occur in an earlier document, using seed-and-extend matching.

Documents are joined on winnowed anchors (see ``seeds``). The matches of an anchor are extended word by word to the
left and to the right, and those that reach the length threshold are merged into maximal repeats.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlane.llm.batches import factorize_pairs, run_start_mask
from sensorlane.llm.seeds import MAX_GROUP_ROWS, RepeatSearch, Units, remove_repeats
from sensorlane.llm.words import Words, word_ranges

MIN_WORDS = 13
ANCHOR_WORDS = 5


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    anchor_words: int = ANCHOR_WORDS,
    max_group: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Remove every sequence of ``min_words`` or more words that also occurs in a document with a smaller ``doc_id``.

    Adds ``kept_text`` and ``removed``, the maximal ``[start, end)`` ranges of removed word indices, replacing any
    existing columns with those names. Words are compared exactly, ignoring the whitespace between them, and always
    against the original input. Whitespace after a removed range is also removed; all other whitespace and null texts
    are preserved.

    Rows with the same id, including duplicate rows, are not deduplicated against each other. Rows with a null id are
    excluded from matching. ``anchor_words`` and ``max_group`` only affect how the work is partitioned.
    """
    search = RepeatSearch(
        window=min_words,
        seed=min(anchor_words, min_words),
        units=_word_units,
        cut=_slice_words,
        compare=partial(extend_matches, min_words=min_words),
        spare_first=True,
        max_group=max_group,
    )
    return remove_repeats(docs, search, _remove_word_ranges).withColumn(
        "kept_text", F.col("kept_text").cast("string")
    )


def extend_matches(
    contexts: pa.RecordBatch, min_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the range of each context covered by matches of at least ``min_words`` words with earlier documents.

    All matches of an anchor are extended at once, without materializing pairs: after each step, contexts that still
    match form an equivalence class. A match qualifies if its left and right extensions add up to ``min_words``.
    """
    words = Words.of(contexts["context"])
    word_ids, _ = words.encoded()
    seed_offsets = contexts["lead"].to_numpy()
    sizes = contexts["size"].to_numpy()
    doc_ids = contexts["doc"].field("doc_id").to_numpy()
    sentinel_ids = len(word_ids) + np.arange(len(seed_offsets))

    def refine_classes(steps: range) -> list[np.ndarray]:
        classes = [np.cumsum(run_start_mask(contexts["seed"].to_numpy()))]
        for step in steps:
            positions = seed_offsets + step
            next_word_ids = word_ids.take(words.bounds[:-1] + positions, mode="clip")
            classes.append(
                factorize_pairs(
                    classes[-1],
                    np.where(
                        (positions >= 0) & (positions < sizes),
                        next_word_ids,
                        sentinel_ids,
                    ),
                )
            )
        return classes

    left_classes = refine_classes(range(-1, -seed_offsets.max() - 1, -1))
    right_classes = refine_classes(range(min_words))
    match_starts = sizes.copy()
    match_ends = np.zeros_like(sizes)
    for left_length, left_class_ids in enumerate(left_classes):
        match_ids = factorize_pairs(
            left_class_ids, right_classes[min_words - left_length]
        )
        min_doc_ids = np.full(len(match_ids), np.iinfo(np.int64).max)
        np.minimum.at(min_doc_ids, match_ids, doc_ids)
        is_duplicate = doc_ids > min_doc_ids[match_ids]
        match_starts[is_duplicate] = seed_offsets[is_duplicate] - left_length
        match_ends[is_duplicate] = np.maximum(
            match_ends[is_duplicate], match_starts[is_duplicate] + min_words
        )
    return match_starts, match_ends


def _word_units(texts: pa.Array) -> Units:
    words = Words.of(texts)
    word_ids, vocabulary = words.encoded()
    word_bytes = vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
    )
    return Units(words.data, words.offsets, hashes[word_ids], words.bounds)


def _slice_words(context: Column, start: Column, count: Column) -> Column:
    return F.array_join(
        F.slice(F.split(context.cast("string"), " "), start + 1, count), " "
    ).cast("binary")


def _remove_word_ranges(text: bytes, removed: list[tuple[int, int]]) -> bytes:
    word_offsets = [*word_ranges(text)[0].tolist(), len(text)]
    kept_chunks, cursor = [], 0
    for start, end in removed:
        kept_chunks.append(text[cursor : word_offsets[start]])
        cursor = word_offsets[end]
    return (
        b"".join(kept_chunks) + text[cursor:]
        if cursor < len(text)
        else b"".join(kept_chunks).rstrip()
    )
