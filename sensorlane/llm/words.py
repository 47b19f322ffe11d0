"""Split, normalize and count words. A word is a maximal run of characters other than ASCII whitespace."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlane.llm.batches import (
    map_batches,
    bounds_to_segment_ids,
    sliced,
    text_or_empty,
)

WORD = r"[^\x20\x09-\x0D]+"

_SPACE = np.uint8(0x20)
_MAX_BUFFERED_TERMS = 250_000


def normalize_whitespace(text: Column) -> Column:
    """Collapse each run of ASCII whitespace in ``text`` to a single space and trim both ends."""
    return F.trim(
        F.regexp_replace(text, r"\x20[\x20\x09-\x0D]+|[\x09-\x0D][\x20\x09-\x0D]*", " ")
    )


def to_flat_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``values`` and the ``len(values) + 1`` offsets that delimit them."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_flat_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from bytes and offsets. Inverse of ``to_flat_bytes``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def is_white_space(data: np.ndarray) -> np.ndarray:
    return (data == _SPACE) | ((data >= 0x09) & (data <= 0x0D))


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, stored in one buffer with a single space after each word."""

    data: np.ndarray
    offsets: (
        np.ndarray
    )  # byte offset of each word in ``data``, followed by the buffer length
    bounds: (
        np.ndarray
    )  # index of each text's first word, followed by the total word count

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        data, text_offsets = to_flat_bytes(
            pc.binary_join_element_wise(texts.cast(pa.binary()), b"", b" ")
        )
        in_word = ~is_white_space(data)
        prev_in_word = np.roll(in_word, 1)
        bounds = np.searchsorted(np.flatnonzero(in_word & ~prev_in_word), text_offsets)
        data = np.where(in_word, data, _SPACE)[in_word | prev_in_word]
        return cls(
            data, np.concatenate(([0], np.flatnonzero(data == _SPACE) + 1)), bounds
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def encoded(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words and return the indices and the vocabulary."""
        dict_array = from_flat_bytes(self.data, self.offsets).dictionary_encode()
        return dict_array.indices.to_numpy(), pc.binary_slice(
            dict_array.dictionary, 0, -1
        ).cast(pa.string())


def word_ranges(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end byte offsets of the words in ``text``."""
    in_word = ~is_white_space(np.frombuffer(b" " + text + b" ", np.uint8))
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
    return boundaries[::2], boundaries[1::2]


def count_terms(
    docs: DataFrame, extract_terms: Callable[[pa.RecordBatch], pa.Table]
) -> DataFrame:
    """Count the occurrences ``n`` of each ``term`` per ``lang`` (including null), pre-aggregating before the shuffle.

    ``extract_terms`` maps a batch of ``(lang, word, n)`` counts to a table of ``(lang, term, n)`` counts.
    """

    def count_words(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = Words.of(batch["text"])
        word_ids, vocabulary = words.encoded()
        langs = batch["lang"].dictionary_encode(null_encoding="encode")
        lang_ids = langs.indices.to_numpy().astype(np.int64)[
            bounds_to_segment_ids(words.bounds)
        ]
        packed_keys, counts = np.unique((lang_ids << 32) | word_ids, return_counts=True)
        columns = [
            langs.dictionary.take(packed_keys >> 32),
            vocabulary.take(packed_keys & 0xFFFFFFFF),
            counts,
        ]
        return pa.record_batch(columns, names=["lang", "word", "n"])

    def merge_counts(counts: list[pa.Table]) -> pa.Table:
        sums = (
            pa.concat_tables(counts)
            .group_by(["lang", "term"], use_threads=False)
            .aggregate([("n", "sum")])
        )
        return sums.rename_columns({"n_sum": "n"})

    def count_partition_terms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = []
        for batch in sliced(batches, "text"):
            counts.append(extract_terms(count_words(batch)))
            if sum(map(len, counts)) > 2 * _MAX_BUFFERED_TERMS:
                counts = [merge_counts(counts)]
                if len(counts[0]) > _MAX_BUFFERED_TERMS:
                    yield from counts.pop().to_batches()
        if counts:
            yield from merge_counts(counts).to_batches()

    texts = docs.select(F.col("lang").cast("string"), text_or_empty().alias("text"))
    # Each task has already aggregated its counts, so repartition first to avoid Spark's map-side aggregation.
    counts = map_batches(
        texts, count_partition_terms, "lang string, term string, n bigint"
    ).repartition("lang", "term")
    return counts.groupBy("lang", "term").agg(F.sum("n").alias("n"))


def normalize_words(words: pa.Array) -> pa.Array:
    """Lowercase the words and strip leading and trailing ASCII punctuation."""
    return pc.utf8_lower(pc.ascii_trim(words, string.punctuation))
