"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sensorlane.llm.batches import (
    BoundedCache,
    PickleByValue,
    map_batches,
    sizes_to_offsets,
    bounds_to_segment_ids,
    sliced,
    text_or_empty,
)
from sensorlane.llm.words import from_flat_bytes, to_flat_bytes, is_white_space

ID_TYPE = np.dtype("<u4")

_CHUNKS_PER_CALL = 512


def tokenizer_file(name: str, directory: str | None = None) -> Path:
    """Return the path of the vocabulary file ``name`` in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name)


def token_pieces(
    docs: DataFrame, tokenizer_path: str | Path, max_tokens: int, eos_token_id: int
) -> DataFrame:
    """Tokenize each row's ``text``, append ``eos_token_id`` and split the ids into pieces of ``max_tokens``.

    The first piece may be shorter. Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset within the
    document), ``length`` and ``ids`` (little-endian uint32 values).

    Null text is treated as empty and yields only ``eos_token_id``. Special token strings are encoded as ordinary
    text. Every row is a separate document, including duplicates and rows with a null id.
    """
    encoder = _CachingEncoder(Path(tokenizer_path).read_text(encoding="utf-8"))
    broadcast_encoder = docs.sparkSession.sparkContext.broadcast(PickleByValue(encoder))

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "text"):
            ids, doc_offsets = broadcast_encoder.value.encode(batch["text"])
            ids = np.insert(ids, doc_offsets[1:], eos_token_id)
            doc_lengths = np.diff(doc_offsets) + 1
            piece_bounds = sizes_to_offsets(-(-doc_lengths // max_tokens))
            doc_indices = bounds_to_segment_ids(piece_bounds)
            piece_indices = np.arange(len(doc_indices)) - piece_bounds[doc_indices]
            lengths = np.where(
                piece_indices == 0,
                (doc_lengths[doc_indices] - 1) % max_tokens + 1,
                max_tokens,
            )
            offsets = sizes_to_offsets(lengths)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": offsets[:-1] - offsets[piece_bounds[doc_indices]],
                    "length": lengths,
                    "ids": from_flat_bytes(
                        ids.view(np.uint8), offsets * ID_TYPE.itemsize
                    ).cast(pa.binary()),
                }
            )

    texts = docs.select(F.col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    return map_batches(
        texts,
        tokenize,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


class _CachingEncoder:
    """Wrapper around a ``tokenizers`` tokenizer that caches the token ids of each text chunk.

    For byte-level tokenizers, texts are split at guaranteed pre-token boundaries, so most chunks are single words.
    For other tokenizers, each text is one chunk.
    """

    def __init__(self, tokenizer_json: str):
        self._definition = tokenizer_json
        self._is_byte_level = _is_byte_level(json.loads(tokenizer_json))
        self._memo = BoundedCache()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the ``len(texts) + 1`` offsets that delimit each text's ids."""
        data, text_offsets = to_flat_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, dtype=bool)
        if self._is_byte_level:
            is_boundary[:-1] = _starts_pre_token(data)
        is_boundary[text_offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)

        chunks = from_flat_bytes(data, chunk_offsets).dictionary_encode()
        ids = self._memo.values(
            chunks.dictionary.cast(pa.string()), self._encode_chunks
        ).take(chunks.indices)
        token_offsets = ids.offsets.to_numpy()[
            np.searchsorted(chunk_offsets, text_offsets)
        ]
        return ids.values.to_numpy().astype(ID_TYPE, copy=False), token_offsets.astype(
            np.int64
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_padding()
        tokenizer.no_truncation()
        return tokenizer

    def _encode_chunks(self, chunks: list[str]) -> pa.Array:
        ids = []
        offsets = [0]
        batch_size = _CHUNKS_PER_CALL if self._is_byte_level else 1
        for start in range(0, len(chunks), batch_size):
            batch = chunks[start : start + batch_size]
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            offsets += (
                len(ids)
                + np.searchsorted(
                    encoding.word_ids, np.arange(len(batch)), side="right"
                )
            ).tolist()
            ids += encoding.ids
        return pa.ListArray.from_arrays(offsets, pa.array(ids, pa.uint32()))


def _starts_pre_token(data: np.ndarray) -> np.ndarray:
    """Return a mask of the byte-level pre-token starts that can be determined from ASCII characters alone.

    The pattern splits between a visible character and whitespace, and between a letter and punctuation. The last
    whitespace character before a visible one is attached to it if it is a space, and is otherwise its own pre-token.
    """
    is_whitespace = is_white_space(data)
    is_visible = (data > 0x20) & (data < 0x7F)
    is_letter = ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z"))
    is_last_whitespace = is_whitespace[:-1] & is_visible[1:]
    is_start = np.zeros(len(data), dtype=bool)
    is_start[1:] = (is_visible[:-1] & is_whitespace[1:]) | (
        is_letter[:-1] & is_visible[1:] & ~is_letter[1:]
    )
    is_start[1:] |= is_last_whitespace & (data[:-1] != 0x20)
    is_start[:-1] |= is_last_whitespace
    return is_start


def _is_byte_level(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
        and all(token["special"] for token in config.get("added_tokens", ()))
    )
