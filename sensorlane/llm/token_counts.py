"""Token counting under a unigram model, using Viterbi segmentation memoized in a trie.

The best segmentation of a pre-token's prefix does not depend on what follows it. Each worker therefore inserts the
distinct pre-tokens it sees into a trie, and computes the forward score and token count once per node. A pre-token's
count is read from its terminal node. No shuffle is needed, and token lists are never materialized.
"""

from __future__ import annotations

import math
from array import array
from collections.abc import Mapping, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from sensorlane.llm.batches import segment_sums, with_text_metrics
from sensorlane.llm.words import Words

# SentencePiece's marker for the whitespace before a word.
WORD_START = "▁"
UNKNOWN_PENALTY = 10.0
MAX_TRIE_NODES = 1_000_000

_CODE_POINT_BITS = 21
# Cap the depth: longer prefixes are rarely shared, and a text without whitespace would need one node per character.
_TRIE_DEPTH = 64


def read_unigram_scores(model_path: str | Path) -> dict[str, float]:
    """Read the log probability of each non-special piece in a SentencePiece model.

    Unigram models store these directly. BPE models only store integer ranks, which are converted using Zipf's law.
    """
    model = SentencePieceProcessor(model_file=str(model_path))
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    normal_ids = (
        piece_id
        for piece_id in range(len(model))
        if not any(is_special(piece_id) for is_special in special_checks)
    )
    scores = {
        model.id_to_piece(piece_id): model.get_score(piece_id)
        for piece_id in normal_ids
    }
    if not all(score.is_integer() for score in scores.values()):
        return scores
    harmonic_sum = sum(1 / rank for rank in range(1, len(scores) + 1))
    ranked_pieces = sorted(scores, key=scores.get, reverse=True)
    return {
        piece: -math.log(rank * harmonic_sum)
        for rank, piece in enumerate(ranked_pieces, 1)
    }


def count_tokens(
    docs: DataFrame, scores: Mapping[str, float], max_nodes: int = MAX_TRIE_NODES
) -> DataFrame:
    """Add ``n_words``, ``n_tokens`` and ``log_prob`` for the most likely segmentation of each row's full ``text``.

    A pre-token is a word prefixed with ``WORD_START``, and ``scores`` maps pieces to log probabilities. An
    out-of-vocabulary character falls back to one token per UTF-8 byte and scores ``UNKNOWN_PENALTY`` below the
    lowest-scoring piece. Ties go to the segmentation with the fewest tokens. Texts that are null or have no words
    yield zeros. Ids and duplicate rows do not affect the counts, and existing output columns are replaced. The trie
    is reset when it exceeds ``max_nodes``, which does not affect the results.
    """
    return with_text_metrics(
        docs,
        PrefixTrie(scores, max_nodes).count,
        "n_words bigint, n_tokens bigint, log_prob double",
    )


class PrefixTrie:
    """A trie of pre-tokens, caching the score and token count of each prefix's best segmentation. The root is node 0."""

    def __init__(self, scores: Mapping[str, float], max_nodes: int = MAX_TRIE_NODES):
        # Index every suffix of every piece, so the backward search for pieces ending at a node can stop at a miss.
        self._endings = {
            piece[start:]: -math.inf for piece in scores for start in range(len(piece))
        } | dict(scores)
        self._unknown_score = min(scores.values(), default=0.0) - UNKNOWN_PENALTY
        self._max_nodes = max_nodes
        self._clear()

    def __len__(self) -> int:
        return len(self._forward)

    def count(self, texts: pa.Array) -> dict:
        if len(self) > self._max_nodes:
            self._clear()
        words = Words.of(texts)
        word_ids, distinct_words = words.encoded()
        pre_tokens = (
            WORD_START + word for word in distinct_words.to_numpy(zero_copy_only=False)
        )
        terminals = np.fromiter(
            map(self.insert, pre_tokens), np.int64, len(distinct_words)
        )[word_ids]
        return {
            "n_words": np.diff(words.bounds),
            "n_tokens": segment_sums(
                np.frombuffer(self._tokens, np.int64)[terminals], words.bounds
            ),
            "log_prob": segment_sums(
                np.frombuffer(self._forward, np.float64)[terminals], words.bounds
            ),
        }

    def insert(self, pre_token: str) -> int:
        """Insert ``pre_token`` and return its terminal node. Only prefixes not already in the trie are scored."""
        children, node, path = self._children, 0, []
        for code_point in map(ord, pre_token[:_TRIE_DEPTH]):
            path.append(node)
            edge = node << _CODE_POINT_BITS | code_point
            node = children.get(edge)
            if node is None:
                node = children[edge] = self._add_node(pre_token, path)
        return (
            node
            if len(pre_token) <= _TRIE_DEPTH
            else self._add_tail(pre_token, array("q", [*path, node]))
        )

    def _add_tail(self, pre_token: str, path: array) -> int:
        """Score the part of a pre-token beyond the trie's depth limit, keeping only its terminal node."""
        terminal = len(self)
        while len(path) <= len(pre_token):
            path.append(self._add_node(pre_token, path))
        del self._forward[terminal:-1], self._tokens[terminal:-1]
        return terminal

    def _add_node(self, pre_token: str, ancestors: Sequence[int]) -> int:
        """Score the prefix that extends the last node in ``ancestors`` by one character, and return its new node."""
        suffix_scores = self._endings
        forward_scores = self._forward
        token_counts = self._tokens
        end = len(ancestors)
        best_score = forward_scores[ancestors[-1]] + self._unknown_score
        best_count = token_counts[ancestors[-1]] + len(pre_token[end - 1].encode())
        for start in range(end - 1, -1, -1):
            piece_score = suffix_scores.get(pre_token[start:end])
            if piece_score is None:
                break
            prefix_node = ancestors[start]
            score = forward_scores[prefix_node] + piece_score
            if score > best_score or (
                score == best_score and token_counts[prefix_node] < best_count
            ):
                best_score = score
                best_count = token_counts[prefix_node] + 1
        forward_scores.append(best_score)
        token_counts.append(best_count)
        return len(forward_scores) - 1

    def _clear(self) -> None:
        self._children, self._forward, self._tokens = (
            {},
            array("d", [0.0]),
            array("q", [0]),
        )
