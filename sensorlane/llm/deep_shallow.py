"""Deep-shallow string sorting (Manzini and Ferragina, "Engineering a Lightweight Suffix Array Construction
Algorithm", 2004) for the suffixes within a single Spark task.

Multikey quicksort sorts the suffixes to a shallow depth. Remaining ties share long prefixes that quicksort would scan
repeatedly, so a blind trie sorts them with one full comparison each.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from sensorlane.llm.batches import run_start_mask

SHALLOW_BYTES = 160
KEY_BYTES = 8


def deep_shallow_order(
    strings: np.ndarray, buckets: np.ndarray, shallow_bytes: int = SHALLOW_BYTES
) -> np.ndarray:
    """Return the indices that sort the rows of a byte matrix within each run of equal ``buckets``.

    The matrix width must be a multiple of ``KEY_BYTES``.
    """
    keys = strings.view(">u8")[:, : shallow_bytes // KEY_BYTES].astype(np.uint64)
    order, tie_starts = _multikey_quicksort(keys, buckets)
    bounds = np.append(np.flatnonzero(tie_starts), len(order))
    has_ties = np.diff(bounds) > 1
    for start, end in zip(
        bounds[:-1][has_ties].tolist(), bounds[1:][has_ties].tolist(), strict=True
    ):
        rows = order[start:end]
        order[start:end] = rows[
            _blind_trie_order([strings[row].tobytes() for row in rows.tolist()])
        ]
    return order


def _multikey_quicksort(
    keys: np.ndarray, buckets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort the rows of ``keys`` per bucket, and a mask of where runs of equal rows start.

    Each partition is split three ways with its middle row's key as the pivot, and only rows equal to the pivot advance
    to the next key (Bentley and Sedgewick, 1997). Each iteration is vectorized across all partitions.
    """
    order = np.arange(len(keys))
    starts = run_start_mask(buckets)
    depth = np.zeros(len(keys), np.int64)
    while len(
        active := np.flatnonzero(
            ~(starts & np.append(starts[1:], True)) & (depth < keys.shape[1])
        )
    ):
        key = keys[order[active], depth[active]]
        partition_ids = np.cumsum(starts[active]) - 1
        bounds = np.append(np.flatnonzero(starts[active]), len(active))
        pivot = key[(bounds[:-1] + bounds[1:]) // 2][partition_ids]
        subpartition_ids = 3 * partition_ids + (key >= pivot) + (key > pivot)
        permutation = np.argsort(subpartition_ids, kind="stable")
        order[active] = order[active[permutation]]
        depth[active] += (key == pivot)[permutation]
        starts[active] = run_start_mask(subpartition_ids[permutation])
    return order, starts


@dataclass(slots=True)
class _TrieNode:
    """An internal node that branches on the byte at ``depth``, or a leaf whose depth is the string length."""

    depth: int
    rows: list[
        int
    ]  # Indices of a leaf's strings; an internal node uses one as a representative of its subtree
    children: dict[int, _TrieNode]


def _blind_trie_order(strings: list[bytes]) -> list[int]:
    """Return the indices that sort equal-length strings.

    Each insertion traverses the trie using only the branching bytes to find a string with the longest common prefix.
    A single comparison with that string determines the depth of the new branch.
    """
    length = len(strings[0])
    root = _TrieNode(length, [0], {})
    for row, string in enumerate(strings[1:], 1):
        path = [node := root]
        while node.children and (child := node.children.get(string[node.depth])):
            path.append(node := child)
        nearest = strings[node.rows[0]]
        if nearest == string:
            node.rows.append(row)
            continue
        depth = (
            length
            - ((int.from_bytes(string) ^ int.from_bytes(nearest)).bit_length() + 7) // 8
        )
        node = next(node for node in path if node.depth >= depth)
        if node.depth > depth:
            node.depth, node.children = depth, {
                nearest[depth]: _TrieNode(node.depth, node.rows, node.children)
            }
        node.children[string[depth]] = _TrieNode(length, [row], {})

    order, stack = [], [root]
    while stack:
        node = stack.pop()
        stack += (node.children[byte] for byte in sorted(node.children, reverse=True))
        if not node.children:
            order += node.rows
    return order
