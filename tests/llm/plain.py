"""Brute-force reference implementations of the corpus operators, on lists of (id, text)."""

from __future__ import annotations

import bisect
import re
from collections import Counter
from itertools import groupby

import numpy as np
import xxhash


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def windows(items, length: int) -> list:
    return [items[start : start + length] for start in range(len(items) - length + 1)]


def flags_to_ranges(flags: list[bool]) -> list[tuple[int, int]]:
    runs = (
        list(run) for flag, run in groupby(range(len(flags)), flags.__getitem__) if flag
    )
    return [(run[0], run[-1] + 1) for run in runs]


def coverage_mask(size: int, starts, length: int) -> list[bool]:
    mask = [False] * size
    for start in starts:
        mask[start : start + length] = [True] * length
    return mask


def repeated_words(docs: list[tuple], length: int) -> list[list[bool]]:
    """Flag each word covered by an n-gram that also occurs in a document with a smaller id."""
    tokenized_docs = [(doc_id, tuple(words(text))) for doc_id, text in docs]
    min_doc_ids = {}
    for doc_id, tokens in tokenized_docs:
        for ngram in windows(tokens, length) if doc_id is not None else ():
            min_doc_ids[ngram] = min(doc_id, min_doc_ids.get(ngram, doc_id))
    masks = []
    for doc_id, tokens in tokenized_docs:
        starts = [
            i
            for i, ngram in enumerate(windows(tokens, length))
            if doc_id is not None and min_doc_ids[ngram] < doc_id
        ]
        masks.append(coverage_mask(len(tokens), starts, length))
    return masks


def repeated_bytes(docs: list[tuple], length: int) -> list[list[bool]]:
    """Flag each byte covered by a byte n-gram that occurs more than once in the corpus."""
    texts = [(text or "").encode() for _, text in docs]
    counts = Counter(ngram for text in texts for ngram in windows(text, length))
    starts_per_doc = (
        [i for i, ngram in enumerate(windows(text, length)) if counts[ngram] > 1]
        for text in texts
    )
    return [
        coverage_mask(len(text), starts, length)
        for text, starts in zip(texts, starts_per_doc, strict=True)
    ]


def fingerprint(text: str | None) -> int:
    tokens = words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42)
        for shingle in windows(tokens, 3) or [tokens]
        if shingle
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def connected_components(ids: list, adjacency: np.ndarray) -> list:
    """Return the smallest non-null id in each row's connected component, given an ``adjacency`` matrix."""
    component_ids = {}
    for row in range(len(ids)):
        if row not in component_ids:
            component, stack = {row}, [row]
            while stack:
                unvisited = (
                    set(np.flatnonzero(adjacency[stack.pop()]).tolist()) - component
                )
                component |= unvisited
                stack += unvisited
            component_ids |= dict.fromkeys(
                component,
                min((ids[i] for i in component if ids[i] is not None), default=None),
            )
    return [component_ids[row] for row in range(len(ids))]


def hamming_matrix(fingerprints: list[int]) -> np.ndarray:
    values = np.array(fingerprints, np.uint64)
    return np.bitwise_count(values[:, None] ^ values)


def base_quality(text: str | None) -> tuple:
    tokens = tuple(words(text))
    lines = [line for line in (text or "").split("\n") if words(line)]
    counts = Counter(windows(tokens, 8))
    n_repeated = sum(
        coverage_mask(
            len(tokens),
            [i for i, ngram in enumerate(windows(tokens, 8)) if counts[ngram] > 1],
            8,
        )
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(tokens) < 20 or 100 * n_repeated > 30 * len(tokens)
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def best_fit_decreasing(lengths: list[int], capacity: int) -> int:
    """Return the number of sequences used by sequential best-fit-decreasing bin packing."""
    free_space = []
    for length in sorted(lengths, reverse=True):
        index = bisect.bisect_left(free_space, length)
        bisect.insort(
            free_space,
            (free_space.pop(index) if index < len(free_space) else capacity) - length,
        )
    return len(free_space)
