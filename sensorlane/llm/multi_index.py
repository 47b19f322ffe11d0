"""An inverted multi-index (Babenko and Lempitsky, 2012). Each half of the vector dimensions has its own codebook,
and the Cartesian product of the two codebooks defines a grid of cells."""

from __future__ import annotations

import heapq
import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa

from sensorlane.llm.batches import sizes_to_offsets, bounds_to_segment_ids

_KMEANS_STEPS = 8
_CALIBRATION_PAIRS = 16_384
_CHUNK_ROWS = 1024


@dataclass(frozen=True)
class MultiIndex:
    """Assigns each vector to its nearest cell and probes cells within ``margin`` of that cell's squared distance."""

    codebooks: tuple[np.ndarray, np.ndarray]
    margin: float = 0.0

    @classmethod
    def fit(
        cls, sample: pa.Array, n_codes: int, min_cosine: float, target_recall: float
    ) -> MultiIndex:
        """Train each codebook with k-means and calibrate the margin to reach ``target_recall`` on worst-case pairs.

        These pairs have a cosine similarity of exactly ``min_cosine``. They are generated by rotating sampled vectors
        along directions in which the sample varies.
        """
        rng = np.random.default_rng(0)
        points = to_unit_vectors(
            sample, 2 * math.ceil(sample.value_lengths().to_numpy().max() / 2)
        )
        index = cls(
            tuple(
                _kmeans(subvectors, n_codes, rng) for subvectors in np.hsplit(points, 2)
            )
        )
        pairs = (
            _sample_pairs_at_cosine(points, min_cosine, rng)
            for _ in range(_CALIBRATION_PAIRS // _CHUNK_ROWS)
        )
        margins = np.concatenate(
            [index._margin_to_meet(left, right) for left, right in pairs]
        )
        return replace(
            index, margin=float(np.quantile(margins, target_recall, method="higher"))
        )

    def visits(self, vectors: pa.Array) -> list[list[int]]:
        """Return the cells to probe for each vector, nearest first."""
        probe_cells = []
        for start in range(0, len(vectors), _CHUNK_ROWS):
            points = to_unit_vectors(
                vectors[start : start + _CHUNK_ROWS], 2 * self.codebooks[0].shape[1]
            )
            rows, columns = (
                self._near_codes(excess) for excess in self._excess_distances(points)
            )
            probe_cells += map(self._traverse, rows, columns)
        return probe_cells

    def _traverse(
        self, rows: list[tuple[float, int]], columns: list[tuple[float, int]]
    ) -> list[int]:
        """Merge two ascending (distance, code) lists by summed distance, using the multi-sequence algorithm."""
        cells, frontier = [], [(0.0, 0, 0)]
        while frontier and frontier[0][0] <= self.margin:
            _, row, column = heapq.heappop(frontier)
            cells.append(rows[row][1] * len(self.codebooks[1]) + columns[column][1])
            if column == 0 and row + 1 < len(rows):
                heapq.heappush(frontier, (rows[row + 1][0], row + 1, 0))
            if column + 1 < len(columns):
                heapq.heappush(
                    frontier, (rows[row][0] + columns[column + 1][0], row, column + 1)
                )
        return cells

    def _near_codes(self, excess: np.ndarray) -> list[list[tuple[float, int]]]:
        candidates = [[] for _ in excess]
        points, codes = np.nonzero(excess <= self.margin)
        for point, distance, code in zip(
            points.tolist(), excess[points, codes].tolist(), codes.tolist(), strict=True
        ):
            candidates[point].append((distance, code))
        return list(map(sorted, candidates))

    def _excess_distances(self, points: np.ndarray) -> list[np.ndarray]:
        """Return each point's squared distance to every centroid minus that to its nearest one, per subspace."""
        subspace_distances = map(
            _relative_distances, np.hsplit(points, 2), self.codebooks
        )
        return [
            distances - distances.min(axis=1, keepdims=True)
            for distances in subspace_distances
        ]

    def _margin_to_meet(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the minimum margin at which either point of each pair probes the other's cell."""
        pair_idx = np.arange(len(left))
        subspace_excess = list(
            zip(
                self._excess_distances(left), self._excess_distances(right), strict=True
            )
        )
        left_margin = sum(
            left_excess[pair_idx, right_excess.argmin(axis=1)]
            for left_excess, right_excess in subspace_excess
        )
        right_margin = sum(
            right_excess[pair_idx, left_excess.argmin(axis=1)]
            for left_excess, right_excess in subspace_excess
        )
        return np.minimum(left_margin, right_margin)


def to_unit_vectors(vectors: pa.Array, dim: int) -> np.ndarray:
    """Convert vectors to float64, zero-pad or truncate them to ``dim`` dimensions, and L2-normalize them."""
    offsets = sizes_to_offsets(vectors.value_lengths().to_numpy())
    values = vectors.flatten().to_numpy().astype(np.float64)
    if (np.diff(offsets) == dim).all():
        return _normalize_rows(values.reshape(-1, dim))
    matrix = np.zeros((len(vectors), dim))
    rows = bounds_to_segment_ids(offsets)
    columns = np.arange(len(values)) - offsets[rows]
    matrix[rows[columns < dim], columns[columns < dim]] = values[columns < dim]
    return _normalize_rows(matrix)


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row. Prescaling by a power of two is exact and avoids overflow and underflow when squaring."""
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.maximum(
        np.linalg.norm(matrix, axis=1, keepdims=True), np.finfo(np.float64).tiny
    )


def _relative_distances(points: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Return squared point-to-centroid distances minus each point's squared norm."""
    return (codes**2).sum(axis=1) - 2 * points @ codes.T


def _kmeans(points: np.ndarray, n_codes: int, rng: np.random.Generator) -> np.ndarray:
    """Run Lloyd's algorithm with k-means++ seeding, which gives a cluster of near-duplicates about one centroid."""
    centroids, min_distances, squared_norms = (
        [points[0]],
        np.full(len(points), np.inf),
        (points**2).sum(axis=1),
    )
    while len(centroids) < n_codes:
        min_distances = np.clip(
            squared_norms + _relative_distances(points, centroids[-1][None])[:, 0],
            0,
            min_distances,
        )
        if min_distances.max() < 1e-12:
            break
        centroids.append(
            points[rng.choice(len(points), p=min_distances / min_distances.sum())]
        )
    centroids = np.array(centroids)
    chunks = np.array_split(points, math.ceil(len(points) / _CHUNK_ROWS))
    for _ in range(_KMEANS_STEPS):
        labels = np.concatenate(
            [_relative_distances(chunk, centroids).argmin(axis=1) for chunk in chunks]
        )
        sums = np.zeros_like(centroids)
        sizes = np.bincount(labels, minlength=len(centroids))
        np.add.at(sums, labels, points)
        centroids = sums[sizes > 0] / sizes[sizes > 0, None]
    return centroids


def _sample_pairs_at_cosine(
    points: np.ndarray, cosine: float, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    anchors, starts, ends = points[rng.integers(len(points), size=(3, _CHUNK_ROWS))]
    directions = ends - starts + rng.normal(scale=1e-3, size=anchors.shape)
    orthogonal = _normalize_rows(
        directions - anchors * (directions * anchors).sum(axis=1, keepdims=True)
    )
    return anchors, cosine * anchors + math.sqrt(1 - cosine**2) * orthogonal
