"""Near-duplicate clustering using connected components."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlane.operators.links import find_connected_components
from sensorlane.operators.skew import skew_safe_join

_MAX_EDGES_IN_MEMORY = 1_000_000


def with_component_ids(
    members: DataFrame, edges: DataFrame, id_column: str
) -> DataFrame:
    """Add ``component_id``, the smallest id in each member's connected component, and the component's ``root`` node.

    Each member has a bigint ``node``, shared by identical items, and ``edges`` connect node ``one`` to node ``other``.
    A member with a null node forms its own component. ``members`` is read twice.
    """
    roots = find_connected_components(
        edges.select("one", "other").mapInArrow(
            _contract_partition_edges, "low bigint, high bigint"
        )
    )
    with_roots = skew_safe_join(
        members, roots.selectExpr("high as node", "low as root"), "node", "left"
    )
    with_roots = with_roots.withColumn("root", F.coalesce("root", "node"))
    component_ids = with_roots.groupBy("root").agg(
        F.min(id_column).alias("component_id")
    )
    with_components = skew_safe_join(with_roots, component_ids, "root", "left")
    return with_components.withColumn(
        "component_id", F.coalesce("component_id", id_column)
    )


def contract_to_stars(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a minimal edge list that connects each component's smallest node to every other node in it."""
    nodes, endpoints = np.unique(np.concatenate((src, dst)), return_inverse=True)
    roots = find_component_roots(
        len(nodes), endpoints[: len(src)], endpoints[len(src) :]
    )
    is_leaf = roots != np.arange(len(nodes))
    return nodes[roots[is_leaf]], nodes[is_leaf]


def find_component_roots(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """For each node in ``0 .. n_nodes - 1``, return the smallest node in its connected component."""
    roots = np.arange(n_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        unmerged = roots[src] != roots[dst]
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
    return roots


def _contract_partition_edges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Contract edges within each partition, so that later shuffles have fewer and shorter paths to resolve."""
    src = dst = empty = np.empty(0, np.int64)
    for batch in batches:
        src = np.append(src, batch["one"].to_numpy())
        dst = np.append(dst, batch["other"].to_numpy())
        if len(src) >= _MAX_EDGES_IN_MEMORY:
            yield pa.record_batch(
                list(contract_to_stars(src, dst)), names=["low", "high"]
            )
            src = dst = empty
    if len(src):
        yield pa.record_batch(list(contract_to_stars(src, dst)), names=["low", "high"])
