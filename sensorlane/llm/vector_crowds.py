"""Find dense clusters of near-duplicate vectors and count their links without pairwise comparisons.

Angular distance satisfies the triangle inequality, so all vectors within half the threshold angle of a centroid are
linked to each other. Checking this takes one cosine similarity per vector, regardless of cluster size. The choice of
centroid affects recall but never produces false links.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlane.llm.multi_index import to_unit_vectors
from sensorlane.llm.ranks import hash_fraction
from sensorlane.llm.tables import checkpoint_and_clean_shuffle
from sensorlane.operators.skew import skew_safe_join

CELL_KEY = ["label", "width", "cell"]

_CLUSTER_KEY = ["label", "width", "crowd"]
# Prevents rounding errors from admitting a vector just outside the cluster radius.
_TOLERANCE = 1e-9


def assign_dense_clusters(
    probes: DataFrame, min_cosine: float, sample_size: int
) -> DataFrame:
    """Return each ``node`` that is near the centroid of a probed cell, with the lowest such cell id as ``crowd``.

    ``probes`` contains the ``embedding``, the cell's probe ``rank`` (0 for the node's own cell) and the cell's size
    (``residents``). Each centroid is the median of about ``sample_size`` of the cell's own vectors, which makes it
    robust to outliers.
    """

    def compute_centroid(cell: pa.Table) -> pa.Table:
        vectors = to_unit_vectors(
            cell["embedding"].combine_chunks(), cell["width"][0].as_py()
        )
        return cell.select(CELL_KEY)[:1].append_column(
            "centre", pa.array([np.median(vectors, axis=0)])
        )

    sample = probes.filter(
        (F.col("rank") == 0)
        & (hash_fraction("embedding") * F.col("residents") < sample_size)
    )
    schema = probes.selectExpr(
        *CELL_KEY, "cast(null as array<double>) as centre"
    ).schema
    centroids = checkpoint_and_clean_shuffle(
        sample.groupBy(CELL_KEY).applyInArrow(compute_centroid, schema), "cell-centres"
    )
    is_close = (
        _cosine("embedding", "centre") >= math.sqrt((1 + min_cosine) / 2) + _TOLERANCE
    )
    return (
        skew_safe_join(probes, centroids, CELL_KEY)
        .filter(is_close)
        .groupBy("node")
        .agg(F.min("cell").alias("crowd"))
    )


def count_intra_cluster_links(points: DataFrame) -> DataFrame:
    """Count the links of each clustered ``node`` within its cluster (``crowd``).

    ``n_links`` is the sum of the other members' ``copies``, and ``root`` is the cluster's lowest node id.
    """
    members = points.filter("crowd is not null")
    clusters = members.groupBy(_CLUSTER_KEY).agg(
        F.sum("copies").alias("total"), F.min("node").alias("root")
    )
    return skew_safe_join(members, clusters, _CLUSTER_KEY).selectExpr(
        "node", "total - copies as n_links", "root"
    )


def _cosine(left_col: str, right_col: str) -> Column:
    @F.arrow_udf("double")
    def cosine_similarity(left: pa.Array, right: pa.Array) -> pa.Array:
        dim = left.value_lengths().to_numpy().max()
        return pa.array(
            (to_unit_vectors(left, dim) * to_unit_vectors(right, dim)).sum(axis=1)
        )

    return cosine_similarity(left_col, right_col)
