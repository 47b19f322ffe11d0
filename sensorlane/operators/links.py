"""Connected components of sensor ids, linked by readings whose message key differs from their payload id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlane.operators.skew import skew_safe_join
from sensorlane.sources.workspace import materialize


def build_id_edges(readings: DataFrame) -> DataFrame:
    """Build distinct ``(low, high)`` edges between message keys and payload ids that differ and are both non-empty."""
    mismatched = readings.filter("msg_key <> id and msg_key <> '' and id <> ''")
    return mismatched.selectExpr(
        "least(msg_key, id) as low", "greatest(msg_key, id) as high"
    ).distinct()


def find_linked_groups(edges: DataFrame) -> DataFrame:
    """Return each linked sensor id with the minimum id and size of its connected component."""
    edges = find_connected_components(edges)
    sizes = edges.groupBy("low").agg((F.count("*") + 1).alias("group_size"))
    members = skew_safe_join(edges, sizes, "low").selectExpr(
        "high as sensor_id", "low as group_id", "group_size"
    )
    return members.union(sizes.select("low", "low", "group_size"))


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Given edges with ``low < high``, return an edge from each component's minimum node to each of its other nodes.

    Alternates large-star and small-star steps (Kiveris et al., "Connected Components in MapReduce and Beyond",
    2014) until every component is a star rooted at its minimum node. Paths shrink by a constant factor per step,
    the edge count never grows, and a node's neighbours are only aggregated, never collected into a list.
    """
    edges = materialize(edges, "links")
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)), "links")
    return edges


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("first"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    return skew_safe_join(edges, min_neighbours, "low", "left").selectExpr(
        "nvl(first, low) as low", "high"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    with_min_neighbour = skew_safe_join(edges, _min_neighbours(edges), "high")
    return with_min_neighbour.selectExpr(
        "first as low", "if(low = first, high, low) as high"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.selectExpr("stack(2, low, false, high, true) as (name, is_high)")
    return (
        endpoints.groupBy("name")
        .agg(F.expr("any(is_high) and count(*) > 1").alias("inner"))
        .filter("inner")
        .isEmpty()
    )
