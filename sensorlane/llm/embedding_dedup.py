"""Near-duplicate detection for embeddings using an inverted multi-index.

Each vector is assigned to one home cell of the index and probes as many of the nearest cells as the target recall
requires (see ``multi_index``). Spark groups a cell's indexed vectors (``residents``) with the query vectors that probe
it (``visitors``), and candidate pairs are verified by cosine similarity. Oversized cells are split into fixed-size
tiles, and each tile emits link counts and a spanning forest rather than all matching pairs. Near duplicates in a dense
cluster (``crowd``) around one centre skip pairwise comparison entirely (see ``vector_crowds``).

Identical vectors with the same label are deduplicated into one point, keyed by a 128-bit digest. All counting and
routing uses the digests, so the vectors themselves are shuffled only for comparison.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlane.llm.components import find_component_roots, with_component_ids
from sensorlane.llm.multi_index import MultiIndex, to_unit_vectors
from sensorlane.llm.ranks import hash_fraction
from sensorlane.llm.tables import checkpoint_and_clean_shuffle
from sensorlane.llm.vector_crowds import (
    CELL_KEY,
    assign_dense_clusters,
    count_intra_cluster_links,
)
from sensorlane.operators.skew import skew_safe_join

MIN_COSINE = 0.98
TARGET_RECALL = 0.999
SAMPLE_ROWS = 32_768
CELL_ROWS = 128
TILE_ROWS = 1024

_SAMPLE_ROWS_PER_CODE = 8
_DIGEST = ["digest_high", "digest_low"]
_MATCH_SCHEMA = "node bigint, n_links bigint, root bigint"
_VALID_VECTOR_FILTER = """
    label is not null and exists(embedding, x -> x <> 0)
    and forall(embedding, x -> x is not null and abs(x) < double('infinity'))
"""


def find_near_duplicate_vectors(
    vectors: DataFrame,
    min_cosine: float = MIN_COSINE,
    target_recall: float = TARGET_RECALL,
    sample_rows: int = SAMPLE_ROWS,
    cell_rows: int = CELL_ROWS,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return ``vec_id``, ``n_links`` and ``component_id`` (the smallest id in its connected component) for each row.

    Two rows are linked if they share a ``label`` and their ``embedding`` cosine similarity is at least ``min_cosine``.
    The index reaches ``target_recall`` at that threshold, and higher recall for more similar pairs. It is trained on at
    most ``sample_rows`` vectors but indexes every vector. Each cell holds about ``cell_rows`` vectors of the largest
    label, provided the sample has eight rows per code: up to two billion vectors per label with the defaults.

    Rows get no links if the label is null, or if the vector is null, empty, all zeros or has a null or non-finite
    component. Vectors of different dimensions are never linked. Duplicate rows are linked to each other. Rows with a
    null id are linked as usual, but ``component_id`` is null only if the component has no other id.
    """
    rows = vectors.select(
        F.col("vec_id").cast("bigint"),
        "label",
        "embedding",
        F.expr(_VALID_VECTOR_FILTER).alias("usable"),
    )
    digest_cols = F.xxhash64("label", "embedding"), F.xxhash64("embedding", "label")
    valid_rows = rows.filter("usable").withColumns(
        dict(zip(_DIGEST, digest_cols, strict=True))
    )
    ids = checkpoint_and_clean_shuffle(
        valid_rows.select("vec_id", "label", *_DIGEST), "vector-digests"
    )
    label_counts = ids.groupBy("label").agg(F.count_distinct(*_DIGEST).alias("points"))
    n_points, max_label_size = label_counts.agg(
        F.sum("points"), F.max("points")
    ).first()
    if not n_points:
        return rows.selectExpr("vec_id", "0L as n_links", "vec_id as component_id")

    n_codes = min(
        math.ceil(math.sqrt(max_label_size / cell_rows)),
        math.ceil(sample_rows / _SAMPLE_ROWS_PER_CODE),
    )
    index = MultiIndex.fit(
        _sample_vectors(valid_rows, n_points, sample_rows),
        n_codes,
        min_cosine,
        target_recall,
    )
    points = valid_rows.select(*_DIGEST, "embedding").dropDuplicates(_DIGEST)
    assignments = _with_dense_clusters(
        _assign_probe_cells(valid_rows, index), points, min_cosine, tile_rows
    )
    # Force a sort-merge join: the planner estimates tile size from the smaller assignments and would broadcast them.
    tiles = (
        _assign_tiles(assignments, tile_rows)
        .join(points.hint("merge"), _DIGEST)
        .drop(*_DIGEST)
    )
    matches = checkpoint_and_clean_shuffle(
        _verify(tiles, min_cosine).union(count_intra_cluster_links(assignments)),
        "vector-links",
    )

    link_counts = assignments.join(
        matches.groupBy("node").agg(F.sum("n_links").alias("n_links")), "node", "left"
    )
    members = skew_safe_join(
        ids,
        link_counts.selectExpr(
            *_DIGEST, "node", "nvl(n_links, 0) + copies - 1 as n_links"
        ),
        _DIGEST,
    )
    invalid_rows = rows.filter("usable is not true").selectExpr("vec_id", "null", "0")
    members = checkpoint_and_clean_shuffle(
        members.select("vec_id", "node", "n_links").union(invalid_rows), "vectors"
    )
    edges = matches.filter("root <> node").selectExpr("root as one", "node as other")
    return with_component_ids(members, edges, "vec_id").select(
        "vec_id", "n_links", "component_id"
    )


def _sample_vectors(vectors: DataFrame, n_points: int, sample_rows: int) -> pa.Array:
    """Sample the points with the smallest hashes, so the index does not depend on the input partitioning."""
    hashed = vectors.select(
        "embedding", hash_fraction("label", "embedding").alias("draw")
    )
    candidates = hashed.filter(F.col("draw") < (sample_rows + 64) / n_points).distinct()
    return (
        candidates.orderBy("draw")
        .limit(sample_rows)
        .toArrow()["embedding"]
        .combine_chunks()
    )


def _assign_probe_cells(vectors: DataFrame, index: MultiIndex) -> DataFrame:
    """Return each point's ``node`` id, row count (``copies``) and the ``cells`` it probes, home cell first."""

    @F.arrow_udf("array<bigint>")
    def get_probe_cells(embeddings: pa.Array) -> pa.Array:
        return pa.array(index.visits(embeddings), pa.list_(pa.int64()))

    probe_cols = F.size("embedding").alias("width"), get_probe_cells("embedding").alias(
        "cells"
    )
    points = vectors.select(*_DIGEST, "label", *probe_cols).groupBy(
        *_DIGEST, "label", "width"
    )
    assignments = points.agg(
        F.count("*").alias("copies"), F.min("cells").alias("cells")
    )
    return checkpoint_and_clean_shuffle(
        assignments.withColumn("node", F.monotonically_increasing_id()), "vector-cells"
    )


def _explode_probes(assignments: DataFrame) -> DataFrame:
    return assignments.select("*", F.posexplode("cells").alias("rank", "cell"))


def _with_dense_clusters(
    assignments: DataFrame, points: DataFrame, min_cosine: float, tile_rows: int
) -> DataFrame:
    """Add a nullable dense cluster id (``crowd``). Only cells with over ``tile_rows`` indexed points are searched."""
    cell_sizes = (
        _explode_probes(assignments)
        .filter("rank = 0")
        .groupBy(CELL_KEY)
        .agg(F.count("*").alias("residents"))
    )
    oversized_cells = checkpoint_and_clean_shuffle(
        cell_sizes.filter(F.col("residents") > tile_rows), "crowded-cells"
    )
    if oversized_cells.isEmpty():
        return assignments.withColumn("crowd", F.lit(None).cast("bigint"))
    probes = skew_safe_join(
        _explode_probes(assignments), oversized_cells, CELL_KEY
    ).join(points, _DIGEST)
    probes = checkpoint_and_clean_shuffle(
        probes.select(*CELL_KEY, "residents", "rank", "node", "embedding"),
        "crowded-vectors",
    )
    return checkpoint_and_clean_shuffle(
        assignments.join(
            assign_dense_clusters(probes, min_cosine, tile_rows), "node", "left"
        ),
        "vector-crowds",
    )


def _assign_tiles(assignments: DataFrame, tile_rows: int) -> DataFrame:
    """Replicate each point to every tile where it is a query (``visits``) or an indexed point (``resides``).

    A cell's indexed points are hash-partitioned into bands and its queries into stripes. A tile pairs one band with one
    stripe. The last bands and stripes are reserved for the cell's largest dense cluster, and the tiles where those
    intersect are skipped.
    """
    probes = _explode_probes(assignments)
    bucketed = skew_safe_join(
        probes, _plan_tile_grids(probes, tile_rows), CELL_KEY
    ).withColumn("inside", F.expr("crowd = main_crowd"))

    def build_bucket_expr(axis: str) -> str:
        cluster_bucket = f"outer_{axis} + pmod(hash(node), {axis} - outer_{axis})"
        return f"if(inside, {cluster_bucket}, pmod(hash(node), outer_{axis}))"

    bucketed = bucketed.selectExpr(
        "*",
        f"if(rank = 0, {build_bucket_expr('bands')}, -1) as band",
        f"{build_bucket_expr('stripes')} as stripe",
        "if(inside, outer_bands, bands) as bands_met",
        "if(rank > 0, 0, if(inside, outer_stripes, stripes)) as stripes_met",
    )
    tile_ids_expr = """array_union(
        if(bands_met = 0, array(), sequence(stripe, bands_met * stripes - 1, stripes)),
        if(stripes_met = 0, array(), sequence(band * stripes, band * stripes + stripes_met - 1)))"""
    role_exprs = (
        "tile % stripes = stripe as visits",
        "tile div stripes = band as resides",
    )
    return bucketed.withColumn("tile", F.explode(F.expr(tile_ids_expr))).selectExpr(
        *assignments.columns, "cell", "tile", *role_exprs
    )


def _plan_tile_grids(probes: DataFrame, tile_rows: int) -> DataFrame:
    """Compute the tile grid of each cell that has indexed points.

    Returns the cell's largest dense cluster (``main_crowd``), its number of ``bands`` and ``stripes``, and how many of
    those hold the points outside that cluster.
    """
    counts = F.count_if(F.col("rank") == 0).alias("residents"), F.count("*").alias(
        "visitors"
    )
    cells = probes.groupBy(*CELL_KEY, "crowd").agg(*counts).groupBy(CELL_KEY)
    cells = cells.agg(
        F.sum("residents").alias("residents"),
        F.sum("visitors").alias("visitors"),
        F.expr(
            "max(if(crowd is not null and residents > 0, struct(residents, visitors, crowd), null)) as main"
        ),
    )
    grid_cols = [F.col("main.crowd").alias("main_crowd")]
    for axis, count_col in (("bands", "residents"), ("stripes", "visitors")):
        cluster_size = F.coalesce(f"main.{count_col}", F.lit(0))
        outer_buckets = F.ceil((F.col(count_col) - cluster_size) / tile_rows)
        grid_cols += [
            outer_buckets.alias(f"outer_{axis}"),
            (outer_buckets + F.ceil(cluster_size / tile_rows)).alias(axis),
        ]
    return cells.filter("residents > 0").select(*CELL_KEY, *grid_cols)


def _verify(tiles: DataFrame, min_cosine: float) -> DataFrame:
    """Verify candidate pairs, returning each matched point's linked row count and component ``root`` per tile."""

    def verify_tile(tile: pa.Table) -> pa.Table:
        nodes = tile["node"].to_numpy()
        copies = tile["copies"].to_numpy()
        query_rows, indexed_rows = (
            np.flatnonzero(tile[role].to_numpy()) for role in ("visits", "resides")
        )
        points = to_unit_vectors(
            tile["embedding"].combine_chunks(), tile["width"][0].as_py()
        )
        # Intra-cluster links are counted separately. Treat each unclustered point as a singleton cluster.
        cluster_ids = pc.coalesce(tile["crowd"], pa.array(~nodes)).to_numpy()
        linked = (points[query_rows] @ points[indexed_rows].T >= min_cosine) & (
            cluster_ids[query_rows, None] != cluster_ids[indexed_rows]
        )
        src, dst = np.nonzero(linked)
        roots = find_component_roots(len(nodes), query_rows[src], indexed_rows[dst])

        # Queries count all their links. To avoid double counting, indexed points count only those their probes miss.
        n_links = np.zeros(len(nodes), np.int64)
        if len(src):
            has_reverse_probe = _probes_home_cell(
                tile["cells"].combine_chunks(), indexed_rows, query_rows
            )
            n_links[query_rows] += linked @ copies[indexed_rows]
            n_links[indexed_rows] += copies[query_rows] @ (
                linked & ~has_reverse_probe.T
            )
        matched = (n_links > 0) | (nodes[roots] != nodes)
        return pa.table(
            {
                "node": nodes[matched],
                "n_links": n_links[matched],
                "root": nodes[roots[matched]],
            }
        )

    return tiles.groupBy(*CELL_KEY, "tile").applyInArrow(verify_tile, _MATCH_SCHEMA)


def _probes_home_cell(
    cells: pa.Array, source_rows: np.ndarray, target_rows: np.ndarray
) -> np.ndarray:
    """Return a boolean matrix of whether each of ``source_rows`` probes the home cell of each of ``target_rows``."""
    home_cells = pc.list_element(cells.take(target_rows), 0).dictionary_encode()
    probe_cells = cells.take(source_rows)
    home_indices = (
        pc.index_in(probe_cells.flatten(), home_cells.dictionary)
        .fill_null(len(home_cells.dictionary))
        .to_numpy()
    )
    probed = np.zeros((len(source_rows), len(home_cells.dictionary) + 1), dtype=bool)
    probed[pc.list_parent_indices(probe_cells).to_numpy(), home_indices] = True
    return probed[:, home_cells.indices.to_numpy()]
