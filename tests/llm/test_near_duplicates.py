"""Tests for SimHash and embedding near-duplicate detection against a brute-force all-pairs comparison."""

from __future__ import annotations

import math
import random

import numpy as np
import pyarrow as pa
import pytest

from sensorlane.llm import embedding_dedup, simhash_dedup
from sensorlane.llm.components import with_component_ids
from sensorlane.llm.embedding_dedup import find_near_duplicate_vectors
from sensorlane.llm.multi_index import MultiIndex
from tests.llm import plain
from tests.llm.corpus import (
    edge_case_texts,
    generate_prose,
    table,
    with_clashing_columns,
)
from tests.support import assert_rows, make_df, collect_sorted_rows

VECTORS = "vec_id bigint, embedding array<double>, label int"


def test_fingerprints_and_groups_of_edge_case_documents(spark):
    long_text = generate_prose(random.Random(5), 3000)
    docs = [
        *edge_case_texts(),
        (20, long_text),
        (21, long_text.upper() + " more"),
        (22, "ONE"),
        (23, "Ö a"),
        (24, "ö a"),
    ]
    fingerprints = [plain.fingerprint(text) for _, text in docs]
    doc_ids = [doc_id for doc_id, _ in docs]
    component_ids = plain.connected_components(
        doc_ids, plain.hamming_matrix(fingerprints) <= 2
    )
    signed_fingerprints = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    groups_df = simhash_dedup.find_near_duplicate_groups(table(spark, docs))
    assert_rows(
        groups_df.drop("doc", "root"),
        zip(doc_ids, signed_fingerprints, component_ids, strict=True),
    )
    assert component_ids[-5:] == [20, 20, 3, 23, 24]

    deduped = collect_sorted_rows(
        simhash_dedup.drop_near_duplicates(table(spark, docs)).select("doc_id", "text")
    )
    assert len(deduped) == len(set(deduped))
    assert set(deduped) == {
        doc
        for doc, component_id in zip(docs, component_ids, strict=True)
        if doc[0] == component_id
    }


@pytest.mark.parametrize(
    ("max_distance", "max_bucket"), [(2, 1000), (2, 2), (1, 2), (3, 2), (4, 1000)]
)
def test_multi_index_hashing_matches_brute_force_pairs(spark, max_distance, max_bucket):
    rng = random.Random(max_distance)
    fingerprints = [0, 2**64 - 1, rng.getrandbits(64)]
    while len(fingerprints) < 400:
        flipped_bits = rng.sample(range(64), rng.randint(1, 2))
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in flipped_bits)
        )
    signed_fingerprints = np.unique(np.array(fingerprints, np.uint64).view(np.int64))
    left, right = np.nonzero(
        np.triu(
            plain.hamming_matrix(signed_fingerprints.view(np.uint64)) <= max_distance, 1
        )
    )
    fingerprints_df = spark.createDataFrame(
        pa.table({"fingerprint": signed_fingerprints})
    )
    pairs_df = simhash_dedup.find_hamming_pairs(
        fingerprints_df, max_distance, max_bucket
    )
    assert_rows(
        pairs_df,
        zip(
            signed_fingerprints[left].tolist(),
            signed_fingerprints[right].tolist(),
            strict=True,
        ),
    )


def test_long_chain_across_partitions_forms_one_component(spark):
    nodes = random.Random(6).sample(range(300), 300)
    edges_df = make_df(
        spark, zip(nodes, nodes[1:], strict=False), "one bigint, other bigint"
    ).repartition(7)
    members_df = make_df(
        spark,
        [*((900 - node, node) for node in range(301)), (5, None)],
        "id bigint, node bigint",
    )
    component_sizes_df = (
        with_component_ids(members_df, edges_df, "id").groupBy("component_id").count()
    )
    assert collect_sorted_rows(component_sizes_df) == [(5, 1), (600, 1), (601, 300)]


def clustered_vectors(n_rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Generate clustered vectors and their labels, with a third of the rows in one cluster.

    Cosine similarities within a cluster fall on both sides of 0.98.
    """
    rng = np.random.default_rng(7)
    cluster_ids = np.where(
        np.arange(n_rows) % 3 == 0, 0, rng.integers(n_rows // 4, size=n_rows)
    )
    vectors = rng.normal(size=(n_rows, 32))[cluster_ids] + rng.normal(
        scale=0.135, size=(n_rows, 32)
    )
    return vectors * rng.uniform(0.1, 10, size=(n_rows, 1)), rng.integers(
        2, size=n_rows
    )


def crowded_vectors(angles: np.ndarray) -> np.ndarray:
    """Generate vectors of varying magnitude at approximately the given ``angles`` from a single centre."""
    rng = np.random.default_rng(11)
    vectors = (
        rng.choice([-1.0, 1.0], 32)
        + rng.normal(size=(len(angles), 32)) * angles[:, None]
    )
    return vectors * rng.uniform(0.1, 10, size=(len(angles), 1))


def compute_links_and_duplicates(
    spark, vectors: np.ndarray, labels: np.ndarray, **options
) -> tuple[np.ndarray, np.ndarray]:
    n_rows = len(vectors)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(n_rows, dtype=bool)
    )
    embeddings = pa.table(
        {"vec_id": np.arange(n_rows), "embedding": vectors.tolist(), "label": labels}
    )
    return adjacency, np.array(
        collect_sorted_rows(
            find_near_duplicate_vectors(spark.createDataFrame(embeddings), **options)
        )
    )


def test_tiling_skewed_cell_counts_each_edge_once(spark):
    adjacency, actual = compute_links_and_duplicates(
        spark, *clustered_vectors(600), cell_rows=10_000, tile_rows=40
    )
    assert actual[:, 1].tolist() == adjacency.sum(axis=1).tolist()
    assert actual[:, 2].tolist() == plain.connected_components(
        list(range(600)), adjacency
    )


def test_dense_cluster_with_outliers_across_cells_matches_brute_force(spark):
    vectors = crowded_vectors(
        np.concatenate((np.full(400, 0.03), np.linspace(0.05, 0.25, 300)))
    )
    vectors = np.vstack((vectors, vectors[::7]))
    adjacency, actual = compute_links_and_duplicates(
        spark,
        vectors,
        np.arange(800) % 2,
        cell_rows=100,
        tile_rows=30,
        target_recall=1.0,
    )
    assert actual[:, 1].tolist() == adjacency.sum(axis=1).tolist()
    assert actual[:, 2].tolist() == plain.connected_components(
        list(range(800)), adjacency
    )


def test_dense_cluster_skips_pairwise_comparison(spark, monkeypatch):
    original_verify = embedding_dedup._verify
    captured_tiles = []
    monkeypatch.setattr(
        embedding_dedup,
        "_verify",
        lambda tiles, cosine: captured_tiles.append(tiles)
        or original_verify(tiles, cosine),
    )
    vectors = crowded_vectors(np.append(np.full(2000, 0.03), np.full(10, 0.2)))
    adjacency, actual = compute_links_and_duplicates(
        spark, vectors, np.zeros(2010, int), cell_rows=10_000, tile_rows=20
    )
    assert actual[:, 1].tolist() == adjacency.sum(axis=1).tolist()
    # Each cluster member is compared with the outliers once as a query and once as an indexed vector.
    # Each outlier is replicated across one row and one column of the 101 x 101 tile grid.
    assert captured_tiles[0].count() == 2000 * 2 + 10 * (2 * 101 - 1)


@pytest.mark.parametrize(("target", "least"), [(0.999, 0.99), (0.9, 0.88)])
def test_index_reaches_target_recall_without_false_positives(spark, target, least):
    options = {"target_recall": target, "cell_rows": 16, "sample_rows": 1000}
    adjacency, actual = compute_links_and_duplicates(
        spark, *clustered_vectors(3000), **options
    )
    in_small_cluster = np.arange(3000) % 3 > 0
    assert (actual[:, 1] <= adjacency.sum(axis=1)).all() and actual[:, 1].sum() % 2 == 0
    assert (
        actual[in_small_cluster, 1].sum() >= least * adjacency[in_small_cluster].sum()
    )


def test_index_probes_nearest_cells_in_distance_order():
    vectors = clustered_vectors(900)[0]
    index = MultiIndex.fit(pa.array(vectors.tolist()), 12, 0.98, 0.999)
    centroids = np.array(
        [
            [*first, *second]
            for first in index.codebooks[0]
            for second in index.codebooks[1]
        ]
    )
    probes = index.visits(pa.array(vectors.tolist()))
    for vector, probed_cells in zip(vectors, probes, strict=True):
        distances = ((centroids - vector / np.linalg.norm(vector)) ** 2).sum(axis=1)
        assert (
            probed_cells
            == np.argsort(distances)[
                : (distances <= distances.min() + index.margin).sum()
            ].tolist()
        )
    assert np.mean(list(map(len, probes))) < len(centroids) / 8


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [(100 + i, vector, 1) for i, vector in enumerate(invalid_vectors * 2)]
    expected = [(vec_id, 0, vec_id) for vec_id, _, _ in rows]
    rows += [
        (1, [1.0, 2.0], None),
        (2, [1.0, 2.0], None),
        (3, [1.0, 2.0], 2),
        (4, [1.0, 2.0, 0.0], 1),
    ]
    rows += [(5, [-1.0, -2.0], 1), (None, [3.0], 1)]
    expected += [(vec_id, 0, vec_id) for vec_id in (1, 2, 3, 4, 5, None)]
    rows += [
        (7, [1.0, 2.0], 1),
        (7, [1.0, 2.0], 1),
        (None, [1e300, 2e300], 1),
        (6, [1e-300, 2e-300], 1),
    ]
    expected += [(vec_id, 3, 6) for vec_id in (7, 7, None, 6)]
    assert_rows(
        find_near_duplicate_vectors(
            with_clashing_columns(spark.createDataFrame(rows, VECTORS))
        ),
        expected,
    )


def test_empty_embeddings_table_returns_no_rows(spark):
    assert (
        collect_sorted_rows(
            find_near_duplicate_vectors(spark.createDataFrame([], VECTORS))
        )
        == []
    )
