"""Tests for LSH near-duplicate detection and graph-based nearest-neighbour search against brute-force results."""

import math

import numpy as np
import pytest

from shelfmetrics.llm import queries
from shelfmetrics.llm.cross_polytope import hadamard_transform, near_duplicates
from shelfmetrics.llm.neighbours import GraphIndex
from shelfmetrics.llm.pruned_graph import Graph
from shelfmetrics.llm.vectors import unit_rows
from tests.llm.support import sample_rows, reference_component_ids
from tests.support.results import rows

SCHEMA = "vec_id long, embedding array<double>, label int"
INVALID_EMBEDDINGS = [
    None,
    [],
    [0.0, 0.0],
    [1.0, None],
    [1.0, math.nan],
    [1.0, math.inf],
]


def numbered(vectors: np.ndarray, labels=None) -> list[tuple]:
    return [
        (n, vector, 0 if labels is None else labels[n])
        for n, vector in enumerate(vectors.tolist())
    ]


def compute_recall(
    results: list[tuple], vectors: np.ndarray, query_ids: range
) -> float:
    """Return recall@10, after asserting that each query's scores and rank order are correct."""
    hits = 0
    for query_id in query_ids:
        distances = np.linalg.norm(vectors - vectors[query_id], axis=1)
        true_neighbours = [
            n for n in np.argsort(distances, kind="stable") if n != query_id
        ][:10]
        _, ranks, ids, scores = zip(
            *(row for row in results if row[0] == query_id), strict=True
        )
        assert ranks == tuple(range(1, 11)) and list(scores) == sorted(
            scores
        ) == pytest.approx(distances[list(ids)])
        hits += len(set(ids) & set(true_neighbours))
    return hits / (10 * len(query_ids))


def test_fast_transform_matches_hadamard_matrix():
    signs = [
        [(-1) ** (row & column).bit_count() for column in range(16)]
        for row in range(16)
    ]
    assert np.allclose(hadamard_transform(np.eye(16)), np.array(signs) / 4)


@pytest.mark.parametrize("tile_vectors", [512, 40])
def test_dense_clusters_chains_and_duplicates_match_brute_force(table, tile_vectors):
    rng = np.random.default_rng(0)
    random_vectors = rng.normal(size=(300, 48))
    cluster = random_vectors[0] + 0.15 * rng.normal(size=(200, 48))
    chain = np.outer(np.cos(0.25 * np.arange(9)), np.eye(48)[0]) + np.outer(
        np.sin(0.25 * np.arange(9)), np.eye(48)[1]
    )
    vectors = np.vstack(
        [
            chain,
            random_vectors,
            cluster,
            cluster[:20],
            3 * random_vectors[:40],
            random_vectors[[7] * 30],
        ]
    )
    labels = np.append(np.zeros(9, int), rng.random(len(vectors) - 9) < 0.2)
    adjacency = (unit_rows(vectors) @ unit_rows(vectors).T >= 0.93) & (
        labels == labels[:, None]
    )
    component_ids = reference_component_ids(
        list(range(len(vectors))), np.argwhere(adjacency)
    )
    result_df = near_duplicates(
        table(numbered(vectors, labels), SCHEMA),
        0.93,
        0.999_999,
        tile_vectors=tile_vectors,
    )
    assert rows(result_df) == [
        (n, adjacency[n].sum() - 1, component_id, n == component_id)
        for n, component_id in enumerate(component_ids)
    ]


def test_finds_pairs_just_above_threshold_and_none_below(table):
    base, orthogonal = map(
        unit_rows, np.random.default_rng(1).normal(size=(2, 2000, 64))
    )
    orthogonal = unit_rows(
        orthogonal - base * (base * orthogonal).sum(axis=1, keepdims=True)
    )
    cosines = np.repeat([0.930001, 0.929999], 1000)[:, None]
    vectors = np.vstack([base, cosines * base + np.sqrt(1 - cosines**2) * orthogonal])
    link_counts = [
        count
        for _, count in rows(
            near_duplicates(table(numbered(vectors), SCHEMA), 0.93), "vec_id", "n_links"
        )
    ]
    assert (
        sum(link_counts[:1000]) >= 985
        and max(link_counts) == 1
        and not any(link_counts[1000:2000])
    )


def test_near_duplicates_handles_edge_case_rows(table):
    singletons = [
        (n, vector, 1)
        for n, vector in enumerate(
            [*INVALID_EMBEDDINGS, *INVALID_EMBEDDINGS, [1.0, 2.0, 0.0]]
        )
    ]
    singletons += [(20, [1.0, 2.0], None), (21, [1.0, 2.0], None), (22, [1.0, 2.0], 2)]
    duplicates = [(30, [1.0, 2.0], 1), (31, [1e300, 2e300], 1), (31, [1e300, 2e300], 1)]
    df = table(
        [(None, [1.0, 2.0], 1), *singletons, *duplicates],
        SCHEMA,
        "node keys high first copies",
    )
    assert rows(near_duplicates(df, 0.93)) == [
        (None, 0, None, True),
        *[(n, 0, n, True) for n, _, _ in singletons],
        *[(n, 2, 30, n == 30) for n, _, _ in duplicates],
    ]
    assert near_duplicates(table([], SCHEMA), 0.93).isEmpty()


def test_sample_near_duplicates_match_brute_force(spark, sample):
    embeddings = sample_rows(sample, "embeddings")
    unit_vectors = unit_rows(np.array([row["embedding"] for row in embeddings]))
    labels = [[row["label"]] for row in embeddings]
    link_counts = (
        (unit_vectors @ unit_vectors.T >= 0.93) & (np.transpose(labels) == labels)
    ).sum(axis=1) - 1
    actual = rows(queries.embedding_duplicates(spark, sample), "vec_id", "n_links")
    assert actual == sorted(
        zip((row["vec_id"] for row in embeddings), link_counts, strict=True)
    )


def test_relaxed_pruning_keeps_more_edges_and_every_node_is_reachable():
    points = np.random.default_rng(2).normal(size=(600, 2)).astype(np.float32)
    strict, relaxed = (Graph.build(points, 24, 32, alpha) for alpha in (1.0, 1.5))
    assert (strict.neighbours >= 0).sum() < 0.7 * (relaxed.neighbours >= 0).sum()
    assert sorted(strict.search(points[:1], 600)[0]) == list(range(600))


def test_recall_across_shards_with_dense_cluster_and_duplicates(spark, table, tmp_path):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(6000, 32))
    vectors[::3] = vectors[1] + 0.05 * rng.normal(size=(2000, 32))
    vectors[::20] = vectors[2]
    df = table(numbered(vectors), SCHEMA)
    GraphIndex.build(df, tmp_path / "index", shard_vectors=2500)
    index = GraphIndex(spark.read.parquet(str(tmp_path / "index")))
    assert (
        index.rows.count() == 6000
        and index.rows.select("shard").distinct().count() == 3
    )
    results = rows(index.search(df.where("vec_id % 37 = 0"), block_queries=100))
    assert compute_recall(results, vectors, range(0, 6000, 37)) >= 0.95


def test_search_handles_invalid_rows_ties_and_few_candidates(table):
    valid_rows = [
        (10, [1.0, 1.0]),
        (13, [1.0, 2.0]),
        (12, [2.0, 1.0]),
        (12, [2.0, 1.0]),
        (11, [1.0, 1.0]),
        (14, [1.0]),
    ]
    vectors = [*enumerate(INVALID_EMBEDDINGS), *valid_rows, (None, [1.0, 1.0])]
    df = table(
        [(*row, None) for row in vectors], SCHEMA, "shard node dimension block score"
    )
    index = GraphIndex.build(df)
    empty_df = table([], SCHEMA)
    result_df = index.search(df.where("vec_id <= 10 OR vec_id = 14"))
    assert rows(result_df) == [(10, 1, 11, 0.0), (10, 2, 12, 1.0), (10, 3, 13, 1.0)]
    assert (
        index.search(empty_df).isEmpty()
        and GraphIndex.build(empty_df).search(df).isEmpty()
    )


def test_recall_on_sample_embeddings(spark, data_dir):
    sample_dir = str(data_dir / "sf0.1")
    embeddings = sorted(
        sample_rows(sample_dir, "embeddings"), key=lambda row: row["vec_id"]
    )
    vectors = np.array([row["embedding"] for row in embeddings])
    assert (
        compute_recall(
            rows(queries.embedding_neighbours(spark, sample_dir)),
            vectors,
            range(0, len(vectors), 100),
        )
        >= 0.95
    )
