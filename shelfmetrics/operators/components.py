"""Connected components by iterative graph contraction, in a number of passes logarithmic in component size.

In each pass, every task finds the local components of its partition of the edges, each node takes the
best-ranked leader proposed by any task, and the edges are relabeled to connect the leaders. Nodes are
ranked by a hash seeded with the pass number, which eliminates a constant fraction of them per pass even
on a path graph (Bögeholz, Brand and Todor, "In-database connected component analysis").
Once at most ``LINKS_PER_MERGE`` edges remain, a single task computes the final components.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, min_by, xxhash64

from shelfmetrics.operators.joins import lookup, checkpoint_rows

# Pickle this module by value so that the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LINKS_PER_MERGE = 2_000_000


def find_component_roots(
    src: np.ndarray, dst: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Return the lowest node in each node's component, given in-memory edges between nodes numbered from 0."""
    parent = np.arange(num_nodes)
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        unmerged = parent[src] != parent[dst]
        src = parent[src[unmerged]]
        dst = parent[dst[unmerged]]
    return parent


def _find_local_leaders(links: pa.Table) -> pa.RecordBatch:
    """Map each node in ``links`` to the best-ranked node reachable through those edges."""
    a, b, rank_a, rank_b = (column.to_numpy() for column in links.columns)
    nodes, first_indices, endpoints = np.unique(
        np.concatenate([a, b]), return_index=True, return_inverse=True
    )
    ranks = np.concatenate([rank_a, rank_b])[first_indices]
    rank_order = np.argsort(ranks, kind="stable")
    nodes = nodes[rank_order]
    ranks = ranks[rank_order]
    roots = find_component_roots(
        *np.argsort(rank_order)[endpoints].reshape(2, -1), len(nodes)
    )
    return pa.record_batch(
        {"node": nodes, "leader": nodes[roots], "rank": ranks[roots]}
    )


def _merge_edge_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Find the local leaders for a partition's edges, processing them in chunks of bounded size."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= LINKS_PER_MERGE:
            yield _find_local_leaders(pa.Table.from_batches(buffer))
            buffer = []
    if buffer:
        yield _find_local_leaders(pa.Table.from_batches(buffer))


def _propose_leaders(links: DataFrame, seed: int) -> DataFrame:
    ranked = links.select(
        "a", "b", *(xxhash64(lit(seed), endpoint) for endpoint in "ab")
    )
    return ranked.mapInArrow(
        _merge_edge_batches, "node bigint, leader bigint, rank bigint"
    )


def _relabel_nodes(df: DataFrame, column: str, merges: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its leader from ``merges``, if it has one."""
    mapping = merges.selectExpr(f"node AS {column}", "leader AS _moved")
    joined = lookup(df, mapping, column, "left")
    return joined.withColumn(column, coalesce("_moved", column)).drop("_moved")


def connected_components(links: DataFrame) -> DataFrame:
    """Map every ``node`` with an edge ``(a, b)`` to another node to the ``leader`` that identifies its component."""
    edges = checkpoint_rows(links.select("a", "b").where("a != b"))
    merges_by_pass = []
    while edges.rows > LINKS_PER_MERGE:
        # Range partitioning co-locates the edges of adjacent IDs and spreads a high-degree node over many tasks.
        proposals = _propose_leaders(
            edges.frame.repartitionByRange("a", "b"), len(merges_by_pass)
        )
        merges = checkpoint_rows(
            proposals.groupBy("node").agg(min_by("leader", "rank").alias("leader"))
        ).frame
        merges_by_pass.append(merges)
        contracted = _relabel_nodes(
            _relabel_nodes(edges.frame, "a", merges), "b", merges
        ).where("a != b")
        edges = checkpoint_rows(
            contracted.selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct()
        )

    leaders = _propose_leaders(edges.frame.coalesce(1), len(merges_by_pass)).drop(
        "rank"
    )
    for merges in reversed(merges_by_pass):
        leaders = _relabel_nodes(merges, "leader", leaders)
    return leaders
