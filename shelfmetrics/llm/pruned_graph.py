"""Robust-pruned (Vamana) nearest-neighbour graph for a single shard of vectors.

Based on Subramanya et al., "DiskANN", with the growing-batch insertion from Manohar et al., "ParlayANN".
Searches are vectorized across queries. Each candidate is packed into a sortable uint64 that holds, from high to
low bits, its squared distance, its node id, and a flag marking whether the search has expanded it.
"""

from dataclasses import dataclass

import numpy as np

from shelfmetrics.llm.arrays import ranks_in_runs

_NO_CANDIDATE = np.uint64(2**64 - 1)
_ENTRY_POINTS = 8

SEARCH_BATCH_SIZE = 512


def _encode_candidates(differences: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    sq_distances = np.einsum("...i,...i->...", differences, differences)
    return (
        sq_distances.view(np.uint32).astype(np.uint64) << 32
        | nodes.astype(np.uint64) << 1
    )


def _candidate_nodes(candidates: np.ndarray) -> np.ndarray:
    """Extract the node id from each packed candidate, or -1 for an empty slot."""
    return candidates.astype(np.uint32).view(np.int32) >> 1


def robust_prune(
    points: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    alpha: float,
    degree: int,
) -> np.ndarray:
    """Select up to ``degree`` edges per node from its sorted candidates, nearest first.

    Each selected neighbour prunes the candidates that are closer to it than to the node by a factor of ``alpha``.
    """
    offsets = points[_candidate_nodes(candidates)] - points[nodes, None]
    dot_products = offsets @ offsets.transpose(0, 2, 1)
    sq_distances = dot_products.diagonal(axis1=1, axis2=2).copy()
    rows = np.arange(len(nodes))
    edges = np.full((len(nodes), degree), _NO_CANDIDATE)
    eligible = candidates != _NO_CANDIDATE
    for slot in range(degree):
        nearest = eligible.argmax(axis=1)
        edges[:, slot] = np.where(
            eligible[rows, nearest], candidates[rows, nearest], _NO_CANDIDATE
        )
        eligible &= (
            alpha**2
            * (
                sq_distances
                + sq_distances[rows, nearest, None]
                - 2 * dot_products[rows, nearest]
            )
            > sq_distances
        )
        eligible[rows, nearest] = False
    return edges


@dataclass(frozen=True)
class Graph:
    """Float32 ``points`` and their ``neighbours`` lists, padded with -1. The first points are the search entry points."""

    points: np.ndarray
    neighbours: np.ndarray

    @classmethod
    def build(cls, points: np.ndarray, degree: int, beam: int, alpha: float) -> "Graph":
        """Build the graph by inserting points in the given order, which should be random.

        For each new point, a greedy search finds candidates, pruning keeps a diverse subset, and reverse edges are
        added. An extra edge from each node to the next guarantees that the graph is strongly connected.
        """
        graph = cls(points, np.full((len(points), degree + 1), -1, np.int32))
        edges = np.full((len(points), degree), _NO_CANDIDATE)
        num_inserted = 1
        while num_inserted < len(points):
            new_nodes = np.arange(
                num_inserted,
                min(
                    num_inserted + min(num_inserted // 8 + 1, SEARCH_BATCH_SIZE),
                    len(points),
                ),
            )
            _, visited = graph._search(
                points[new_nodes], beam, min(num_inserted, _ENTRY_POINTS)
            )
            edges[new_nodes] = robust_prune(
                points,
                new_nodes,
                np.sort(visited, axis=1)[:, : 2 * beam],
                alpha,
                degree,
            )
            updated_nodes = np.concatenate(
                [new_nodes, _add_reverse_edges(points, edges, new_nodes, alpha)]
            )
            graph.neighbours[updated_nodes, :degree] = _candidate_nodes(
                edges[updated_nodes]
            )
            num_inserted += len(new_nodes)
        next_nodes = np.roll(np.arange(len(points)), -1)
        graph.neighbours[:, degree] = np.where(
            (graph.neighbours == next_nodes[:, None]).any(axis=1), -1, next_nodes
        )
        return graph

    def search(self, queries: np.ndarray, beam: int) -> np.ndarray:
        """Return the ``beam`` nearest nodes found by beam search for each query, padded with -1."""
        return _candidate_nodes(
            self._search(queries, beam, min(len(self.points), _ENTRY_POINTS))[0]
        )

    def _search(
        self, queries: np.ndarray, width: int, num_entry_points: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's final beam and all candidates expanded during its search."""
        beams = np.full((len(queries), width), _NO_CANDIDATE)
        visited = []
        seen = np.zeros((len(queries), len(self.points) + 1), bool)
        seen[:, -1] = True
        active = np.arange(len(queries))
        frontier = np.tile(np.arange(num_entry_points), (len(queries), 1))
        while len(active):
            rows, columns = np.nonzero(~seen[active[:, None], frontier])
            query_ids = active[rows]
            node_ids = frontier[rows, columns]
            seen[query_ids, node_ids] = True
            new_candidates = np.full(frontier.shape, _NO_CANDIDATE)
            new_candidates[rows, columns] = _encode_candidates(
                self.points[node_ids] - queries[query_ids], node_ids
            )
            beams[active] = merged = np.sort(
                np.hstack([beams[active], new_candidates]), axis=1
            )[:, :width]

            unexpanded = merged & 1 == 0
            has_unexpanded = unexpanded.any(axis=1)
            active = active[has_unexpanded]
            next_slot = unexpanded.argmax(axis=1)[has_unexpanded]
            visited.append(np.full(len(queries), _NO_CANDIDATE))
            visited[-1][active] = beams[active, next_slot]
            beams[active, next_slot] |= 1
            frontier = self.neighbours[_candidate_nodes(beams[active, next_slot])]
        return beams, np.stack(visited, axis=1)


def _add_reverse_edges(
    points: np.ndarray, edges: np.ndarray, new_nodes: np.ndarray, alpha: float
) -> np.ndarray:
    """Add reverse edges to the new nodes' neighbours, prune any over the degree limit, and return all neighbours."""
    degree = edges.shape[1]
    rows, columns = np.nonzero(edges[new_nodes] != _NO_CANDIDATE)
    forward_edges = edges[new_nodes[rows], columns]
    reverse_edges = forward_edges >> 32 << 32 | new_nodes[rows].astype(np.uint64) << 1
    order = np.lexsort([reverse_edges, _candidate_nodes(forward_edges)])
    targets, target_index = np.unique(
        _candidate_nodes(forward_edges)[order], return_inverse=True
    )
    rank = ranks_in_runs(target_index)
    candidates = np.full((len(targets), 2 * degree), _NO_CANDIDATE)
    candidates[:, :degree] = edges[targets]
    candidates[target_index[rank < degree], degree + rank[rank < degree]] = (
        reverse_edges[order][rank < degree]
    )
    candidates.sort(axis=1)
    edges[targets] = candidates[:, :degree]
    counts = (candidates != _NO_CANDIDATE).sum(axis=1)
    # Sort by candidate count so that lists of similar length are pruned in the same batch.
    over_limit = np.argsort(counts, kind="stable")[np.count_nonzero(counts <= degree) :]
    for start in range(0, len(over_limit), SEARCH_BATCH_SIZE):
        batch = over_limit[start : start + SEARCH_BATCH_SIZE]
        edges[targets[batch]] = robust_prune(
            points,
            targets[batch],
            candidates[batch, : counts[batch[-1]]],
            alpha,
            degree,
        )
    return targets
