"""Exact search for integer inner products within score windows, pruned with the angular triangle inequality.

Every vector is indexed with its norm and its angles to a few reference directions. If two vectors are at
angles a and b from one direction, the angle between them lies between |a - b| and a + b. The cosines of these,
times both norms, bound their inner product, which is only computed when the bounds overlap a window.
"""

from collections.abc import Iterator
from dataclasses import dataclass, fields

import numpy as np

from shelfmetrics.llm.exchange import serialize_arrays, deserialize_arrays

# Sentinel for an open-ended window; no inner product reaches this value.
UNBOUNDED = 2**62

_KMEANS_ITERATIONS = 8


def _normalize_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return unit vectors and L2 norms. A zero vector stays zero, so it is orthogonal to every vector."""
    norms = np.linalg.norm(vectors, axis=1)
    return vectors / np.where(norms > 0, norms, 1)[:, None], norms


def fit_reference_directions(sample: np.ndarray, count: int) -> np.ndarray:
    """Fit between one and ``count`` unit-length centroids to the sample using spherical k-means."""
    unit_vectors = _normalize_vectors(sample[sample.any(axis=1)])[0]
    directions = (
        unit_vectors[:count].copy() if len(unit_vectors) else np.eye(1, sample.shape[1])
    )
    for _ in range(_KMEANS_ITERATIONS):
        cluster_sums = np.zeros_like(directions)
        np.add.at(
            cluster_sums, (unit_vectors @ directions.T).argmax(axis=1), unit_vectors
        )
        centroids, norms = _normalize_vectors(cluster_sums)
        directions[norms > 0] = centroids[norms > 0]
    return directions


def compute_norms_and_angles(
    vectors: np.ndarray, directions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each vector's norm and its float32 angle to each reference direction."""
    unit_vectors, norms = _normalize_vectors(vectors)
    return norms, np.arccos(np.clip(unit_vectors @ directions.T, -1, 1)).astype(
        np.float32
    )


def score_bounds(
    min_angle: np.ndarray,
    max_angle: np.ndarray,
    norm_products: tuple[np.ndarray, ...],
    width: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return integer lower and upper bounds on an inner product, valid across the range of ``norm_products``.

    The angle range is widened to cover the error from float32 storage and from the arccos of a rounded sum of ``width``
    terms. That slack also covers rounding here, except where the cosine is flat (near 0 and pi), hence the margin.
    """
    margin = 8 * (width + 4) * np.finfo(float).eps
    slack = 1e-6 + 2 * np.sqrt(margin)
    min_cosine = np.cos(np.minimum(max_angle + slack, np.pi)) - margin
    max_cosine = np.cos(np.maximum(min_angle - slack, 0)) + margin
    lower_bound = np.ceil(
        np.minimum(min_cosine * norm_products[0], min_cosine * norm_products[-1])
    )
    upper_bound = np.floor(
        np.maximum(max_cosine * norm_products[0], max_cosine * norm_products[-1])
    )
    return lower_bound.astype(np.int64), upper_bound.astype(np.int64)


def overlaps(
    bounds: tuple[np.ndarray, np.ndarray], lows: np.ndarray, highs: np.ndarray
) -> np.ndarray:
    """Check whether each pair of bounds overlaps any window along the last axis of ``lows`` and ``highs``."""
    return (
        np.maximum(bounds[0][..., None], lows)
        <= np.minimum(bounds[1][..., None], highs)
    ).any(axis=-1)


@dataclass(frozen=True)
class Block:
    """Columnar batch of indexed vectors, one per row. For anchors, ``lows`` and ``highs`` hold the score windows."""

    row: np.ndarray
    vec_id: np.ndarray
    label: np.ndarray
    norm: np.ndarray
    vector: np.ndarray
    angles: np.ndarray
    lows: np.ndarray
    highs: np.ndarray

    def _arrays(self) -> dict[str, np.ndarray]:
        return {field.name: getattr(self, field.name) for field in fields(self)}

    def __len__(self) -> int:
        return len(self.row)

    def __getitem__(self, index: np.ndarray | int) -> "Block":
        return Block(**{name: values[index] for name, values in self._arrays().items()})

    def packed(self) -> bytes:
        """Serialize the block to compressed bytes, downcasting vector components to the smallest dtype that fits."""
        downcast = self.vector.astype(
            np.min_scalar_type(-1 - int(np.abs(self.vector).max()))
        )
        return serialize_arrays(
            **{
                name: values.ravel()
                for name, values in (self._arrays() | {"vector": downcast}).items()
            }
        )

    @classmethod
    def unpacked(cls, body: bytes) -> "Block":
        """Deserialize a block produced by ``packed``."""
        arrays = dict(deserialize_arrays(body))
        count = len(arrays["row"])
        matrix_fields = ("vector", "angles", "lows", "highs")
        return cls(
            **arrays
            | {
                name: arrays[name].reshape(count, len(arrays[name]) // count)
                for name in matrix_fields
            }
        )


def find_candidates(
    anchor: Block, block: Block, cell: int, same_label: bool
) -> np.ndarray:
    """Return the indices of block rows whose score bounds overlap one of the anchor's windows, excluding the anchor.

    The bounds use the two most informative reference directions: the nearest to the block and the nearest to the anchor.
    """
    indices = np.flatnonzero(
        ((block.label == anchor.label) == same_label) & (block.row != anchor.row)
    )
    min_angle, max_angle = 0.0, np.pi
    for direction in {cell, int(anchor.angles.argmin())}:
        anchor_angle = float(anchor.angles[direction])
        block_angles = block.angles[indices, direction].astype(float)
        min_angle = np.maximum(min_angle, np.abs(block_angles - anchor_angle))
        max_angle = np.minimum(
            max_angle, np.pi - np.abs(np.pi - block_angles - anchor_angle)
        )
    bounds = score_bounds(
        min_angle, max_angle, (anchor.norm * block.norm[indices],), len(anchor.vector)
    )
    return indices[overlaps(bounds, anchor.lows, anchor.highs)]


def top_k_per_window(
    anchors: Block, block: Block, cell: int, same_label: bool, count: int
) -> Iterator[tuple]:
    """Yield (anchor row, window, id, score) for the top ``count`` matches per window. The block must be sorted by id."""
    for index in range(len(anchors)):
        anchor = anchors[index]
        candidates = find_candidates(anchor, block, cell, same_label)
        scores = np.einsum(
            "ij,j->i", block.vector[candidates], anchor.vector, dtype=np.int64
        )
        for window, (low, high) in enumerate(
            zip(anchor.lows, anchor.highs, strict=True)
        ):
            matches = np.flatnonzero((scores >= low) & (scores <= high))
            if len(matches) > count:
                matches = matches[
                    scores[matches] >= np.partition(scores[matches], -count)[-count]
                ]
            for match in matches[np.argsort(-scores[matches], kind="stable")[:count]]:
                yield int(anchor.row), window, int(
                    block.vec_id[candidates[match]]
                ), int(scores[match])
