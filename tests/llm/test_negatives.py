"""Tests that mined triples match brute-force scoring and that the bounds prune most rows with no false negatives."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from shelfmetrics.llm.angular import (
    Block,
    find_candidates,
    compute_norms_and_angles,
    fit_reference_directions,
)
from shelfmetrics.llm.negatives import NegativeMiner
from tests.llm.support import sample_rows
from tests.support.results import rows

SCHEMA = "vec_id long, embedding array<double>, label int"


def brute_force_triples(
    embeddings: list[tuple], anchor_stride: int, miner: NegativeMiner = NegativeMiner()
) -> list[tuple]:
    valid_rows = [
        (vec_id, [math.floor(miner.scale * value) for value in vector], label)
        for vec_id, vector, label in embeddings
        if None not in (vec_id, vector, label)
        and all(value is not None and math.isfinite(value) for value in vector)
    ]
    triples, (min_percent, max_percent) = [], miner.percent
    for index, (anchor_id, anchor, label) in enumerate(valid_rows):
        if anchor_id % anchor_stride:
            continue
        others = valid_rows[:index] + valid_rows[index + 1 :]
        ranked = sorted(
            (-sum(map(int.__mul__, anchor, vector)), vec_id, other_label)
            for vec_id, vector, other_label in others
        )
        for score, positive_id in [
            (-negated_score, vec_id)
            for negated_score, vec_id, other_label in ranked
            if other_label == label
        ][: miner.positives]:
            hard_negatives = [
                row
                for row in ranked
                if row[2] != label
                and min_percent * score <= -100 * row[0] <= max_percent * score
            ]
            for rank, (negated_score, negative_id, _) in enumerate(
                hard_negatives[: miner.negatives], 1
            ):
                triples.append(
                    (anchor_id, positive_id, rank, negative_id, score, -negated_score)
                )
    return sorted(triples)


def make_clustered_vectors(count: int, width: int, noise: float) -> np.ndarray:
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(12, width)) / width**0.5
    return (
        centroids[np.arange(count) % 12]
        + noise * rng.normal(size=(count, width)) / width**0.5
    )


def make_block(vectors: np.ndarray, directions: np.ndarray) -> Block:
    row_ids = np.arange(len(vectors))
    zero_bounds = np.zeros((len(vectors), 1), np.int64)
    norms, angles = compute_norms_and_angles(vectors.astype(float), directions)
    block = Block(
        row_ids,
        row_ids,
        0 * row_ids,
        norms,
        vectors,
        angles,
        zero_bounds,
        zero_bounds.copy(),
    )
    return Block.unpacked(block.packed())


@pytest.mark.parametrize("size", [1, 300, 2**25])
@pytest.mark.parametrize("width", [1, 2, 3, 64])
def test_row_is_not_pruned_when_both_bounds_equal_its_score(size, width):
    vectors = np.random.default_rng(1).integers(-size, size + 1, (12, width))
    vectors = np.vstack(
        [vectors, -vectors, 3 * vectors, 3 * vectors + 1, 0 * vectors[:1]]
    )
    block = make_block(vectors, fit_reference_directions(vectors[:3].astype(float), 3))
    for index, scores in enumerate(vectors @ vectors.T):
        anchor = block[index]
        for other in np.delete(block.row, index):
            anchor.lows[:] = anchor.highs[:] = scores[other]
            assert other in find_candidates(
                anchor, block, int(block.angles[other].argmin()), same_label=True
            )


def test_prunes_most_clustered_vectors_before_scoring():
    vectors = np.floor(256 * make_clustered_vectors(3000, 32, 0.2)).astype(np.int64)
    block = make_block(vectors, fit_reference_directions(vectors.astype(float), 16))
    anchor = block[0]
    anchor.lows[:], anchor.highs[:] = 0.8 * anchor.norm**2, 0.95 * anchor.norm**2
    assert (
        0 < len(find_candidates(anchor, block, 1, same_label=True)) <= len(vectors) / 10
    )


@pytest.mark.parametrize(
    "miner",
    [
        NegativeMiner(),
        NegativeMiner(
            2, 4, (0, 100), scale=3, directions=5, sample_rows=40, block_components=600
        ),
    ],
)
def test_clusters_with_varied_norms_and_many_duplicates_match_brute_force(table, miner):
    vectors = make_clustered_vectors(900, 8, 0.3) * np.random.default_rng(2).lognormal(
        size=(900, 1)
    )
    vectors[::3] = vectors[0]
    embeddings = [(n - 100, vector, n % 5) for n, vector in enumerate(vectors.tolist())]
    actual = rows(miner.mine(table(embeddings, SCHEMA), col("vec_id") % 7 == 0))
    assert len(actual) > 500 and actual == brute_force_triples(embeddings, 7, miner)


def test_handles_edge_case_rows(table):
    edge_cases = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf],
        [0.7],
        [1.0, 0.0, 0.2],
        [-1e-9, 5000.0],
    ]
    vectors = [*edge_cases, *edge_cases, *make_clustered_vectors(40, 2, 1.0).tolist()]
    embeddings = [(n, vector, n % 2) for n, vector in enumerate(vectors)]
    embeddings += [
        *embeddings[-3:],
        (None, [1.0, 1.0], 0),
        (99, [1.0, 1.0], None),
        (100, [1.0, 1.0], 7),
    ]
    df = table(
        [*embeddings, (101, [1e30, 1.0], 0)],
        SCHEMA,
        "row vector norm cell is_anchor window score rank",
    )
    assert rows(NegativeMiner().mine(df, lit(True))) == brute_force_triples(
        embeddings, 1
    )


@pytest.mark.parametrize("embeddings", [[], [(n, [], n % 2) for n in range(4)]])
def test_handles_empty_input_and_zero_dimensional_vectors(table, embeddings):
    assert rows(
        NegativeMiner().mine(table(embeddings, SCHEMA), lit(True))
    ) == brute_force_triples(embeddings, 1)


def test_sample_embeddings_match_brute_force(spark, sample):
    embeddings = [
        (row["vec_id"], row["embedding"], row["label"])
        for row in sample_rows(sample, "embeddings")
    ]
    triples_df = NegativeMiner().mine(
        spark.read.parquet(f"{sample}/embeddings.parquet"), col("vec_id") % 20 == 0
    )
    assert rows(triples_df) == brute_force_triples(embeddings, 20)
