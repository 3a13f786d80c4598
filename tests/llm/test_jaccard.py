"""Tests that the prefix-filtered Jaccard join finds the same clusters as a brute-force all-pairs comparison."""

import itertools
import random
from fractions import Fraction

import numpy as np
import pytest

from shelfmetrics.llm import jaccard, queries
from shelfmetrics.llm.jaccard import JaccardJoin, PrefixFilter
from shelfmetrics.llm.shingles import LEVEL_SHIFT
from tests.llm.support import (
    apply_random_edits,
    random_text,
    sample_rows,
    reference_component_ids,
    words_of,
)
from tests.support.results import rows, total_shuffle_bytes

SCHEMA = "doc_id long, text string"


def brute_force_clusters(
    documents: list[tuple], threshold_percent: int = 75, width: int = 5
) -> list[tuple]:
    ids, texts = zip(*documents, strict=True)
    shingle_sets = [
        {
            " ".join(words[start : start + width])
            for start in range(max(len(words) - width + 1, bool(words)))
        }
        for words in map(words_of, texts)
    ]
    edges = [
        (a, b)
        for (a, x), (b, y) in itertools.combinations(enumerate(shingle_sets), 2)
        if (overlap := len(x & y))
        and 100 * overlap >= threshold_percent * (len(x) + len(y) - overlap)
    ]
    return sorted(
        zip(
            ids,
            map(len, shingle_sets),
            reference_component_ids(ids, edges),
            strict=True,
        )
    )


def random_tokens(
    rng: np.random.Generator, count: int, levels: list[int]
) -> np.ndarray:
    return (
        rng.choice(levels, count) << LEVEL_SHIFT
        | rng.integers(2**LEVEL_SHIFT, size=count)
    ).astype(np.uint64)


@pytest.mark.parametrize(
    "threshold", [Fraction(3, 4), Fraction(1, 2), Fraction(9, 10), Fraction(1)]
)
def test_sets_at_threshold_share_a_signature_within_size_bounds(threshold):
    rng = np.random.default_rng(0)
    prefix_filter = PrefixFilter(threshold, [2, 4])
    for _ in range(600):
        overlap = int(rng.integers(1, 90))
        shared = random_tokens(rng, overlap, rng.integers(1, 7, 2))
        unshared = random_tokens(
            rng, int(overlap / threshold) - overlap, rng.integers(1, 7, 2)
        )
        x, y = (
            np.sort(np.append(shared, exclusive))
            for exclusive in np.split(unshared, [rng.integers(len(unshared) + 1)])
        )
        (signatures_x, max_sizes_x), (signatures_y, max_sizes_y) = (
            prefix_filter.signatures(x, len(x)),
            prefix_filter.signatures(y, len(y)),
        )
        assert set(signatures_x[max_sizes_x >= len(y)]) & set(
            signatures_y[max_sizes_y >= len(x)]
        )


def test_rare_tokens_are_signatures_and_frequent_token_combinations_scale_linearly():
    rng = np.random.default_rng(0)
    prefix_filter = PrefixFilter(Fraction(3, 4), [2, 4])
    rare, frequent = (np.sort(random_tokens(rng, 20_000, [level])) for level in (1, 6))
    assert np.array_equal(prefix_filter.signatures(rare, 20_000)[0], rare[:5001])
    combinations = prefix_filter.signatures(frequent, 20_000)[0]
    assert len(combinations) < 3 * 20_000 and not set(combinations) & set(frequent)


@pytest.mark.parametrize(
    ("percent", "width", "limits"),
    [(75, 5, (64, 4096)), (75, 5, (2, 8)), (50, 2, (1, 16))],
)
def test_clusters_of_edited_texts_match_brute_force(
    table, monkeypatch, percent, width, limits
):
    monkeypatch.setattr(jaccard, "_SLICE_SETS", 8)
    rng = random.Random(percent + limits[0])
    boilerplate = random_text(rng, 40)
    texts = [
        random_text(rng, rng.choice([1, 3, 6, 9, 20, 60, 200]), rng.choice([4, 5000]))
        for _ in range(40)
    ]
    texts += [f"{random_text(rng, rng.randrange(15))} {boilerplate}" for _ in range(80)]
    for _ in range(400):
        texts.append(apply_random_edits(rng, rng.choice(texts), rng.randrange(5)))
    documents = list(zip(rng.sample(range(-999, 999), len(texts)), texts, strict=True))
    join = JaccardJoin(percent / 100, width, limits, block_bytes=8000)
    assert rows(join.groups(table(documents, SCHEMA))) == brute_force_clusters(
        documents, percent, width
    )


def test_large_near_duplicate_cluster_verifies_linear_number_of_pairs(
    table, monkeypatch
):
    pair_counts = []
    original_verify = jaccard._verified

    def verify_and_count(pairs, **kwargs):
        pair_counts.append(pairs.count())
        return original_verify(pairs, **kwargs)

    monkeypatch.setattr(jaccard, "_verified", verify_and_count)
    rng = random.Random(3)
    base_text = random_text(rng, 200)
    documents_df = table(
        [(n, f"{apply_random_edits(rng, base_text, 2)} own{n}") for n in range(1500)],
        SCHEMA,
    )
    assert set(rows(JaccardJoin().groups(documents_df), "component_id")) == {(0,)}
    assert sum(pair_counts) < 3 * 1500


def test_handles_edge_case_rows(table):
    long_text = random_text(random.Random(4), 150_000)
    documents = [
        (1, None),
        (2, None),
        (3, ""),
        (4, " \n"),
        (5, "A b"),
        (6, "a\tB"),
        (7, "É"),
        (8, "é"),
        (None, "a b"),
    ]
    documents += [
        (9, "twice"),
        (9, "twice"),
        (9, "other"),
        (10, long_text),
        (11, f"{long_text} end"),
        (None, "nameless"),
    ]
    df = table(documents, SCHEMA, "row size node leader text_hash count place")
    assert rows(JaccardJoin().groups(df)) == [
        (None, 1, None),
        (None, 1, 5),
        *[(n, 0, n) for n in (1, 2, 3, 4)],
        *[
            (n, 1, component_id)
            for n, component_id in [
                (5, 5),
                (6, 5),
                (7, 7),
                (8, 8),
                (9, 9),
                (9, 9),
                (9, 9),
            ]
        ],
        (10, 149_996, 10),
        (11, 149_997, 10),
    ]
    deduplicated_df = JaccardJoin().deduplicate(df)
    assert deduplicated_df.columns == df.columns
    assert rows(deduplicated_df, "doc_id") == [
        (n,) for n in (None, 1, 2, 3, 4, 5, 7, 8, 9, 9, 10)
    ]


@pytest.mark.parametrize("documents", [[], [(1, None), (2, "")]])
def test_handles_tables_without_words(table, documents):
    assert rows(JaccardJoin().groups(table(documents, SCHEMA))) == [
        (n, 0, n) for n, _ in documents
    ]


def test_sample_corpus_matches_brute_force(spark, sample):
    expected = brute_force_clusters(
        [(row["doc_id"], row["text"]) for row in sample_rows(sample, "documents")]
    )
    assert rows(queries.document_duplicates(spark, sample)) == expected


def test_verification_of_shared_passages_avoids_shuffling_shingle_sets_per_pair(
    spark, table, monkeypatch
):
    rng = random.Random(7)
    original_verify = jaccard._verified
    metrics = []
    passages = [random_text(rng, 20) for _ in range(30)]
    documents = [(n, " ".join(sorted(rng.sample(passages, 18)))) for n in range(300)]

    def verify_and_measure_shuffle(pairs, **kwargs):
        bytes_before = total_shuffle_bytes(spark)
        edges_df = original_verify(pairs, **kwargs).checkpoint()
        metrics.append((total_shuffle_bytes(spark) - bytes_before, pairs.count()))
        return edges_df

    monkeypatch.setattr(jaccard, "_verified", verify_and_measure_shuffle)
    assert rows(JaccardJoin().groups(table(documents, SCHEMA))) == brute_force_clusters(
        documents
    )
    shuffle_bytes, num_pairs = map(sum, zip(*metrics, strict=True))
    assert num_pairs > 10_000 and shuffle_bytes < num_pairs * (2 * 18 * 20 * 8) / 5
