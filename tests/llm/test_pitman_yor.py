"""Tests that the Pitman-Yor sampler has the correct distribution and the model is normalized and uses context."""

import itertools
import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col

from shelfmetrics.llm import queries
from shelfmetrics.llm.pitman_yor import PitmanYor
from shelfmetrics.llm.seating import (
    MAX_TABULATED_CUSTOMERS,
    table_count_probabilities,
    sample_table_counts,
    log_stirling,
)
from tests.llm.support import sample_rows, words_of
from tests.support.results import rows

SCHEMA = "doc_id long, text string, learn boolean"
SHORT_CHAIN = PitmanYor(burn_in=0, samples=2)


def draws(
    customers: int, opening: float, growth: float, discount: float, count: int = 20_000
) -> np.ndarray:
    random_bits = np.random.default_rng(0).integers(2**64, size=count, dtype=np.uint64)
    return sample_table_counts(
        np.full(count, customers),
        np.full(count, opening),
        np.full(count, growth),
        discount,
        random_bits,
    )


def test_sampled_table_counts_match_exhaustive_enumeration():
    opening, growth, discount = 0.6, 0.1, 0.7
    seatings = [((), 1.0)]
    for _ in range(6):
        with_new_table = [
            ((*sizes, 1), weight * (opening + growth * len(sizes)))
            for sizes, weight in seatings
        ]
        seatings = with_new_table + [
            ((*sizes[:i], size + 1, *sizes[i + 1 :]), weight * (size - discount))
            for sizes, weight in seatings
            for i, size in enumerate(sizes)
        ]
    exact = np.bincount(
        [len(sizes) for sizes, _ in seatings], [weight for _, weight in seatings]
    )
    assert np.bincount(draws(6, opening, growth, discount)) / 20_000 == pytest.approx(
        exact / exact.sum(), abs=0.01
    )


@pytest.mark.parametrize("opening", [0.001, 0.5, 5, 40, 300, 5000])
def test_large_customer_counts_match_expected_mean_and_std(opening):
    table_counts = np.arange(601)
    weights = log_stirling(600, 0.8)[600] + table_counts * math.log(opening)
    weights = np.exp(weights - weights.max())
    mean = np.average(table_counts, weights=weights)
    samples = draws(600, opening, 0.0, 0.8, 4000)
    assert samples.mean() == pytest.approx(mean, rel=0.04)
    assert samples.std() == pytest.approx(
        np.average((table_counts - mean) ** 2, weights=weights) ** 0.5,
        rel=0.2,
        abs=0.03,
    )


@pytest.mark.parametrize("customers", [129, 5000])
@pytest.mark.parametrize("discount", [0.1, 0.7, 0.85, 0.97])
def test_large_customer_counts_match_exact_distribution(customers, discount):
    stirling = np.zeros(1)
    for seated in range(1, customers):
        existing_table_term = stirling + np.log(
            seated - discount * np.arange(1, seated + 1)
        )
        stirling = np.logaddexp(
            np.append(existing_table_term, -np.inf), np.append(-np.inf, stirling)
        )
    for parent_prob, strength in itertools.product(
        [1e-7, 0.003, 0.3, 0.9, 1], [0.5, 5, 300, 1e4, 1e6, 1e9]
    ):
        opening = strength * parent_prob
        growth = discount * parent_prob
        log_weights = (
            stirling + np.log(opening + growth * np.arange(customers)).cumsum()
        )
        exact = np.exp(log_weights - np.logaddexp.reduce(log_weights))
        ((min_tables, probs),) = table_count_probabilities(
            *map(np.atleast_1d, (customers, opening, growth)), discount
        )
        assert (
            np.abs(
                np.pad(probs, (min_tables - 1, customers - min_tables + 1 - len(probs)))
                - exact
            ).sum()
            < 1e-6
        )
    mean = exact @ np.arange(1, customers + 1)
    assert draws(customers, opening, growth, discount, 500).mean() == pytest.approx(
        mean, rel=0.01
    )


def test_mean_table_count_is_continuous_at_tabulation_limit():
    at_limit, above_limit = (
        draws(MAX_TABULATED_CUSTOMERS + offset, 5 * 0.3, 0.85 * 0.3, 0.85).mean()
        for offset in (0, 1)
    )
    assert above_limit == pytest.approx(at_limit, abs=0.01)


def sequential_gibbs_scores(
    model: PitmanYor, train_texts: list[list], eval_texts: list[list]
) -> list[float]:
    """Return reference scores from a sequential Gibbs sampler that removes and reseats one customer at a time."""
    rng = random.Random(0)
    tables = defaultdict(list)
    totals = defaultdict(Counter)
    uniform_prob = 1 / (len({word for text in train_texts for word in text}) + 1)

    def get_hyperparameters(context: tuple) -> tuple[float, float]:
        return (
            (model.discount, model.strength)
            if context
            else (model.parent_discount, model.parent_strength)
        )

    def seating_weights(context: tuple, word: str) -> list[float]:
        discount, strength = get_hyperparameters(context)
        new_table_weight = (strength + discount * totals[context]["tables"]) * (
            probability((), word) if context else uniform_prob
        )
        return [*(size - discount for size in tables[context, word]), new_table_weight]

    def probability(context: tuple, word: str) -> float:
        return sum(seating_weights(context, word)) / (
            get_hyperparameters(context)[1] + totals[context]["customers"]
        )

    def update_seating(context: tuple, word: str, delta: int) -> None:
        sizes = tables[context, word]
        weights = seating_weights(context, word) if delta > 0 else sizes
        (table_index,) = rng.choices(range(len(weights)), weights)
        tables[context, word] = [
            size
            for n, old_size in enumerate([*sizes, 0])
            if (size := old_size + delta * (n == table_index))
        ]
        totals[context].update(
            customers=delta, tables=len(tables[context, word]) - len(sizes)
        )
        if context and len(tables[context, word]) != len(sizes):
            update_seating((), word, delta)

    def bigrams(text: list) -> list[tuple]:
        return [
            ((prev_word,), word)
            for prev_word, word in itertools.pairwise([None, *text])
        ]

    customers = [bigram for text in train_texts for bigram in bigrams(text)]
    mean_probs = Counter()
    for sweep in range(130):
        for bigram in customers:
            for delta in (-1, 1) if sweep else (1,):
                update_seating(*bigram, delta)
        if sweep >= 30:
            mean_probs.update(
                {
                    bigram: probability(*bigram) / 100
                    for text in eval_texts
                    for bigram in bigrams(text)
                }
            )
    return [
        sum(math.log10(mean_probs[bigram]) for bigram in bigrams(text))
        for text in eval_texts
    ]


def test_scores_match_sequential_gibbs_sampler(table):
    rng = random.Random(2)
    words = [f"w{n}" for n in range(300)]
    texts = [
        rng.choices(words, [1 / (n + 1) ** 1.4 for n in range(300)], k=30)
        for _ in range(160)
    ]
    assert max(Counter(itertools.pairwise(itertools.chain(*texts[20:]))).values()) > 300
    documents = table(
        [(n, " ".join(text), n >= 20) for n, text in enumerate(texts)], SCHEMA
    )
    # Rare-word probabilities vary widely between sweeps, so per-text scores need enough samples to agree.
    model = PitmanYor(samples=12)
    texts_with_eos = [[*text, None] for text in texts]
    actual = [
        score
        for _, score in rows(model.score(documents, col("learn")), "doc_id", "score")[
            :20
        ]
    ]
    expected = sequential_gibbs_scores(model, texts_with_eos[20:], texts_with_eos[:20])
    assert actual == pytest.approx(expected, rel=0.01) and sum(actual) == pytest.approx(
        sum(expected), rel=0.003
    )


def test_single_seating_corpus_matches_hand_computed_scores(table):
    model = PitmanYor(
        discount=0.5,
        strength=1,
        parent_discount=0.25,
        parent_strength=2,
        burn_in=0,
        samples=1,
    )
    documents = table([(1, "A b", True), (2, "b new", False)], SCHEMA)
    p_unknown = (2 + 0.25 * 3) / 4 / (2 + 3)
    p_known = p_unknown + (1 - 0.25) / (2 + 3)
    backoff = (1 + 0.5) / (1 + 1)
    expected = [
        ((1 - 0.5) / (1 + 1) + backoff * p_known) ** 3,
        backoff * p_known * backoff * p_unknown * p_known,
    ]
    actual = rows(model.score(documents, col("learn")), "doc_id", "score", "perplexity")
    assert actual == [
        pytest.approx((n, math.log10(p), p ** (-1 / 3)))
        for n, p in enumerate(expected, 1)
    ]


def test_text_probabilities_sum_to_one_regardless_of_block_size(table):
    train_rows = [
        (n, ["", "", "", "", "a", "a", "a a"][n % 7], True) for n in range(700)
    ]
    all_texts = [
        " ".join(words)
        for length in range(11)
        for words in itertools.product(["a", "new"], repeat=length)
    ]
    documents = table(
        [*train_rows, *((None, text, False) for text in all_texts)], SCHEMA
    )
    actual = rows(
        SHORT_CHAIN.score(documents, col("learn"), block_bytes=5000), "doc_id", "score"
    )
    assert sum(
        10**score for doc_id, score in actual if doc_id is None
    ) == pytest.approx(1, abs=1e-5)
    assert actual == rows(
        SHORT_CHAIN.score(documents.coalesce(1), col("learn")), "doc_id", "score"
    )


def test_model_learns_word_order(table):
    rng = random.Random(1)
    cycle = [f"w{n % 30}" for n in range(60)]
    documents = [(n, " ".join(cycle[n % 30 :][:20]), n > 0) for n in range(200)]
    documents.append((-1, " ".join(rng.sample(cycle[:20], 20)), False))
    shuffled, ordered = rows(
        SHORT_CHAIN.score(table(documents, SCHEMA), col("learn")),
        "doc_id",
        "perplexity",
    )[:2]
    assert ordered[1] < 2 and shuffled[1] > 100


def test_handles_null_duplicate_and_long_documents(table):
    documents = [
        (1, None, True),
        (2, "", None),
        (None, "x", True),
        (3, "x y", True),
        (3, "x y", True),
    ]
    df = table(
        [*documents, (4, "x z " * 400_000, False)],
        SCHEMA,
        "block body in_training score",
    )
    actual = SHORT_CHAIN.score(df, col("learn")).toArrow()
    assert rows(
        actual, "doc_id", "in_training", "n_tokens", "n_known", "train_tokens"
    ) == [
        (None, True, 2, 2, 9),
        (1, True, 1, 1, 9),
        (2, False, 1, 1, 9),
        *[(3, True, 3, 3, 9)] * 2,
        (4, False, 800_001, 400_001, 9),
    ]
    assert all(-math.inf < score < 0 for (score,) in rows(actual, "score"))


def test_handles_empty_training_set_and_empty_input(table):
    model = PitmanYor(burn_in=0, samples=1)
    assert rows(
        model.score(table([(1, "a b", False)], SCHEMA), col("learn")),
        "base_score",
        "score",
    ) == [(0, 0)]
    assert model.score(table([], SCHEMA), col("learn")).isEmpty()


def test_model_beats_add_one_baseline_on_sample_corpus(spark, sample):
    tokens = {
        row["doc_id"]: [*words_of(row["text"]), None]
        for row in sample_rows(sample, "documents")
    }
    held_out = {
        doc_id for doc_id in tokens if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    counts = Counter(
        token for doc_id in tokens.keys() - held_out for token in tokens[doc_id]
    )
    total = counts.total()
    actual = queries.document_perplexities(spark, sample).collect()
    assert sorted(row.doc_id for row in actual) == sorted(tokens)
    for row in actual:
        doc_tokens = tokens[row.doc_id]
        assert row[1:5] == (
            row.doc_id in held_out,
            len(doc_tokens),
            sum(token in counts for token in doc_tokens),
            total,
        )
        add_one_log_probs = (
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in doc_tokens
        )
        assert row.base_score == pytest.approx(sum(add_one_log_probs))
    assert sum(row.score - row.base_score for row in actual if row.held_out) > 0
