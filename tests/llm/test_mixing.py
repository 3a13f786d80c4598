"""Tests that the min-cost flow is optimal and that document selection follows its allocation."""

import itertools
import random
from collections import Counter

import pytest
from pyspark.sql.functions import col

from shelfmetrics.llm import queries
from shelfmetrics.llm.mixing import (
    COST_STEPS_PER_EPOCH,
    allocate_capped_shares,
    build_mix,
    solve_min_cost_flow,
    word_count,
)
from tests.llm.support import sample_rows, words_of
from tests.support.results import rows

SCHEMA = "doc_id long, sources array<string>, words long"
PATTERNS = [
    pattern for count in (1, 2, 3) for pattern in itertools.combinations("abc", count)
]


def run_mix(documents_df, weights, **kwargs):
    return build_mix(documents_df, col("sources"), col("words"), weights, **kwargs)


def cost(sizes: dict, allocation: dict) -> int:
    return sum(
        token * COST_STEPS_PER_EPOCH // sizes[pattern] + 1
        for pattern in sizes
        for token in range(allocation[pattern])
    )


def is_assignment_feasible(allocation: dict, quotas: dict) -> bool:
    """Check Hall's condition: tokens restricted to any subset of sources must fit within its total quota."""
    return all(
        sum(
            amount
            for pattern, amount in allocation.items()
            if set(pattern) <= set(sources)
        )
        <= sum(map(quotas.get, sources))
        for sources in PATTERNS
    )


@pytest.mark.parametrize("seed", range(25))
def test_min_cost_max_flow_matches_brute_force(seed):
    rng = random.Random(seed)
    sizes = {pattern: rng.choice([8, 8, 16]) for pattern in rng.sample(PATTERNS, 3)}
    quotas = {source: rng.randrange(22) for source in "abc"}
    flows = solve_min_cost_flow(sizes, quotas, 2)
    for source, source_flow in flows.items():
        assert source_flow.total() <= quotas[source] and all(
            source in pattern for pattern in source_flow
        )
    candidates = itertools.product(*(range(2 * size + 1) for size in sizes.values()))
    feasible = [
        allocation
        for amounts in candidates
        if is_assignment_feasible(
            allocation := dict(zip(sizes, amounts, strict=True)), quotas
        )
    ]
    actual = sum(flows.values(), Counter())
    assert (-actual.total(), cost(sizes, actual)) == min(
        (-sum(allocation.values()), cost(sizes, allocation)) for allocation in feasible
    )


def test_redistributes_excess_until_no_cap_is_exceeded():
    shares = allocate_capped_shares(
        100, {"a": 5, "b": 2, "c": 1}, {"a": 40, "b": 30, "c": 500, "unweighted": 9}
    )
    assert shares == {"a": 40, "b": 30, "c": 30, "unweighted": 0}


def test_assigns_multi_source_documents_to_minimize_repetition(table):
    memberships = [["web"]] * 600 + [["wiki", "web", "wiki"]] * 100 + [["wiki"]] * 100
    documents_df = table(
        [(n, sources, 10) for n, sources in enumerate(memberships)], SCHEMA
    )
    result = run_mix(documents_df, {"web": 1, "wiki": 1}, epochs=0.75)
    assert rows(result.quotas) == [
        ("web", 7000, 3000.0, 3000),
        ("wiki", 2000, 3000.0, 3000),
    ]
    decisions = rows(result.decisions, "doc_id", "credited")
    assignment_counts = Counter(
        (len(memberships[doc_id]), *credited) for doc_id, credited in decisions
    )
    assert assignment_counts == {(1,): 300, (1, "web"): 300} | {
        (n, *["wiki"] * copies): 50 for n in (1, 3) for copies in (1, 2)
    }
    for seed, should_match in ((0, True), (1, False)):
        rerun = run_mix(
            documents_df.coalesce(1), {"web": 1, "wiki": 1}, epochs=0.75, seed=seed
        )
        assert (
            rows(rerun.decisions, "doc_id", "credited") == decisions
        ) is should_match


def test_handles_edge_case_rows(table):
    edge_cases = [
        (1, None, 5),
        (2, [], 5),
        (3, [None], None),
        (None, ["a"], 7),
        (4, ["a"], 3 * 10**9),
        (5, ["b"], 2),
    ]
    documents_df = table(
        [*edge_cases, edge_cases[-1], (6, ["unweighted"], 9)],
        SCHEMA,
        "row size copies queue total a.b",
    )
    result = run_mix(documents_df, {"a": 1, "b": 1, None: 1}, epochs=5)
    expected = [
        (None, 14),
        (1, 10),
        (2, 10),
        (3, 0),
        (4, 6 * 10**9),
        (5, 4),
        (5, 4),
        (6, 0),
    ]
    assert rows(result.decisions, "doc_id", "taken") == expected
    assert result.rows().columns == documents_df.columns
    assert rows(result.rows().where("words > 0")) == rows(
        documents_df.union(documents_df).where("words != 9")
    )
    with pytest.raises(ValueError, match="more than 2 combinations"):
        run_mix(documents_df, {}, max_patterns=2)


def test_empty_input_returns_empty_mix(table):
    result = run_mix(table([], SCHEMA), {"a": 1})
    assert (
        result.decisions.isEmpty()
        and result.quotas.isEmpty()
        and result.rows().isEmpty()
    )


def test_word_count_splits_only_on_ascii_whitespace(table):
    texts_df = table([(None,), ("",), (" a\x0bb\xa0c\r\n",)], "text string")
    assert rows(texts_df.select(word_count("text"))) == [(0,), (0,), (2,)]


def test_sample_corpus_mix_meets_source_targets(spark, sample):
    documents = sample_rows(sample, "documents")
    plan = queries.mixture_plan(spark, sample).collect()
    assert {row.doc_id: row.size for row in plan} == {
        row["doc_id"]: len(words_of(row["text"])) for row in documents
    }
    targets, target_weight_ratios = [], set()
    for source, weight in zip(
        sorted({row.source for row in plan}), itertools.cycle([5, 2, 1])
    ):
        source_rows = [row for row in plan if row.source == source]
        targets.append(source_rows[0].target)
        assert (
            source_rows[0].source_size
            == sum(row.size for row in source_rows)
            >= source_rows[0].target / 2
        )
        assert (
            abs(sum(row.taken for row in source_rows) - source_rows[0].target)
            <= max(row.size for row in source_rows) / 2 + 1
        )
        if source_rows[0].target < 2 * source_rows[0].source_size:
            target_weight_ratios.add(round(source_rows[0].target / weight, 3))
    assert len(target_weight_ratios) == 1 and sum(targets) == pytest.approx(
        1.5 * sum(row.size for row in plan)
    )
    assert all(row.taken in (0, row.size, 2 * row.size) for row in plan)
