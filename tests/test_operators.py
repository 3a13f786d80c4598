"""Compare the generic operators with brute-force results, lowering their thresholds to cover every code path."""

import itertools
import random
import statistics
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from shelfmetrics.operators import components, cooccurrence, joins, ordered, pools
from shelfmetrics.session import create_local_df
from tests.support.results import rows


@pytest.fixture
def many_tasks(configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.fixture
def grouped(spark, monkeypatch, many_tasks):
    """Return a skewed DataFrame, where a third of the rows share one key and value, and its sorted rows by key."""
    monkeypatch.setattr(ordered, "GROUP_ROWS_PER_TASK", 20)
    rng = random.Random(3)
    records = [
        (rng.choice([0, None, rng.randrange(40)]), rng.randrange(50), n)
        for n in range(600)
    ]
    records += [(0, 25, n) for n in range(600, 900)]
    groups = defaultdict(list)
    for key, value, row_id in sorted(records, key=lambda record: record[1:]):
        groups[key].append((value, row_id))
    return (
        create_local_df(spark, records, "key bigint, value bigint, id bigint"),
        groups,
    )


def test_row_numbers_are_consecutive_across_range_partitions(grouped):
    df, groups = grouped
    expected = [
        (n, position, len(group))
        for group in groups.values()
        for position, (_, n) in enumerate(group, 1)
    ]
    numbered_df = ordered.with_row_number(df, ["key"], ["value", "id"])
    assert rows(numbered_df, "id", "position", "group_size") == sorted(expected)


def test_previous_max_propagates_across_range_partitions(grouped):
    df, groups = grouped
    expected = [
        (n, max((previous_id for _, previous_id in group[:position]), default=None))
        for group in groups.values()
        for position, (_, n) in enumerate(group)
    ]
    assert rows(
        ordered.with_previous_max(df, ["key"], ["value", "id"], "id", "most"),
        "id",
        "most",
    ) == sorted(expected)


def test_medians_are_exact(grouped):
    df, groups = grouped
    expected = {
        key: statistics.median(value for value, _ in group)
        for key, group in groups.items()
    }
    assert dict(rows(ordered.exact_median(df, ["key"], "value", "id"))) == expected


def test_connected_components_on_chain_star_and_random_graphs(
    spark, monkeypatch, many_tasks, configure
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})
    monkeypatch.setattr(components, "LINKS_PER_MERGE", 100)
    rng = random.Random(5)
    edges = [
        *itertools.pairwise(rng.sample(range(1500), 1500)),
        *((-1, 2**40 + n) for n in range(700)),
    ]
    edges += [
        (rng.randrange(2000, 2600), rng.randrange(2000, 2600)) for _ in range(300)
    ] + [(7, 7)]
    component_by_node = {
        node: frozenset([node]) for a, b in edges if a != b for node in (a, b)
    }
    for a, b in edges:
        if a != b:
            component_by_node.update(
                dict.fromkeys(
                    merged := component_by_node[a] | component_by_node[b], merged
                )
            )
    actual = defaultdict(set)
    for node, component_id in rows(
        components.connected_components(
            create_local_df(spark, edges, "a bigint, b bigint")
        )
    ):
        actual[component_id].add(node)
    assert sorted(map(sorted, actual.values())) == sorted(
        map(sorted, set(component_by_node.values()))
    )


def _make_baskets(kind):
    rng = random.Random(11)
    small_baskets = [rng.sample(range(60), rng.randrange(1, 8)) for _ in range(300)]
    return (
        small_baskets
        + {
            "ordinary": [],
            "three take everything": [range(-20, 150)] * 3,
            "more wide ones than mask bits": [
                rng.sample(range(150), rng.randrange(30, 90)) for _ in range(80)
            ],
            "two bestsellers": [[1, 2**40]] * 400,
        }[kind]
    )


@pytest.mark.parametrize("min_shared", [1, 3])
@pytest.mark.parametrize(
    "kind",
    [
        "ordinary",
        "three take everything",
        "more wide ones than mask bits",
        "two bestsellers",
    ],
)
def test_top_cooccurrences_match_brute_force_pair_counts(
    spark, monkeypatch, kind, min_shared
):
    monkeypatch.setattr(cooccurrence, "ORDINARY_BASKET_ITEMS", 7)
    monkeypatch.setattr(cooccurrence, "WIDE_BASKET_PAIRS", 12)
    monkeypatch.setattr(cooccurrence, "PAIRS_PER_STEP", 40)
    monkeypatch.setattr(cooccurrence, "ENTRIES_PER_TASK", 1500)
    baskets = _make_baskets(kind)
    pair_counts = Counter(
        pair for basket in baskets for pair in itertools.permutations(basket, 2)
    )
    expected = defaultdict(list)
    for (item, other_item), count in sorted(
        pair_counts.items(), key=lambda pair: (-pair[1], pair[0])
    ):
        if count >= min_shared and len(expected[item]) < 5:
            expected[item].append((item, other_item, count, len(expected[item]) + 1))
    entries = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    result_df = cooccurrence.get_top_cooccurrences(
        create_local_df(spark, entries, "basket bigint, item bigint"), 5, min_shared
    )
    assert rows(result_df) == sorted(itertools.chain(*expected.values()))


@pytest.mark.parametrize("pools_per_part", [0, 1000])
def test_pool_aggregation_counts_distinct_elements(spark, monkeypatch, pools_per_part):
    monkeypatch.setattr(pools, "POOLS_PER_PART", pools_per_part)
    rng = random.Random(7)
    members = {
        (rng.randrange(50), rng.choice([0, 1, rng.randrange(30)])) for _ in range(200)
    }
    elements = {
        (rng.choice([0, rng.randrange(25)]), rng.randrange(60)) for _ in range(200)
    }
    pool_elements = {
        (pool, element)
        for pool, part in members
        for element_part, element in elements
        if element_part == part
    }
    totals_df = pools.aggregate_distinct_by_pool(
        create_local_df(spark, members, "pool bigint, part bigint"),
        create_local_df(spark, elements, "part bigint, element bigint"),
        lambda df: df.groupBy("pool").count(),
    )
    assert dict(rows(totals_df.groupBy("pool").sum("count"))) == Counter(
        pool for pool, _ in pool_elements
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_matches_standard_join(spark, how):
    keys = [None, 0, -1, 2**63 - 1, -(2**63), 5]
    left_df = create_local_df(
        spark, [(key, n) for n, key in enumerate(keys * 2)], "key bigint, n int"
    )
    right_df = create_local_df(
        spark, [(key, "found") for key in keys[:-1]], "key bigint, note string"
    )
    assert rows(joins.lookup(left_df, right_df, "key", how)) == rows(
        left_df.join(right_df, "key", how)
    )


def test_checkpoint_rows_uses_reliable_checkpoint_and_collects_metrics(spark):
    checkpoint = joins.checkpoint_rows(spark.range(10), top=F.max("id"))
    assert (checkpoint.rows, checkpoint.measures) == (10, {"top": 9})
    assert "ReliableCheckpointRDD" in checkpoint.frame.rdd.toDebugString().decode()
    assert joins.checkpoint_rows(spark.range(10).join(spark.range(0), "id")).rows == 0
