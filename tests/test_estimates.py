"""Tests that compare sketch-based estimates with exact results."""

import bisect
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from shelfmetrics.queries import estimates as queries
from shelfmetrics.queries.statements import statement
from shelfmetrics.reports import estimates
from tests.support.results import rows, run_sql, read_source_rows


@pytest.fixture(params=["awkward", "large"])
def source(request, awkward, data_dir):
    return awkward if request.param == "awkward" else str(data_dir / "sf0.1")


def test_distinct_borrowers_roll_up_to_ancestor_units(spark, source):
    ancestors = defaultdict(list)
    borrowers = defaultdict(list)
    for ancestor, unit, _ in rows(run_sql(source, statement("org_closure"))):
        ancestors[unit].append(ancestor)
    for loan in read_source_rows(source, "circulation"):
        if loan["usr"] is not None and loan["xact_start"]:
            for unit in ancestors[loan["circ_lib"]]:
                borrowers[unit, loan["xact_start"].year].append(loan["usr"])
    actual = rows(queries.approx_borrowers_by_unit(spark, source))
    assert [row[:3] for row in actual] == sorted(
        (*key, len(patrons)) for key, patrons in borrowers.items()
    )
    for unit, year, _, estimate in actual:
        assert estimate == pytest.approx(len(set(borrowers[unit, year])), rel=0.05)


def test_loan_length_quantiles_are_observed_values_within_rank_tolerance(spark, source):
    modifier_by_item = {
        item["id"]: item["circ_modifier"]
        for item in read_source_rows(source, "item_copy")
    }
    loan_lengths = defaultdict(list)
    for loan in read_source_rows(source, "circulation"):
        start = loan["xact_start"]
        end = loan["checkin_time"]
        if loan["target_copy"] in modifier_by_item and start and end and end >= start:
            modifier = modifier_by_item[loan["target_copy"]]
            seconds = (end - start) // timedelta(seconds=1)
            loan_lengths[
                "unknown" if modifier is None else modifier.lower(), start.year
            ].append(seconds)
    actual = rows(queries.approx_loan_length_quantiles(spark, source))
    assert [row[:3] for row in actual] == sorted(
        (*key, len(lengths)) for key, lengths in loan_lengths.items()
    )
    for modifier, year, count, *quantiles in actual:
        lengths, tolerance = sorted(loan_lengths[modifier, year]), 0.005 * count + 1
        assert quantiles == sorted(quantiles)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            min_rank = bisect.bisect_left(lengths, value) + 1
            max_rank = bisect.bisect_right(lengths, value)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * count <= max_rank + tolerance
            )


def assert_popularity_estimates(actual, exact_counts):
    yearly_totals = Counter()
    for (year, _), count in exact_counts.items():
        yearly_totals[year] += count
    assert {row[:2] for row in actual} >= {
        key
        for key, count in exact_counts.items()
        if count >= yearly_totals[key[0]] / 1000
    }
    for year, title, total, estimate in actual:
        assert total == yearly_totals[year]
        assert (
            exact_counts[year, title]
            >= total / 2000
            >= abs(estimate - exact_counts[year, title])
        )


def test_popular_title_estimates_are_within_error_bounds(spark, source):
    loans = rows(run_sql(source, statement("title_loans")), "xact_start", "bibid")
    exact_counts = Counter((start.year, title) for start, title in loans if start)
    assert_popularity_estimates(
        rows(queries.approx_popular_titles(spark, source)), exact_counts
    )


def test_popular_title_estimates_when_cardinality_far_exceeds_sketch_size(
    spark, make_tables
):
    ids_df = spark.range(600_000)
    loans_df = ids_df.selectExpr(
        "id",
        "if(id % 3 = 0, bigint(400 * pow(rand(1), 2)), id) AS target_copy",
        "timestamp'2025-06-01' AS xact_start",
    )
    tables = make_tables().replace(
        circulation=loans_df,
        item_copy=ids_df.selectExpr("id", "id AS call_number"),
        bib_volume=ids_df.selectExpr("id", "id AS record", "10L AS owning_lib"),
    )
    exact_counts = rows(loans_df.groupBy("target_copy").agg(F.count("*")))
    actual = rows(estimates.estimate_popular_titles(tables))
    assert actual
    assert_popularity_estimates(
        actual, Counter({(2025, title): count for title, count in exact_counts})
    )
