"""Example-based tests for the five datasets, plus invariants that hold for any source."""

import pytest

from shelfmetrics.operators.changes import Cutoff, Selection
from shelfmetrics.operators.datasets import BIBS, CIRCS, DATASETS, HOLDS, ITEMS, PATRONS
from shelfmetrics.operators.org_tree import Scope
from shelfmetrics.plans.export import find_literal_mode_differences
from shelfmetrics.sources.tables import open_tables
from tests.support.results import rows
from tests.support.tables import at

NOW = at("2025-09-01")
ARVEN = Selection.of(Scope("arven"), NOW)


def test_request_count_aggregates_all_hold_types_per_system(make_tables):
    holds = [
        ("T", 100, 10, 100, 6),
        ("C", 30, 11, 100, 6),
        ("V", 20, 10, 100, 6),
        ("P", 40, 10, 100, 6),
        ("M", 7, 10, 100, 6),
        ("V", 21, 10, None, 0),
        ("T", 101, 10, 101, 2),
        ("T", 100, 12, 100, 1),
        ("I", 100, 10, -1, 0),
        ("T", 999, 10, 999, 0),
        ("T", 100, 1, 100, 0),
    ]
    closed_holds = [
        {"cancel_time": NOW},
        {"fulfillment_time": NOW},
        {"expire_time": NOW},
    ]
    tables = make_tables(
        bib_record=[{"id": 100}, {"id": 101}],
        metarecord_map=[(7, 100, 100), (7, 101, 100)],
        bib_volume=[{"id": 20, "record": 100}, {"id": 21, "record": 100}],
        item_copy=[{"id": n, "call_number": 20, "part_id": 40} for n in (30, 31)],
        hold_request=[
            {"id": n, "hold_type": h[0], "target": h[1], "pickup_lib": h[2]}
            for n, h in enumerate(holds)
        ]
        + [
            {"id": 50 + n, "target": 100, **overrides}
            for n, overrides in enumerate(closed_holds)
        ],
    )
    holds_df = HOLDS.extract(tables, Selection.of(Scope("network"), NOW))
    assert rows(holds_df, "hold_id", "bibid", "current_request_count") == [
        (n, *h[3:]) for n, h in enumerate(holds)
    ]


def test_item_stays_checked_out_until_loan_is_closed(make_tables):
    due_date = at("2025-02-01")
    tables = make_tables(
        bib_volume=[{"id": 1, "record": 1}],
        item_copy=[{"id": 1, "call_number": 1}, {"id": 2, "call_number": 1}],
        circulation=[
            {
                "id": 1,
                "xact_start": at("2025-01-01"),
                "due_date": due_date,
                "checkin_time": due_date,
            }
        ],
    )
    actual = rows(
        ITEMS.extract(tables, ARVEN),
        "copyid",
        "last_checkin_date",
        "due_date",
        "ytd_circ_count",
    )
    assert actual == [(1, None, due_date, 1), (2, None, None, 0)]


def test_loans_are_scoped_by_owning_library_and_kept_for_unknown_patrons(make_tables):
    tables = make_tables(
        bib_volume=[
            {"id": 1, "record": 1, "owning_lib": 10},
            {"id": 2, "record": 1, "owning_lib": 12},
        ],
        item_copy=[{"id": 1, "call_number": 1}, {"id": 2, "call_number": 2}],
        patron=[{"id": 5, "deleted": True}],
        circulation=[
            {"id": 1, "target_copy": 1, "circ_lib": 12, "usr": 5},
            {"id": 2, "target_copy": 1, "usr": 99},
            {"id": 3, "target_copy": 2, "circ_lib": 10},
            {"id": 4, "target_copy": 1, "circ_lib": 99},
        ],
    )
    actual = rows(
        CIRCS.extract(tables, ARVEN), "circ_id", "checkout_branch", "patron_id"
    )
    assert actual == [(1, "DUNEK-01", 5), (2, "ARVEN-01", None)]


def test_address_fields_all_come_from_latest_address(make_tables):
    tables = make_tables(
        patron=[{"id": 1}],
        patron_address=[
            {"id": 9, "usr": 1, "city": "New"},
            {"id": 5, "usr": 1, "city": "Old", "street2": "Apt"},
        ],
    )
    assert rows(PATRONS.extract(tables, ARVEN), "city", "street2") == [("New", None)]


def test_change_exactly_at_cutoff_is_excluded(make_tables):
    update_times = [
        at("2025-08-01"),
        at("2025-08-01 00:00:00.000001"),
        at("2030-01-01"),
        None,
    ]
    tables = make_tables(
        patron=[
            {"id": n, "last_update_time": time} for n, time in enumerate(update_times)
        ]
    )
    diff_selection = Selection.of(Scope("arven"), NOW, since=update_times[0])
    assert rows(PATRONS.extract(tables, diff_selection), "patronid") == [(1,), (2,)]


def test_literal_mode_differs_in_four_columns(make_tables):
    tables = make_tables(
        bib_record=[{"id": 1, "summary_isbn": ["123"]}],
        bib_volume=[{"id": 1, "record": 1, "label": "A  B  C"}],
        item_copy=[{"id": 1, "call_number": 1}],
        patron=[{"id": 1}],
        circulation=[
            {"id": n, "usr": 1, "xact_start": at(day)}
            for n, day in enumerate(["2024-03-01", "2024-12-31", "2025-01-01"])
        ],
    )
    assert rows(find_literal_mode_differences(tables, ARVEN)) == [
        ("bibs", 1, "isbn", '["123"]', None),
        ("bibs", 1, "mat_type", "unknown", None),
        ("items", 1, "call_number", "A B C", "A B  C"),
        ("items", 1, "isbn", '["123"]', None),
        ("patrons", 1, "patron_prev_year_circ_count", "2", "1"),
    ]
    assert rows(BIBS.extract(tables, ARVEN, literal=True), "isbn", "mat_type") == [
        (None, None)
    ]


@pytest.mark.parametrize("name", DATASETS)
def test_single_pass_over_overlapping_scopes_matches_separate_extracts(
    spark, awkward, name
):
    tables = open_tables(spark, awkward)
    dataset = DATASETS[name]
    scopes = [Scope("network"), Scope("arven"), Scope("arven")]
    cutoffs = [
        Cutoff(loans_since=at("2025-01-01")),
        Cutoff(),
        Cutoff(at("2025-08-01 15:00")),
    ]
    combined_rows = rows(
        dataset.extract_scopes(tables, Selection(scopes, cutoffs, NOW))
    )
    rows_by_scope = [
        rows(dataset.extract(tables, Selection([s], [c], NOW)))
        for s, c in zip(scopes, cutoffs, strict=True)
    ]
    assert combined_rows == [
        (index, *row)
        for index, scope_rows in enumerate(rows_by_scope)
        for row in scope_rows
    ]
    assert (
        set() < set(rows_by_scope[2]) < set(rows_by_scope[1])
    ), "a diff is a part of the full run, with the same figures"


@pytest.mark.parametrize("name", DATASETS)
def test_lookup_returns_exported_row_for_each_requested_id(spark, awkward, name):
    tables = open_tables(spark, awkward)
    dataset = DATASETS[name]
    exported_df = dataset.extract(tables, ARVEN)
    assert (
        ", ".join(
            f"{column} {dtype}"
            for column, dtype in exported_df.select(dataset.columns).dtypes
        )
        == dataset.schema
    )
    first_row = rows(exported_df)[0]
    ids_df = spark.createDataFrame(
        [(first_row[0],), (first_row[0],), (2**50,)], "wanted bigint"
    )
    actual = rows(dataset.by_ids(tables, ids_df, "wanted", NOW))
    assert actual == [
        (first_row[0], *first_row),
        (first_row[0], *first_row),
        (2**50, *[None] * len(first_row)),
    ]
