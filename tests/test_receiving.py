"""Tests for loading delivered files and merging incremental diffs."""

import itertools

import pytest

from shelfmetrics.operators.datasets import CIRCS, DATASETS, ITEMS, PATRONS
from shelfmetrics.operators.versions import apply_change_feed
from shelfmetrics.plans.receiving import (
    REJECTED_LINES_SCHEMA,
    CorrectedTables,
    ItemTable,
    LoanHistory,
    build_corrections,
    load_files,
)
from shelfmetrics.queries.defaults import FULL_RUN, NEXT_DIFF_RUN
from shelfmetrics.reports.history import compare_snapshots
from shelfmetrics.session import create_local_df
from shelfmetrics.sources.delimited import write_delimited
from shelfmetrics.sources.schemas import FEED_IDS
from shelfmetrics.sources.stored_table import StoredTable
from shelfmetrics.sources.tables import open_tables
from tests.support.results import rows
from tests.support.tables import DEFAULTS, at


@pytest.mark.parametrize("name", DATASETS)
def test_dataset_round_trips_through_delimited_files(spark, awkward, tmp_path, name):
    dataset = DATASETS[name]
    exported_df = dataset.extract(open_tables(spark, awkward), FULL_RUN)
    write_delimited(exported_df, tmp_path / "files", dataset.key, dataset.columns)
    loaded_df = load_files(
        spark, dataset, tmp_path / "files", tmp_path / "table", tmp_path / "quarantine"
    )

    def normalize_value(value):
        return (
            (value.translate(str.maketrans("\t\r\n", "   ")) or None)
            if isinstance(value, str)
            else value
        )

    expected = [
        tuple(map(normalize_value, row)) for row in rows(exported_df, *dataset.columns)
    ]
    assert sorted(rows(loaded_df), key=repr) == sorted(expected, key=repr)


def test_lines_with_embedded_delimiters_are_quarantined(spark, make_tables, tmp_path):
    tables = make_tables(
        patron=[{"id": n} for n in range(3)],
        patron_address=[
            {"id": n, "usr": n, "city": city}
            for n, city in enumerate(["whole", "a\tb", "a\nb"])
        ],
    )
    write_delimited(
        PATRONS.extract(tables, FULL_RUN),
        tmp_path / "files",
        PATRONS.key,
        keep_breaks=True,
    )
    loaded_df = load_files(
        spark, PATRONS, tmp_path / "files", tmp_path / "table", tmp_path / "quarantine"
    )
    assert rows(loaded_df, "patronid", "city") == [(0, "whole")]
    quarantine = StoredTable(spark, tmp_path / "quarantine", REJECTED_LINES_SCHEMA)
    assert rows(quarantine.read(), "reason") == [("wrong number of fields",)] * 3


def test_item_diff_upserts_whole_rows_idempotently(spark, tmp_path):
    def make_items_df(*records):
        return create_local_df(
            spark, [(*record, *[None] * 16) for record in records], ITEMS.schema
        )

    table = ItemTable(spark, tmp_path / "items")
    table.merge_diff(make_items_df((9, "before the full run")))
    table.load_full(make_items_df((1, "a"), (2, "b")))
    for _ in range(2):
        table.merge_diff(make_items_df((2, None), (3, "c")))
        actual = rows(table.read(), "copyid", "barcode", "loaded_by")
        assert actual == [(1, "a", "full"), (2, None, "diff"), (3, "c", "diff")]


@pytest.mark.parametrize("arrivals", [[[0], [1], [1]], [[1], [0]], [[0, 1], [0]]])
def test_overlapping_diffs_preserve_duplicate_checkouts_in_any_order(
    spark, tmp_path, arrivals
):
    def make_loan(started_at, returned_at, delivered_at):
        return (
            1,
            "b",
            1,
            at(started_at),
            "ARVEN-01",
            None,
            None,
            returned_at and at(returned_at),
            at(delivered_at),
        )

    morning_loan = make_loan("2025-08-01 09:00", None, "2025-08-02")
    evening_loan = make_loan("2025-08-01 21:00", None, "2025-08-02")
    updated_evening_loan = make_loan(
        "2025-08-01 21:00", "2025-08-02 10:00", "2025-08-03"
    )
    deliveries = [
        [morning_loan, evening_loan, evening_loan],
        [updated_evening_loan, updated_evening_loan],
    ]
    history = LoanHistory(spark, tmp_path / "loans")
    for delivery_indices in arrivals:
        batch = itertools.chain(*(deliveries[index] for index in delivery_indices))
        history.merge(
            create_local_df(spark, batch, f"{CIRCS.schema}, delivered_at timestamp")
        )
    assert rows(history.read()) == [
        morning_loan,
        updated_evening_loan,
        updated_evening_loan,
    ]


LENT, EDITED = at("2025-08-20"), at("2025-09-10")


@pytest.fixture
def one_month(make_tables):
    """Build source tables with a one-month change feed.

    The feed deletes the first item and patron, returns the first loan, cancels the first hold and adds a patron.
    """
    base_rows = {
        "item_copy": [{"id": n, "call_number": 1} for n in (1, 2, 3)],
        "circulation": [
            {"id": n, "target_copy": n + 1, "xact_start": LENT, "due_date": EDITED}
            for n in (1, 2)
        ],
        "patron": [{"id": 1}, {"id": 2}],
        "hold_request": [{"id": n, "target": 1} for n in (1, 2)],
    }
    edits = [
        ("item_copy", {"deleted": True, "edit_date": EDITED}),
        ("circulation", {"checkin_time": EDITED, "xact_finish": EDITED}),
        ("patron", {"deleted": True, "last_update_time": EDITED}),
        ("hold_request", {"cancel_time": EDITED}),
        ("patron", {"id": 3, "last_update_time": EDITED}),
    ]
    versions = [
        (table, DEFAULTS[table] | base_rows[table][0] | edit) for table, edit in edits
    ]
    feed = [
        {
            **row,
            "change_id": n,
            "changed_at": EDITED,
            "table_name": table,
            FEED_IDS[table]: row["id"],
        }
        for n, (table, row) in enumerate(versions)
    ]
    return make_tables(
        **base_rows,
        bib_record=[{"id": 1}],
        bib_volume=[{"id": 1, "record": 1}],
        source_change=feed,
    )


def test_corrections_delete_and_update_stale_rows_missed_by_diff(
    spark, one_month, tmp_path
):
    target_tables = CorrectedTables(spark, tmp_path / "recipient")
    target_tables.load_full(lambda dataset: dataset.extract(one_month, FULL_RUN))
    corrections = build_corrections(apply_change_feed(one_month), NEXT_DIFF_RUN)
    for _ in range(2):
        target_tables.correct(corrections)
        assert rows(target_tables.lines(), "dataset", "id", "change") == [
            ("circs", 1, "returned"),
            ("circs", 2, None),
            ("holds", 2, None),
            ("items", 2, "used"),
            ("items", 3, None),
            ("patrons", 2, None),
        ]
    items = rows(
        target_tables.tables[ITEMS].read(),
        "copyid",
        "last_checkout",
        "last_checkin_date",
        "due_date",
        "circ_count",
    )
    assert items == [(2, LENT, EDITED, None, 1), (3, LENT, None, EDITED, 1)]
    assert rows(target_tables.tables[CIRCS].read(), "circ_id", "checkin_date") == [
        (1, EDITED),
        (2, None),
    ]


def test_snapshot_comparison_detects_changes_missed_by_diff(one_month):
    assert rows(
        compare_snapshots(
            one_month, FULL_RUN, apply_change_feed(one_month), NEXT_DIFF_RUN
        )
    ) == [
        ("circs", 1, "changed", "checkin_date", False),
        ("holds", 1, "removed", None, False),
        ("holds", 2, "changed", "current_request_count", False),
        ("items", 1, "removed", None, False),
        ("items", 2, "changed", "last_checkin_date,due_date", False),
        ("patrons", 1, "removed", None, False),
        ("patrons", 3, "added", None, True),
    ]


def test_snapshot_comparison_scans_shared_tables_once(spark, make_tables):
    tables = make_tables(
        bib_record=[{"id": 1}],
        bib_field=[{"record": 1, "value": "9780000000002"}],
        bib_volume=[{"id": 1, "record": 1}],
        item_copy=[{"id": 1, "call_number": 1}],
        patron=[{"id": 1}],
        patron_activity=[{"usr": 1, "event_time": LENT}],
        patron_address=[{"id": 1, "usr": 1}],
    )
    row_counters = {
        name: spark.sparkContext.accumulator(0)
        for name in ("bib_field", "patron_activity", "patron_address")
    }

    def with_row_counter(name: str):
        rows_read = row_counters[name]

        def count_rows(batches):
            for batch in batches:
                rows_read.add(len(batch))
                yield batch

        return tables[name].mapInArrow(count_rows, tables[name].schema)

    source = tables.replace(**{name: with_row_counter(name) for name in row_counters})
    assert (
        rows(
            compare_snapshots(
                source, FULL_RUN, apply_change_feed(source), NEXT_DIFF_RUN
            )
        )
        == []
    )
    assert {
        name: counter.value for name, counter in row_counters.items()
    } == dict.fromkeys(row_counters, 1)


def test_snapshot_comparison_across_sources_handles_duplicate_and_null_ids(make_tables):
    edited = {"edit_date": EDITED}
    old_tables = make_tables(
        bib_record=[{"id": 1}, {"id": 2}, {"id": 3, "edit_date": None}],
        bib_volume=[{"id": 1, "record": 1}, {"id": 3, "record": 3, "edit_date": None}],
        item_copy=[
            {"id": 1, "call_number": 1},
            {"id": 3, "call_number": 3},
            {"id": 4, "call_number": None},
        ],
        patron=[{"id": 1}, {"id": 1}, {"id": 2}, {"id": None}],
        hold_request=[{"id": 1, "target": 1}],
    )
    new_tables = make_tables(
        bib_record=[{"id": 1}, {"id": 2}, {"id": 3, "edit_date": None}],
        bib_field=[
            {"record": record, "value": "9780000000002"} for record in (1, 3, None)
        ],
        bib_volume=[
            {"id": 1, "record": 1},
            {"id": 2, "record": 2} | edited,
            {"id": 3, "record": 3, "edit_date": None},
        ],
        item_copy=[{"id": 1, "call_number": 1} | edited, {"id": 3, "call_number": 3}],
        patron=[{"id": 1, "barred": True, "last_update_time": EDITED}] * 2
        + [{"id": 2}, {"id": None}],
        patron_address=[{"id": 1, "usr": 2, "city": "A made-up town"}],
        hold_request=[{"id": 2, "target": 1, "request_time": EDITED}],
    )
    assert rows(compare_snapshots(old_tables, FULL_RUN, new_tables, NEXT_DIFF_RUN)) == [
        ("bibs", 1, "changed", "isbn", False),
        ("bibs", 2, "added", None, True),
        ("holds", 1, "removed", None, False),
        ("holds", 2, "added", None, True),
        ("items", 1, "changed", "isbn", True),
        ("items", 3, "changed", "isbn", False),
        ("patrons", None, "added", None, False),
        ("patrons", None, "removed", None, False),
        *[("patrons", 1, "changed", "patron_status", True)] * 8,
        ("patrons", 2, "changed", "city", False),
    ]
    empty_tables = make_tables()
    assert (
        rows(compare_snapshots(empty_tables, FULL_RUN, empty_tables, NEXT_DIFF_RUN))
        == []
    )
