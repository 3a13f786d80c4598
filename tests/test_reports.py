"""Test reports against hand-calculated results. Org units 10 and 11 belong to system 2, and unit 12 to system 3."""

from datetime import date, timedelta

import pytest

from shelfmetrics.queries.registry import QUERIES
from tests.support.results import rows
from tests.support.tables import DEFAULT_TIMESTAMP, at, marc, write_tables


@pytest.fixture
def report(spark, tmp_path):
    """Return a function that runs a registered query on the given input rows and collects the result."""
    return lambda name, **tables: rows(
        QUERIES[name](spark, write_tables(tmp_path / name, **tables))
    )


def numbered(*records: dict) -> list[dict]:
    """Assign sequential IDs to the records, starting at 1."""
    return [{"id": n} | record for n, record in enumerate(records, start=1)]


def make_inventory(*items: tuple) -> dict:
    """Build one volume row and one item row per (bib ID, owning library, optional item columns) tuple."""
    return {
        "bib_volume": numbered(
            *({"record": bib_id, "owning_lib": owner} for bib_id, owner, *_ in items)
        ),
        "item_copy": numbered(
            *(
                {"call_number": n} | dict(*overrides)
                for n, (_, _, *overrides) in enumerate(items, start=1)
            )
        ),
    }


def loan(start: str | None, item_id: int = 1, **columns) -> dict:
    timestamps = {
        name: at(value) for name, value in columns.items() if isinstance(value, str)
    }
    return (
        {"xact_start": start and at(start), "target_copy": item_id}
        | columns
        | timestamps
    )


def make_hold(
    requested_at: str = "2025-01-01", target: int = 1, kind: str = "T", **columns
) -> dict:
    timestamps = {
        name: at(value) for name, value in columns.items() if isinstance(value, str)
    }
    return (
        {"request_time": at(requested_at), "target": target, "hold_type": kind}
        | columns
        | timestamps
    )


def test_collection_turnover(report):
    stacks = {"location": 0}
    items = make_inventory(
        (1, 10, stacks), (1, 10, stacks), (1, 10, stacks | {"deleted": True}), (1, 99)
    )
    loans = numbered(
        loan("2025-01-01"),
        loan("2024-12-31 23:59:59"),
        loan(None),
        loan("2025-02-01", 3),
    )
    loans += [loan("2025-03-01", 4, id=9, checkin_time="2025-03-02")]
    assert report("collection_turnover", **items, circulation=loans) == [
        (10, "Stacks", "ARVEN-01", 2, 1, 1, 3, 1, 0.5),
        (99, "unknown", None, 1, 0, 0, 1, 1, 1.0),
    ]


def test_weeding_candidates(report):
    old = {"create_date": at("2022-09-01")}
    cutoff = "2022-09-01"
    items = make_inventory(
        (1, 10, old),
        (2, 10, old),
        (2, 12, old),
        (3, 10, old),
        (4, 10),
        (1, 10, old | {"deleted": True}),
    )
    loans = numbered(
        loan(cutoff, 1, xact_finish=cutoff),
        loan(f"{cutoff} 00:00:01", 3, xact_finish=cutoff),
        loan(cutoff, 4),
    )
    holds = numbered(
        make_hold(target=2, pickup_lib=12), make_hold(target=1, pickup_lib=1)
    )
    bibs = numbered({}, {})
    assert report(
        "weeding_candidates",
        **items,
        circulation=loans,
        hold_request=holds,
        bib_record=bibs,
    ) == [
        (1, 1, 10, at(cutoff), 1, True, False),
        (2, 2, 10, None, 0, False, True),
    ]


def test_collection_age_profile(report):
    book = {"attrs": {"icon_format": "book"}}
    bibs = numbered(
        book | {"marc": marc(("260", "c", "c1999."), ("260", "c", "1980"))},
        book | {"marc": marc(("264", "c", "2026"))},
        {},
    )
    items = make_inventory(
        (1, 10), (1, 11), (1, 11), (2, 10), (3, 12), (1, 1), (99, 10)
    )
    loans = numbered(loan("2025-01-01", 2, circ_lib=12), loan("2024-01-01", 2))
    assert report(
        "collection_age_profile", **items, bib_record=bibs, circulation=loans
    ) == [
        (2, "book", -1, 1, 1, 0, 0.25),
        (2, "book", 1990, 3, 1, 1, 0.75),
        (3, "unknown", -1, 1, 1, 0, 1.0),
    ]


def test_system_collection_overlap(report):
    org_units = [(1, "ROOT", None), *((n, f"S{n}", 1) for n in (2, 3, 4, 5))]
    items = make_inventory(
        (1, 2),
        (1, 2),
        (2, 2),
        (3, 2),
        (3, 3),
        (4, 3),
        (9, 4),
        (1, 5, {"deleted": True}),
        (9, 1),
    )
    assert report("system_collection_overlap", **items, org_unit=org_units) == [
        (2, 3, 3, 2, 1, 0.25),
        (2, 4, 3, 1, 0, 0.0),
        (3, 4, 2, 1, 0, 0.0),
    ]


def test_work_usage(report):
    works = [(7, 1, 2), (7, 1, 2), (7, 2, 1), (8, 2, None), (9, 99, 99)]
    loans = numbered(
        loan("2024-01-01", 1, usr=5), loan("2025-01-01", 2, usr=5), loan(None, 2)
    )
    items = make_inventory((1, 10), (2, 10, {"deleted": True}))
    bibs = numbered({"title": "First"}, {"title": "Second"})
    assert report(
        "work_usage", **items, metarecord_map=works, circulation=loans, bib_record=bibs
    ) == [
        (7, "First", 2, 1, 3, 1, at("2025-01-01")),
        (8, None, 1, 0, 2, 1, at("2025-01-01")),
        (9, None, 1, 0, 0, 0, None),
    ]


def test_hold_queue_positions(report):
    holds = numbered(
        make_hold("2025-09-02"),
        make_hold("2025-08-31 23:59", kind="C", pickup_lib=11),
        make_hold("2025-08-31 23:59"),
        make_hold("2025-08-01", pickup_lib=12),
        make_hold(expire_time="2025-09-01"),
        make_hold(kind="t"),
        make_hold(target=99, kind="C"),
        make_hold(pickup_lib=1),
    )
    assert report(
        "hold_queue_positions", **make_inventory((1, 10)), hold_request=holds
    ) == [
        (1, 1, 2, 3, 3, -1),
        (2, 1, 2, 1, 3, 1),
        (3, 1, 2, 2, 3, 1),
        (4, 1, 3, 1, 1, 31),
    ]


def test_hold_purchase_alerts(report):
    holds = numbered(
        *[make_hold(target=1)] * 5,
        *[make_hold(target=2)] * 2,
        make_hold(target=2, pickup_lib=12),
    )
    items = make_inventory((1, 11), (1, 12), (1, 1), (2, 10))
    bibs = numbered({"title": "Wanted"}, {})
    assert report(
        "hold_purchase_alerts", **items, hold_request=holds, bib_record=bibs
    ) == [
        (1, 2, "Wanted", 5, 1, 2, 2),
        (2, 3, None, 1, 0, 1, 1),
    ]


def test_hold_outcomes_by_branch(report):
    fulfilled_holds = [
        make_hold(fulfillment_time=time)
        for time in ("2025-01-02", "2025-01-03", "2025-01-03 12:00", "2024-12-01")
    ]
    holds = numbered(
        *fulfilled_holds,
        make_hold(fulfillment_time="2025-03-01", cancel_time="2025-02-01"),
        make_hold(cancel_time="2025-02-01", expire_time="2025-01-05"),
        make_hold(expire_time="2025-09-01"),
        make_hold("2024-12-31 23:59", pickup_lib=99, expire_time="2025-09-01 00:00:01"),
    )
    assert report("hold_outcomes_by_branch", hold_request=holds) == [
        (10, 2025, "ARVEN-01", 7, 5, 1, 1, 0, 2.25),
        (99, 2024, None, 1, 0, 0, 0, 1, None),
    ]


def test_hold_item_supply(report):
    items = make_inventory(
        (1, 10),
        (1, 10, {"status": 5}),
        (2, 10, {"circ_lib": 11}),
        (2, 10, {"circ_lib": 12}),
    )
    holds = numbered(
        make_hold(),
        make_hold(target=7, kind="M"),
        make_hold(target=6, kind="P"),
        make_hold(kind="C", pickup_lib=1),
        make_hold(kind="I"),
    )
    bridge_tables = {
        "metarecord_map": [(7, 1, 1), (7, 1, 1), (7, 2, 1)],
        "item_part_map": [(5, 1), (6, 1), (6, 1), (6, 4)],
    }
    assert report("hold_item_supply", **items, **bridge_tables, hold_request=holds) == [
        (1, "T", 10, 2, 2, 1),
        (2, "M", 10, 4, 3, 1),
        (3, "P", 10, 2, 1, 1),
        (4, "C", 1, 1, 0, 0),
        (5, "I", 10, 0, 0, 0),
    ]


def test_top_titles_by_system(report):
    loans = numbered(
        *(loan("2025-01-01", item_id) for item_id in range(1, 13)),
        *[loan("2025-02-01", 12, usr=5)] * 2,
    )
    loans += [
        loan("2024-12-31", id=98, circ_lib=12),
        loan("2025-01-01", id=99, circ_lib=1),
    ]
    items = make_inventory(*((n, 10) for n in range(1, 13)))
    bibs = [{"id": 12, "title": "Hit", "author": "A"}]
    assert report(
        "top_titles_by_system", **items, circulation=loans, bib_record=bibs
    ) == [
        (2, 2025, 1, 12, "Hit", "A", 3, 1),
        *((2, 2025, n + 1, n, None, None, 1, 0) for n in range(1, 10)),
        (3, 2024, 1, 1, None, None, 1, 0),
    ]


def test_intersystem_lending_flows(report):
    loans = [
        loan("2025-01-01"),
        *[loan("2025-01-01", circ_lib=12)] * 3,
        loan("2025-01-01", 2),
        loan("2024-01-01", 2),
    ]
    assert report(
        "intersystem_lending_flows",
        **make_inventory((1, 10), (1, 12)),
        circulation=numbered(*loans, loan(None)),
    ) == [
        (2024, 3, 2, 1, 1, 1.0, 1),
        (2025, 2, 2, 1, 1, 0.25, 0),
        (2025, 2, 3, 3, 1, 0.75, 2),
        (2025, 3, 2, 1, 1, 1.0, -2),
    ]


def test_org_monthly_loan_rollup(report):
    loans = numbered(
        loan("2024-03-31 23:59"),
        loan("2025-01-01"),
        loan("2025-03-01", circ_lib=1),
        loan("2025-03-09"),
    )
    assert report(
        "org_monthly_loan_rollup",
        org_unit=[(1, "TOP", None), (10, "LEAF", 1)],
        circulation=loans,
    ) == [
        (1, date(2024, 3, 1), "TOP", 1, 0, 1, 0),
        (1, date(2025, 1, 1), "TOP", 1, 0, 1, 0),
        (1, date(2025, 3, 1), "TOP", 2, 1, 3, 1),
        (10, date(2024, 3, 1), "LEAF", 1, 1, 1, 0),
        (10, date(2025, 1, 1), "LEAF", 1, 1, 1, 0),
        (10, date(2025, 3, 1), "LEAF", 1, 1, 2, 1),
    ]


def test_overdue_loan_aging(report):
    patron_by_due_date = {
        "2025-09-01": 1,
        "2025-08-31 23:59": 1,
        "2025-08-25": 1,
        "2025-08-24 23:59": 2,
        "2024-08-31": None,
    }
    loans = numbered(
        *(
            loan(None, usr=usr, due_date=due_date)
            for due_date, usr in patron_by_due_date.items()
        )
    )
    loans += [loan(None, id=9, due_date="2025-01-01", xact_finish="2025-02-01")]
    assert report(
        "overdue_loan_aging", circulation=loans, patron=numbered({"barred": True}, {})
    ) == [
        (10, "1-7", "ARVEN-01", 2, 1, 1, at("2025-08-25")),
        (10, "366+", "ARVEN-01", 1, 0, 0, at("2024-08-31")),
        (10, "8-30", "ARVEN-01", 1, 1, 0, at("2025-08-24 23:59")),
    ]


def test_daily_loans_outstanding(report):
    loans = numbered(
        loan("2020-01-01", checkin_time="2022-09-02", xact_finish="2022-09-09"),
        loan("2022-09-02 23:00", checkin_time="2022-08-01"),
        loan("2022-09-03", xact_finish="2022-09-04"),
        loan("2025-08-31"),
    )
    actual = report("daily_loans_outstanding", circulation=loans)
    assert len(actual) == 2 * 1096
    assert [row for row in actual if any(row[2:])] == [
        (2, date(2022, 9, 1), 0, 0, 1),
        (2, date(2022, 9, 2), 1, 2, 0),
        (2, date(2022, 9, 3), 1, 0, 1),
        (2, date(2022, 9, 4), 0, 1, 0),
        (2, date(2025, 8, 31), 1, 0, 1),
    ]


def test_overlapping_loans(report):
    intervals = [
        ("01-01", "01-20"),
        ("01-01", "01-02"),
        ("01-10", "01-11"),
        ("01-20", None),
        ("08-01", "08-02"),
    ]
    loans = numbered(
        *(
            loan(f"2025-{start}", checkin_time=end and f"2025-{end}")
            for start, end in intervals
        )
    )
    assert report("overlapping_loans", circulation=loans) == [
        (2, 1, at("2025-01-01"), at("2025-01-20"), True),
        (3, 1, at("2025-01-10"), at("2025-01-20"), False),
        (5, 1, at("2025-08-01"), at("2025-09-01"), False),
    ]


def test_patron_status_and_engagement(report):
    flags = [{"barred": True, "deleted": True}, {"deleted": True}, {"active": False}]
    patrons = numbered(
        {"expire_date": at("2025-09-01")},
        {},
        {},
        {"expire_date": at("2025-09-02")},
        *flags,
    )
    tables = {
        "patron": patrons,
        "circulation": numbered(
            loan("2024-09-01 00:00:01", usr=1),
            loan("2024-09-01", usr=2),
            loan(None, usr=3),
        ),
        "patron_activity": [
            (1, at("2025-01-01")),
            (2, at("2025-01-01")),
            (5, at("2024-09-01")),
        ],
    }
    assert report("patron_status", **tables)[3:] == [
        (4, "active"),
        (5, "barred"),
        (6, "deleted"),
        (7, "inactive"),
    ]
    assert report("patron_engagement_by_branch", **tables) == [
        (10, "active", "ARVEN-01", 4, 1, 1, 1, 1, 1),
        (10, "barred", "ARVEN-01", 1, 0, 0, 0, 1, 0),
        (10, "deleted", "ARVEN-01", 1, 0, 0, 0, 0, 1),
        (10, "inactive", "ARVEN-01", 1, 0, 0, 0, 0, 1),
    ]


def test_patron_cohort_retention(report):
    patrons = numbered(
        {"create_date": at("2024-12-31 23:59")},
        {"create_date": at("2024-10-01"), "deleted": True},
        {},
    )
    checkouts = [
        (day, 1) for day in ("2024-09-30", "2024-10-01", "2024-11-01", "2025-01-01")
    ]
    checkouts += [("2025-03-31", 2), ("2025-01-01", 3)]
    loans = numbered(*(loan(start, usr=usr) for start, usr in checkouts))
    assert report("patron_cohort_retention", patron=patrons, circulation=loans) == [
        (date(2024, 10, 1), 0, 2, 1, 2, 0.5),
        (date(2024, 10, 1), 1, 2, 2, 2, 1.0),
    ]


def test_patron_reach_by_zip(report):
    post_codes = [
        (1, " 01234-5678"),
        (2, "01234"),
        (3, "01234"),
        (3, "123"),
        (5, "99999"),
    ]
    addresses = numbered(*({"usr": usr, "post_code": code} for usr, code in post_codes))
    loans = numbered(
        loan("2025-01-01", usr=1), loan("2025-12-01", usr=1), loan("2024-12-31", usr=2)
    )
    patrons = numbered({}, {}, {}, {}, {"deleted": True})
    assert report(
        "patron_reach_by_zip",
        patron=patrons,
        patron_address=addresses,
        circulation=loans,
    ) == [
        (10, "01234", 2, 1, 2, 0.5),
        (10, "unknown", 2, 0, 0, 0.5),
    ]


def test_extract_cross_check(report):
    items = make_inventory((1, 10), (98, 10), (1, 10, {"status": 5}))
    loans = numbered(
        loan("2025-01-01", usr=1),
        *[loan("2025-01-01", 2, usr=2)] * 2,
        loan("2025-01-01", 3),
    )
    holds = numbered(make_hold(), make_hold(kind="I"), make_hold(target=99, kind="C"))
    tables = {"bib_record": numbered({}), "patron": numbered({}, {"home_ou": 12})}
    assert report(
        "extract_cross_check", **items, **tables, circulation=loans, hold_request=holds
    ) == [
        ("circs.bibid", 4, 0, 2, 1),
        ("circs.copyid", 4, 0, 1, 1),
        ("circs.patron_id", 4, 1, 2, 1),
        ("holds.bibid", 3, 1, 1, 1),
        ("items.bibid", 2, 0, 1, 1),
    ]


def test_future_dated_loan_does_not_flag_other_loans_as_late(report):
    loans = numbered(loan("2099-01-01"), *[loan("2025-01-01")] * 4, loan(None))
    entries = [
        (1, at("2025-01-01")),
        (2, at("2025-01-01 05:00")),
        (3, at("2025-01-01 06:00")),
    ]
    entries += [(4, None), (6, DEFAULT_TIMESTAMP)]
    assert report(
        "late_entered_loans", circulation=loans, circulation_entry=entries
    ) == [(3, 10, at("2025-01-01"), at("2025-01-01 06:00"), 0.25)]


def test_source_link_audit_and_column_profile(report):
    tables = {
        "patron": numbered({"deleted": True}),
        "patron_activity": [(usr, DEFAULT_TIMESTAMP) for usr in (1, None, 8, 8, 9)],
        "code_label": [(4, "location", ""), (0, "status", " ")],
        "item_copy": numbered({"call_number": 1, "location": 4, "status": 4}),
        "bib_record": numbered(
            {"summary_isbn": [], "attrs": {}}, {"summary_isbn": [None]}, {}
        ),
    }
    fk_counts = {
        foreign_key: tuple(counts)
        for foreign_key, *counts in report("source_link_audit", **tables)
    }
    assert fk_counts["patron_activity.usr"] == (5, 1, 3, 2) and fk_counts[
        "org_unit.parent_ou"
    ] == (6, 1, 0, 0)
    assert (fk_counts["item_copy.location"], fk_counts["item_copy.status"]) == (
        (1, 0, 0, 0),
        (1, 0, 1, 1),
    )
    assert set(report("load_source_tables", **tables)) >= {
        ("bib_record", "summary_isbn", 3, 1, 1),
        ("bib_record", "attrs", 3, 2, 1),
        ("code_label", "label", 2, 0, 1),
        ("patron_activity", "usr", 5, 1, 0),
    }


def test_item_status_history(report):
    def make_change(change_id: int, status: int | None, **columns) -> dict:
        item = {
            "copy_id": 1,
            "call_number": 1,
            "circ_lib": 10,
            "status": status,
            "deleted": False,
        } | columns
        return {
            "change_id": change_id,
            "changed_at": DEFAULT_TIMESTAMP - timedelta(change_id),
            "table_name": "item_copy",
        } | item

    feed = [
        make_change(1, 0, barcode="new"),
        *[make_change(2, None)] * 2,
        make_change(3, None),
        make_change(4, 7, deleted=None),
        make_change(5, 0),
    ]
    v2_start, v3_start, other_item_start = (
        DEFAULT_TIMESTAMP - timedelta(days) for days in (2, 5, 6)
    )
    assert report(
        "item_status_history",
        **make_inventory((1, 10)),
        source_change=[make_change(6, 3, copy_id=2), *feed[::-1]],
    ) == [
        (1, 1, 0, 10, None, False, None, v2_start),
        (1, 2, None, 10, None, False, v2_start, v3_start),
        (1, 3, 0, 10, None, False, v3_start, None),
        (2, 1, 3, 10, None, False, other_item_start, None),
    ]
