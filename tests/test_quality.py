"""Tests for quarantine tables and for consistency between the data quality checks and the export."""

from shelfmetrics.operators.changes import Selection
from shelfmetrics.operators.datasets import DATASETS, get_changed_ids
from shelfmetrics.queries.defaults import AS_OF, DIFF_RUN, SCOPE
from shelfmetrics.reports import quality
from shelfmetrics.sources.stored_table import StoredTable
from shelfmetrics.sources.tables import open_tables
from tests.support.results import rows
from tests.support.tables import marc


def test_check_catalog_reports_issues_and_quarantines_malformed_marc(
    spark, make_tables, tmp_path
):
    valid_record = {
        "marc": marc(("245", "a", "A &amp; B"), ("245", "b", " ")),
        "title": "A",
        "attrs": {"icon_format": "x"},
    }
    tables = make_tables(
        bib_record=[
            {"id": 1, **valid_record},
            {"id": 2, **valid_record},
            {"id": 3, **valid_record, "title": " \t", "attrs": {"icon_format": None}},
            # Deliberately truncated MARC XML.
            {"id": 4, **valid_record, "marc": "<record><datafield"},
        ],
        bib_field=[
            *[(1, "245", "a", " A & B\v")] * 2,
            (1, "001", None, "control"),
            (2, "245", "a", "a & b"),
            (4, "245", "a", "A"),
            (99, "245", "a", "A"),
        ],
    )
    assert rows(quality.check_catalog(tables, tmp_path / "quarantine")) == [
        (2, "index_differs"),
        (3, "no_format"),
        (3, "no_title"),
        (3, "not_indexed"),
        (4, "malformed_marc"),
    ]
    quarantine = StoredTable(
        spark, tmp_path / "quarantine", quality.MALFORMED_RECORDS_SCHEMA
    )
    assert rows(quarantine.read()) == [(4, "<record><datafield")]


def test_rejected_and_exported_records_are_disjoint(spark, awkward, tmp_path):
    tables = open_tables(spark, awkward)
    first_run = Selection.of(SCOPE, AS_OF)
    rejected = set(
        rows(
            quality.quarantine_rejected_rows(tables, first_run, tmp_path / "rejects"),
            "dataset",
            "id",
        )
    )
    for name in ("items", "circs", "patrons"):
        exported = {
            (name, key)
            for (key,) in rows(
                DATASETS[name].extract(tables, first_run), DATASETS[name].key
            )
        }
        assert exported and name in dict(rejected) and not exported & rejected


def test_missed_changes_are_absent_from_incremental_export(spark, awkward):
    tables = open_tables(spark, awkward)
    missed = set(rows(quality.find_missed_changes(tables, DIFF_RUN), "dataset", "id"))
    assert missed and not missed & set(
        rows(get_changed_ids(tables, DIFF_RUN), "dataset", "id")
    )


def test_empty_tables_return_zero_counts(make_tables):
    tables = make_tables(org_unit=[], code_label=[])
    assert (
        rows(quality.profile_columns(tables), "row_count", "null_count", "empty_count")
        == [(0, 0, 0)] * 72
    )
    assert [row[1:] for row in rows(quality.audit_source_foreign_keys(tables))] == [
        (0, 0, 0, 0)
    ] * 19
