"""Tests that indexed hold lookups return the same title and demand as a full table scan while reading few rows."""

from functools import partial

import pytest

from shelfmetrics.operators.datasets import HOLDS
from shelfmetrics.plans.hold_lookups import HOLD_LAYOUTS, fetch_hold_source_rows
from shelfmetrics.plans.point_lookups import lookup_by_ids
from shelfmetrics.queries.defaults import AS_OF
from shelfmetrics.queries.statements import statement
from shelfmetrics.session import run_concurrently
from shelfmetrics.sources import warehouse
from shelfmetrics.sources.tables import SourceTables, open_tables
from shelfmetrics.sources.warehouse import Warehouse
from tests.support.results import assert_matches_sql, find_file_scans, rows, run_sql
from tests.support.tables import DEFAULT_TIMESTAMP, write_tables

# Titles 1 and 2 share part 7. Metarecords 50 and 51 share title 2, and metarecords 51 and 52 share title 3.
HOLDS_BY_ID = {
    1: {"hold_type": "T", "target": 1},
    2: {"hold_type": "V", "target": 10},
    3: {"hold_type": "C", "target": 101},
    4: {"hold_type": "P", "target": 7},
    5: {"hold_type": "M", "target": 50},
    6: {"hold_type": "M", "target": 51},
    7: {"hold_type": "M", "target": 52},
    8: {"hold_type": "V", "target": 11},
    9: {"hold_type": "T", "target": 1, "pickup_lib": 12},
    10: {"hold_type": "T", "target": 1, "cancel_time": DEFAULT_TIMESTAMP},
    11: {"hold_type": "T", "target": 1, "expire_time": AS_OF},
    12: {"hold_type": "T", "target": 100},
    13: {"hold_type": None, "target": 1},
    14: {"hold_type": "P", "target": 8},
    15: {"hold_type": "T", "target": 4},
}


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    source_dir = write_tables(
        tmp_path_factory.mktemp("holds"),
        bib_record=[{"id": n} for n in range(1, 5)],
        bib_volume=[{"id": n, "record": n // 10} for n in (10, 11, 20, 40)],
        item_copy=[
            {"id": n, "call_number": n // 10, "part_id": part_id}
            for n, part_id in {100: 7, 101: None, 200: 7, 400: 8}.items()
        ],
        item_part_map=[(7, 200), (8, 400), (8, 101), (8, 101)],
        metarecord_map=[
            (50, 1, 1),
            (50, 2, 1),
            (51, 2, 2),
            (51, 3, 2),
            (52, 3, None),
            (52, 3, None),
        ],
        hold_request=[{"id": n, **hold} for n, hold in HOLDS_BY_ID.items()],
    )
    return open_tables(spark, source_dir)


@pytest.fixture(scope="module")
def landing(spark, source, tmp_path_factory):
    return Warehouse(spark, tmp_path_factory.mktemp("indexed")).land(
        source, HOLD_LAYOUTS, buckets=2
    )


def described(landing, source, *ids) -> list[tuple]:
    return rows(
        lookup_by_ids(landing, source, HOLDS, ids, AS_OF),
        "requested_id",
        "bibid",
        "current_request_count",
    )


def test_single_lookup_of_each_hold_type_counts_all_competing_holds(
    spark, landing, source
):
    for hold_id, future in run_concurrently(
        spark, partial(described, landing, source), range(1, 6)
    ).items():
        assert future.result() == [(hold_id, 1, 7)]


def test_handles_closed_dangling_duplicate_and_unknown_holds(landing, source):
    assert described(landing, source, None, 7, 8, 9, 10, 10, 12, 13, 99) == [
        (None, None, None),
        (7, None, 0),
        (8, None, 0),
        (9, 1, 1),
        (10, 1, 7),
        (10, 1, 7),
        (12, 100, 0),
        (13, -1, 0),
        (99, None, None),
    ]


def test_empty_id_list_returns_no_rows(landing, source):
    assert described(landing, source) == []


def test_skips_holds_and_items_of_other_titles(landing, source):
    source_dfs = fetch_hold_source_rows(landing, source, [15])
    assert rows(source_dfs["hold_request"], "id") == [(14,), (15,)] and rows(
        source_dfs["item_copy"], "id"
    ) == [(400,)]


def test_handles_items_mapped_to_multiple_parts(spark, landing, source):
    multi_part_source = SourceTables(spark, source.__getitem__, several_parts=True)
    assert described(landing, multi_part_source, 4, 14) == [(4, 2, 3), (14, 1, 7)]


def test_request_count_is_complete_when_key_list_limit_is_exceeded(
    landing, source, monkeypatch
):
    monkeypatch.setattr(warehouse, "LISTED_KEYS", 1)
    assert described(landing, source, 2) == [(2, 1, 7)]


def test_falls_back_to_full_scan_without_indexes(spark, source, tmp_path):
    assert described(Warehouse(spark, tmp_path).latest(), source, 3) == [(3, 1, 7)]


def test_lookup_of_each_hold_type_skips_most_row_groups(
    spark, data_dir, tmp_path, configure
):
    source_dir = str(data_dir / "sf0.1")
    source = open_tables(spark, source_dir)
    landing = Warehouse(spark, tmp_path, rows_per_group=100).land(
        source, HOLD_LAYOUTS, buckets=2
    )
    competing_holds_sql = f"SELECT hold_id AS id FROM ({statement('hold_demand')}) WHERE current_request_count = 2"
    id_per_type_sql = f"SELECT min(id) FROM hold_request JOIN ({competing_holds_sql}) USING (id) GROUP BY hold_type"
    ids = [hold_id for (hold_id,) in rows(run_sql(source_dir, id_per_type_sql))]
    expected_sql = f"SELECT hold_id AS requested_id, * FROM ({statement('hold_descriptions')}) WHERE hold_id IN {ids}"
    assert_matches_sql(
        lookup_by_ids(landing, source, HOLDS, ids, AS_OF), source_dir, expected_sql
    )
    configure({"spark.sql.adaptive.enabled": "false"})
    rows_scanned = {}
    for table, df in fetch_hold_source_rows(landing, source, ids).items():
        rows_returned = len(df.collect())
        rows_scanned[table] = sum(
            scan.metrics().apply("numOutputRows").value()
            for scan, _ in find_file_scans(df, "/")
        )
        assert 0 < rows_scanned[table] <= 100 * (rows_returned + len(ids))
    assert (
        sum(rows_scanned.values())
        < sum(source[table].count() for table in rows_scanned) / 4
    )
