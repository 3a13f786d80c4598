"""Tests that live table results are independent of batching, arrival order, restarts and replayed batches."""

import random
from collections import defaultdict
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col

from shelfmetrics.functions.times import instant
from shelfmetrics.queries.defaults import AS_OF, LAST_RUN, SCOPE
from shelfmetrics.queries.statements import statement
from shelfmetrics.reports.quality import MALFORMED_RECORDS_SCHEMA
from shelfmetrics.sources import stored_table
from shelfmetrics.sources.stored_table import StoredTable
from shelfmetrics.sources.tables import open_tables
from shelfmetrics.streaming import extracts, figures, sessions
from shelfmetrics.streaming.live_table import read_stream
from shelfmetrics.streaming.mirror import Mirror
from tests.support.awkward import generate_edge_case_tables
from tests.support.results import find_file_scans, rows, run_sql, read_source_rows
from tests.support.tables import build_arrow_table, at


@pytest.fixture
def tables(spark, awkward):
    return open_tables(spark, awkward)


@pytest.fixture
def feed(spark, tmp_path):
    """Run a job over three randomly ordered batches, stopping after each and crashing just after the second commits."""

    def run(build_job, *names):
        shuffled = {
            name: random.Random(1).sample(
                data := generate_edge_case_tables()[name], len(data)
            )
            for name in names
        }
        for batch in range(3):
            for name in names:
                (tmp_path / name).mkdir(exist_ok=True)
                pq.write_table(
                    build_arrow_table(name, shuffled[name][batch::3]),
                    tmp_path / name / f"{batch}.parquet",
                )
            live_table = build_job(
                *(read_stream(spark, name, tmp_path / name) for name in names),
                tmp_path / "table",
            )
            if batch == 1:
                crash_after_commit(live_table)
            else:
                result_df = live_table.catch_up()
        return result_df

    return run


def crash_after_commit(live_table):
    original_upsert = live_table.table.upsert

    def upsert_then_fail(*args, **kwargs):
        original_upsert(*args, **kwargs)
        raise ConnectionError("lost before the stream noted the batch")

    live_table.table.upsert = upsert_then_fail
    with pytest.raises(StreamingQueryException, match="lost before"):
        live_table.catch_up()


def group_pairs(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def test_loan_export(feed, tables, awkward):
    df = feed(
        lambda loans, path: extracts.build_loan_export(tables, loans, SCOPE, path),
        "circulation",
    )
    assert rows(df) == rows(run_sql(awkward, statement("scope_loans")))


def test_bib_fields_quarantines_malformed_records(feed, spark, awkward, tmp_path):
    df = feed(
        lambda bibs, path: extracts.build_bib_fields(
            bibs, path, tmp_path / "quarantine"
        ),
        "bib_record",
    )
    columns = df.drop("well_formed").columns
    assert rows(df, *columns) == rows(
        run_sql(awkward, statement("bib_descriptions")), *columns
    )
    valid_ids = set(
        run_sql(awkward, statement("well_formed_records"))["id"].to_pylist()
    )
    malformed = {
        bib["id"]: bib["marc"]
        for bib in read_source_rows(awkward, "bib_record")
        if bib["id"] not in valid_ids
    }
    assert rows(df.where("NOT well_formed"), "id") == [
        (bib_id,) for bib_id in sorted(malformed)
    ]
    quarantine = StoredTable(spark, tmp_path / "quarantine", MALFORMED_RECORDS_SCHEMA)
    assert rows(quarantine.read()) == sorted(malformed.items())


def test_bib_fields_keeps_latest_edit_within_batch(spark, tmp_path):
    (tmp_path / "bibs").mkdir()
    edit_dates = {"Draft": "2025-01-01", "Revised": "2025-01-02", "Undated": None}
    edits = [
        {"id": 1, "title": title, "edit_date": day and at(day)}
        for title, day in edit_dates.items()
    ]
    pq.write_table(
        build_arrow_table("bib_record", edits * 2), tmp_path / "bibs" / "0.parquet"
    )
    bibs = read_stream(spark, "bib_record", tmp_path / "bibs")
    live_table = extracts.build_bib_fields(
        bibs, tmp_path / "table", tmp_path / "quarantine"
    )
    assert rows(live_table.catch_up(), "id", "title") == [(1, "Revised")]


def test_mirror_converges_to_latest_versions_with_out_of_order_changes(
    spark, tables, awkward, tmp_path
):
    changes = sorted(
        generate_edge_case_tables()["source_change"],
        key=lambda change: -change["change_id"],
    )
    (tmp_path / "feed").mkdir()
    for n, batch in enumerate([changes[::2], changes[10:]]):
        pq.write_table(
            build_arrow_table("source_change", batch + changes[:10]),
            tmp_path / "feed" / f"{n}.parquet",
        )
        mirror = Mirror(spark, tmp_path / "mirror")
        mirror.seed(tables)
        mirror.start(
            read_stream(spark, "source_change", tmp_path / "feed")
        ).awaitTermination()
    for name, table in mirror.tables.items():
        assert rows(table.read()) == rows(run_sql(awkward, statement(f"later_{name}")))
    assert mirror.over(tables).patron.dtypes == tables.patron.dtypes


def test_item_usage(feed, awkward):
    df = feed(
        lambda loans, path: figures.build_item_usage(loans, AS_OF, path), "circulation"
    )
    assert rows(df) == rows(run_sql(awkward, statement("lent_item_usage")))


def test_patron_last_active(feed, awkward):
    loans = group_pairs(
        (row["usr"], row["xact_start"])
        for row in read_source_rows(awkward, "circulation")
        if row["xact_start"]
    )
    events = group_pairs(
        (row["usr"], row["event_time"])
        for row in read_source_rows(awkward, "patron_activity")
    )
    assert rows(feed(figures.patron_last_active, "circulation", "patron_activity")) == [
        (
            usr,
            max(loans[usr], default=None),
            max(events[usr], default=None),
            max(loans[usr] + events[usr]),
        )
        for usr in sorted((loans.keys() | events.keys()) - {None})
    ]


def test_branch_daily_loans(feed, tables, awkward):
    names = {
        unit["id"]: unit["shortname"] for unit in read_source_rows(awkward, "org_unit")
    }
    loans = [
        loan for loan in read_source_rows(awkward, "circulation") if loan["xact_start"]
    ]
    loans_by_branch_day = group_pairs(
        ((loan["circ_lib"], loan["xact_start"].date()), loan) for loan in loans
    )
    assert rows(
        feed(
            lambda stream, path: figures.build_branch_daily_loans(tables, stream, path),
            "circulation",
        )
    ) == [
        (
            *key,
            names.get(key[0]),
            len(group),
            sum(r["usr"] is None for r in group),
            max(r["xact_start"] for r in group),
        )
        for key, group in sorted(loans_by_branch_day.items())
    ]


def test_hold_demand(feed, tables, awkward):
    counted_holds = rows(
        run_sql(awkward, statement("counted_holds")),
        "bibid",
        "system_id",
        "request_time",
    )
    request_times = group_pairs((row[:2], row[2]) for row in counted_holds)
    df = feed(
        lambda holds, path: figures.hold_demand(tables, holds, AS_OF, path),
        "hold_request",
    )
    assert rows(df) == [
        (*key, len(times), min(times)) for key, times in request_times.items()
    ]


def test_activity_sessions(feed, awkward):
    events = {
        tuple(row.values())
        for row in read_source_rows(awkward, "patron_activity")
        if row["usr"] is not None
    }
    expected = []
    for usr, event_time in sorted(events):
        if (
            expected
            and expected[-1][0] == usr
            and event_time - expected[-1][2] <= timedelta(minutes=30)
        ):
            expected[-1] = (usr, expected[-1][1], event_time, expected[-1][3] + 1)
        else:
            expected.append((usr, event_time, event_time, 1))
    assert rows(feed(sessions.activity_sessions, "patron_activity")) == expected


def test_late_event_merges_two_sessions(spark, tmp_path):
    (tmp_path / "events").mkdir()

    def process_events(*times):
        events = build_arrow_table(
            "patron_activity", [(1, at(f"2025-01-01 {time}")) for time in times]
        )
        pq.write_table(
            events, tmp_path / "events" / f"{times[0].replace(':', '')}.parquet"
        )
        stream = read_stream(spark, "patron_activity", tmp_path / "events")
        session_rows = rows(
            sessions.activity_sessions(stream, tmp_path / "table").catch_up()
        )
        return [
            (f"{start:%H:%M}", f"{end:%H:%M}", count)
            for _, start, end, count in session_rows
        ]

    last = ("11:30", "11:30", 1)
    assert process_events("10:00", "11:00", "11:30:00.000001") == [
        ("10:00", "10:00", 1),
        ("11:00", "11:00", 1),
        last,
    ]
    assert process_events("10:30", "10:00") == [("10:00", "11:00", 3), last]
    assert process_events("09:45", "10:15", "10:30") == [("09:45", "11:00", 5), last]


def test_streaming_job_compacts_table_while_running(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stored_table, "COMMITS_PER_SNAPSHOT", 2)
    (tmp_path / "loans").mkdir()
    for n in range(5):
        pq.write_table(
            build_arrow_table("circulation", [{"id": n, "target_copy": n % 2}]),
            tmp_path / "loans" / f"{n}.pq",
        )
    loans = read_stream(spark, "circulation", tmp_path / "loans", files_per_batch=1)
    live_table = figures.build_item_usage(loans, AS_OF, tmp_path / "table")
    query = live_table.start(every="100 milliseconds")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert rows(live_table.table.read(), "copyid", "circ_count") == [(0, 3), (1, 2)]
    assert live_table.table.last_commit() == 4 and live_table.table.superseded_folders()


def test_cutoff_filter_skips_old_loans_in_mirror_scan(
    spark, sample, tmp_path, configure
):
    configure({"spark.sql.files.maxRecordsPerFile": "500"})
    source = open_tables(spark, sample)
    mirror = Mirror(spark, tmp_path, ["circulation"])
    mirror.seed(source.replace(circulation=source.circulation.orderBy("xact_start")))
    recent_df = mirror.over(source).circulation.where(
        col("xact_start") > instant(LAST_RUN)
    )
    count = len(recent_df.collect())
    ((scan, _),) = find_file_scans(recent_df, "/circulation")
    assert (
        0
        < count
        <= scan.metrics().apply("numOutputRows").value()
        <= count + 500
        < source.circulation.count() / 5
    )
