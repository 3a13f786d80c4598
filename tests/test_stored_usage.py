"""Tests that stored usage metrics reflect every loan change and let exports skip scanning the loan history."""

import random
from zoneinfo import ZoneInfo

import pytest

from shelfmetrics.operators.changes import Selection
from shelfmetrics.operators.datasets import ITEMS, PATRONS
from shelfmetrics.operators.usage import with_patron_usage
from shelfmetrics.operators.versions import apply_change_feed
from shelfmetrics.queries.defaults import AS_OF, LAST_RUN, SCOPE
from shelfmetrics.sources import stored_table
from shelfmetrics.sources.schemas import SchemaMismatchError
from shelfmetrics.sources.tables import open_tables
from shelfmetrics.streaming.usage import ENTITY_KEY_COLUMNS, StoredUsage
from tests.support.results import find_file_scans, rows
from tests.support.tables import build_arrow_table, at


def feed(spark, *versions: tuple[int, dict]):
    defaults = {"changed_at": AS_OF, "table_name": "circulation", "circ_lib": 10}
    changes = [
        {**defaults, **loan, "change_id": change_id, "circ_id": loan["id"]}
        for change_id, loan in versions
    ]
    return spark.createDataFrame(build_arrow_table("source_change", changes))


def recompute_usage(loans: list[dict]) -> list[tuple]:
    metrics = []
    for entity_type, key_column in ENTITY_KEY_COLUMNS.items():
        for entity_id in sorted({loan[key_column] for loan in loans} - {None}):
            group = [loan for loan in loans if loan[key_column] == entity_id]
            starts, ends = (
                [loan[col] for loan in group if loan[col]]
                for col in ("xact_start", "xact_finish")
            )
            due_dates = [
                loan["due_date"]
                for loan in group
                if loan["due_date"] and not loan["xact_finish"]
            ]
            years = [start.year for start in starts]
            latest = (max(times, default=None) for times in (starts, ends, due_dates))
            metrics.append(
                (
                    entity_type,
                    entity_id,
                    len(group),
                    years.count(2025),
                    years.count(2024),
                    *latest,
                )
            )
    return metrics


def test_usage_matches_full_recompute_after_out_of_order_changes(
    spark, make_tables, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored_table, "COMMITS_PER_SNAPSHOT", 2)
    rng = random.Random(0)
    times = [
        None,
        None,
        *map(
            at,
            [
                "2023-05-01",
                "2024-12-31 23:59:59",
                "2025-01-01",
                "2025-06-01",
                "2026-01-01",
            ],
        ),
    ]

    def make_loan(loan_id: int) -> dict:
        entity_keys = {
            "target_copy": rng.randrange(60),
            "usr": rng.choice([None, 0, 0, *range(40)]),
        }
        timestamps = {
            col: rng.choice(times) for col in ("xact_start", "xact_finish", "due_date")
        }
        return {"id": loan_id, **entity_keys, **timestamps}

    ids = [rng.choice([0, -(2**24), 2**40 + 2**25]) + n for n in range(170)]
    current = {loan_id: (-1, make_loan(loan_id)) for loan_id in ids[:150]}
    usage = StoredUsage(spark, tmp_path / "usage")
    usage.seed(make_tables(circulation=[row for _, row in current.values()]))
    versions = rng.sample(
        [(change_id, make_loan(rng.choice(ids))) for change_id in range(240)], 240
    )
    for batch in (versions[:80], versions[60:160], versions[160:] * 2):
        usage.apply(feed(spark, *batch))
        for version in batch:
            current[version[1]["id"]] = max(
                version, current.get(version[1]["id"], version), key=lambda v: v[0]
            )
        assert rows(usage.read(2025)) == recompute_usage(
            [row for _, row in current.values()]
        )
    last_commit = usage.table.last_commit()
    usage.seed(make_tables())
    usage.apply(feed(spark, *versions))
    assert usage.table.last_commit() == last_commit


def test_history_is_rescanned_only_when_latest_timestamp_is_retracted(
    spark, make_tables, tmp_path, monkeypatch
):
    old_loan = {
        "id": 1,
        "usr": 5,
        "target_copy": 3,
        "xact_start": at("2024-03-01"),
        "xact_finish": at("2024-04-01"),
    }
    new_loan = {
        "id": 2,
        "usr": 5,
        "target_copy": 3,
        "xact_start": at("2025-08-01"),
        "due_date": at("2025-08-22"),
    }
    usage = StoredUsage(spark, tmp_path / "usage")
    recount_calls = []
    recount = StoredUsage._recounted
    monkeypatch.setattr(
        StoredUsage,
        "_recounted",
        lambda *args: recount_calls.append(args[1]) or recount(*args),
    )
    usage.seed(
        make_tables(
            circulation=[old_loan, new_loan, {"id": 3, "usr": 6, "target_copy": 4}]
        )
    )

    usage.apply(feed(spark, (1, new_loan | {"xact_finish": AS_OF})))
    after_return = (2, 1, 1, at("2025-08-01"), AS_OF, None)
    assert rows(usage.read(2025).where("id IN (3, 5)")) == [
        ("item", 3, *after_return),
        ("patron", 5, *after_return),
    ]
    changes_df = spark.read.parquet(f"{usage.table.folder}/changes")
    assert recount_calls == [] and rows(changes_df, "kind", "id") == [
        ("item", 3),
        ("loan", 2),
        ("patron", 5),
    ]

    usage.apply(feed(spark, (2, new_loan | {"xact_finish": AS_OF, "usr": None})))
    after_anonymization = (
        1,
        0,
        1,
        old_loan["xact_start"],
        old_loan["xact_finish"],
        None,
    )
    assert rows(usage.read(2025).where("id = 5")) == [
        ("patron", 5, *after_anonymization)
    ]
    assert recount_calls == ["patron"]


def test_incremental_extract_after_year_rollover_matches_source_without_scanning_loans(
    spark, awkward, tmp_path
):
    source = open_tables(spark, awkward)
    usage = StoredUsage(spark, tmp_path / "usage")
    usage.seed(source)
    usage.apply(source.source_change)
    updated_tables = apply_change_feed(source)
    selection = Selection.of(SCOPE, at("2026-01-02"), since=LAST_RUN)
    for dataset, bucket in ((ITEMS, 0), (PATRONS, 1)):
        df = dataset.extract(usage.over(updated_tables), selection)
        assert not find_file_scans(df, "circulation")
        assert {
            file.split("/")[-2] for file in df.inputFiles() if "/usage/" in file
        } == {f"bucket={bucket}"}
        assert rows(df) == rows(dataset.extract(updated_tables, selection)) != []


def test_usage_requires_seeding_and_matching_time_zone(spark, make_tables, tmp_path):
    source = make_tables(
        circulation=[{"id": 1, "usr": 1, "xact_start": at("2025-01-01 05:59")}],
        patron=[{"id": 1}],
    )
    usage = StoredUsage(spark, tmp_path / "usage")
    patrons_df = source.patron.selectExpr("id AS patronid")
    with pytest.raises(SchemaMismatchError, match="no usage figures yet"):
        usage.over(source)
    usage.seed(source, "America/Chicago")
    df = with_patron_usage(
        patrons_df, usage.over(source), AS_OF.astimezone(ZoneInfo("America/Chicago"))
    )
    assert rows(df) == [(1, 0, 1, 1, at("2025-01-01 05:59"))]
    with pytest.raises(SchemaMismatchError, match="years of America/Chicago"):
        with_patron_usage(patrons_df, usage.over(source), AS_OF)
