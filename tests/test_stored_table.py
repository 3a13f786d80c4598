"""Tests for StoredTable: upserts, failed writes, replayed commits and compaction."""

import pytest

from shelfmetrics.session import create_local_df, run_concurrently
from shelfmetrics.sources import stored_table
from shelfmetrics.sources.stored_table import StoredTable
from tests.support.results import read_file_bytes, rows

SCHEMA = "id bigint, note string"


@pytest.fixture
def table(spark, tmp_path):
    return StoredTable(
        spark, tmp_path / "table", SCHEMA, key=["id"], deleted_if="note = 'gone'"
    )


def frame(table, *records):
    return create_local_df(table.spark, records, SCHEMA)


def test_upsert_replaces_all_rows_with_matching_keys(table):
    assert rows(table.read()) == []
    table.replace(frame(table, (None, "a"), (1, "a"), (1, "b"), (2, "a"), (3, "a")))
    before_df = table.read()
    table.upsert(frame(table, (None, "c"), (1, None), (4, "c")))
    table.upsert(frame(table, (3, "gone"), (4, "d"), (4, "d")))
    assert rows(table.read()) == [(None, "c"), (1, None), (2, "a"), (4, "d"), (4, "d")]
    assert len(rows(before_df)) == 5 and (3, "a") in rows(before_df)


def test_failed_upsert_leaves_table_unchanged(table):
    table.upsert(frame(table, (1, "a")))
    files_before = read_file_bytes(table.folder)
    failing_df = table.spark.range(0, 100, 1, 4).selectExpr(
        "id", "if(id = 99, raise_error('stop'), 'b') AS note"
    )
    with pytest.raises(Exception, match="stop"):
        table.upsert(failing_df)
    assert rows(table.read()) == [(1, "a")]
    assert files_before.items() <= read_file_bytes(table.folder).items()


def test_upsert_with_commit_id_is_idempotent(table):
    table.upsert(frame(table, (1, "a")), commit=0)
    table.upsert(frame(table, (1, "b")), commit=1)
    table.upsert(frame(table, (1, "replayed")), commit=0)
    table.upsert(frame(table, (1, "replayed")), commit=1)
    assert rows(table.read()) == [(1, "b")]


def test_concurrent_upserts_all_commit(spark, table):
    for future in run_concurrently(
        spark, lambda n: table.upsert(frame(table, (n, "a"))), range(6)
    ).values():
        future.result()
    assert rows(table.read()) == [(n, "a") for n in range(6)]


def test_changes_are_compacted_into_snapshots(table, monkeypatch):
    monkeypatch.setattr(stored_table, "COMMITS_PER_SNAPSHOT", 2)
    for record in [(1, "a"), (2, "a"), (1, "gone"), (3, "a"), (2, "b")]:
        table.upsert(frame(table, record))
    assert rows(table.read()) == [(2, "b"), (3, "a")]
    active_folders = {
        file.removeprefix("file://").rpartition("/")[0]
        for file in table.read().inputFiles()
    }
    assert len(active_folders) == 2 and len(table.superseded_folders()) == 5
    assert not active_folders & set(table.superseded_folders())


def test_unkeyed_table_appends(spark, tmp_path):
    table = StoredTable(spark, tmp_path / "log", SCHEMA)
    table.upsert(frame(table, (1, "a")))
    table.upsert(frame(table, (1, "a")))
    assert rows(table.read()) == [(1, "a"), (1, "a")]


def test_unkeyed_table_compacts_to_few_folders_without_rewriting_old_snapshots(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored_table, "COMMITS_PER_SNAPSHOT", 2)
    table = StoredTable(spark, tmp_path / "log", SCHEMA)
    for n in range(15):
        table.upsert(frame(table, (n % 2, "a")))
    assert rows(table.read()) == [(0, "a")] * 8 + [(1, "a")] * 7
    active_folders = {
        "/".join(file.split("/")[-3:-1]) for file in table.read().inputFiles()
    }
    assert active_folders == {
        "snapshots/commit=7",
        "snapshots/commit=11",
        "snapshots/commit=13",
        "changes/commit=14",
    }
    assert not any(
        folder.endswith(tuple(active_folders)) for folder in table.superseded_folders()
    )


def test_read_and_compaction_touch_only_affected_buckets(spark, tmp_path):
    table = StoredTable(
        spark,
        tmp_path / "table",
        SCHEMA,
        ["id"],
        "note = 'gone'",
        bucket_by="id DIV 10",
    )
    table.replace(frame(table, (-11, "a"), (1, "a"), (2, "a"), (11, "a"), (21, "a")))
    table.upsert(frame(table, (1, "b"), (21, "gone")))
    table.upsert(frame(table))
    pruned_df = table.read(table.buckets_of(frame(table, (5, None))))
    assert rows(pruned_df) == [(1, "b"), (2, "a")] and all(
        "/bucket=0/" in file for file in pruned_df.inputFiles()
    )
    table.compact()
    assert (table.folder / "snapshots" / "commit=2").names() == ["bucket=0"]
    assert rows(table.read()) == [(-11, "a"), (1, "b"), (2, "a"), (11, "a")]


def test_move_does_not_overwrite_existing_folder(table):
    (table.folder / "a").write_text("file", "a")
    (table.folder / "b").write_text("file", "b")
    with pytest.raises(FileExistsError):
        (table.folder / "a").move_to(table.folder / "b")
    assert read_file_bytes(table.folder) == {"a/file": b"a", "b/file": b"b"}
