"""End-to-end export tests: output files, watermarks, archiving, failure handling and delivery."""

from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql.functions import raise_error

from shelfmetrics.operators.datasets import DATASETS
from shelfmetrics.plans.archive import Archive
from shelfmetrics.plans.delivery import deliver, deliver_pending
from shelfmetrics.plans.export import DeliveryError, ExportError, run_export
from shelfmetrics.plans.marks import WatermarkStore
from shelfmetrics.plans.receiving import verify_run
from shelfmetrics.plans.settings import ExportSettings, SettingsError
from shelfmetrics.sources.files import Folder
from tests.support.results import read_file_bytes, read_part_texts, rows
from tests.support.tables import at, marc

ARVEN_KEY = "library_10,11,2"
EVENING = at("2025-08-01 20:00")
NOW = at("2025-09-01")


@pytest.fixture
def settings(make_tables, tmp_path):
    start_times = ["2019-01-01", "2025-08-01 15:00", "2025-08-01 15:00:01"]
    tables = make_tables(
        bib_record=[
            {"id": 1, "marc": marc(("260", "c", "c1999.")), "title": "Two\nlines"}
        ],
        bib_volume=[
            {"id": 1, "record": 1, "label": "A"},
            {"id": 2, "record": 1, "owning_lib": 12},
        ],
        item_copy=[
            {"id": 1, "call_number": 1, "barcode": "007"},
            {"id": 2, "call_number": 2},
        ],
        circulation=[
            {"id": 9 - n, "usr": 1, "xact_start": at(start)}
            for n, start in enumerate(start_times)
        ],
        patron=[{"id": 1}],
        hold_request=[{"id": 1, "target": 1}, {"id": 2, "target": 1}],
    )
    return ExportSettings(
        source=tables,
        archive=f"{tmp_path}/an archive",
        state=f"{tmp_path}/marks",
        branches="arven",
    )


def records(run):
    return [entry.records for entry in run.entries]


def marks(spark, settings):
    return dict(rows(WatermarkStore(spark, settings.state).table.read()))


def read_dataset_text(run, dataset):
    (text,) = read_part_texts(run.files(dataset))
    header, _, body = text.partition("\n")
    assert header.split("\t") == DATASETS[dataset].columns
    return body


def test_reports_all_missing_settings_before_writing(spark, tmp_path):
    with pytest.raises(
        SettingsError, match="source is missing; state is missing; branches is missing"
    ):
        run_export(
            spark, ExportSettings(archive=str(tmp_path / "archive"), branches=" ")
        )
    assert not list(tmp_path.iterdir())


def test_first_run_is_full_and_later_runs_are_incremental_with_overlap(spark, settings):
    (first,) = run_export(spark, settings, EVENING)
    assert (first.name, records(first)) == ("library_full_2025-08-01", [1, 1, 3, 1, 2])
    assert (
        read_dataset_text(first, "bibs") == '1\t\t\tunknown\tTwo lines\t\t["1999"]\t\n'
    )
    assert (
        read_dataset_text(first, "holds")
        == "1\tARVEN-01\t2\t2025-08-01 20:00:00+00\n" * 2
    )
    start_times_by_id = [
        "2025-08-01 15:00:01+00",
        "2025-08-01 15:00:00+00",
        "2019-01-01 00:00:00+00",
    ]
    assert [
        line.split("\t")[3] for line in read_dataset_text(first, "circs").splitlines()
    ] == start_times_by_id
    assert marks(spark, settings) == {ARVEN_KEY: EVENING}

    (second,) = run_export(spark, settings, NOW)
    assert (second.entries[0].since, records(second)) == (
        at("2025-08-01 15:00"),
        [0, 0, 1, 0, 0],
    )
    assert (
        read_dataset_text(second, "circs")
        == "1\t007\t1\t2025-08-01 15:00:01+00\tARVEN-01\t1\t\t\n"
    )
    assert read_dataset_text(second, "items") == ""

    files_before = read_file_bytes(settings.archive)
    (third,) = run_export(spark, settings, at("2025-09-01 12:00"))
    assert third.entries[0].name == "library_diff_bibs_2025-09-010"
    assert files_before.items() <= read_file_bytes(settings.archive).items()
    assert [run.entries for run in first.archive.runs()] == [
        first.entries,
        second.entries,
        third.entries,
    ]


def test_forced_full_run_limits_loans_and_supports_compressed_literal_output(
    spark, settings
):
    WatermarkStore(spark, settings.state).advance([ARVEN_KEY, "other"], EVENING)
    (run,) = run_export(
        spark, replace(settings, full=True, compress=True, literal=True), NOW
    )
    assert (run.entries[0].job_type, records(run)) == ("full", [1, 1, 2, 1, 2])
    assert read_dataset_text(run, "bibs") == '1\t\t\t\tTwo\nlines\t\t["1999"]\t\n'
    assert {Path(name).suffix for name in read_file_bytes(settings.archive)} == {
        ".gz",
        ".json",
    }
    assert marks(spark, settings) == {ARVEN_KEY: NOW, "other": EVENING}


def test_failed_run_publishes_nothing_and_preserves_watermark(spark, settings):
    WatermarkStore(spark, settings.state).advance([ARVEN_KEY], at("2019-12-01"))
    failing_df = settings.source.hold_request.withColumn(
        "target", raise_error("disk failed").cast("long")
    )
    with pytest.raises(ExportError, match="holds"):
        run_export(
            spark,
            replace(settings, source=settings.source.replace(hold_request=failing_df)),
            EVENING,
        )
    archive = Archive(spark, settings.archive)
    (report,) = archive.reports()
    assert (
        report["written"] == ["bibs", "items", "circs", "patrons"]
        and "disk failed" in report["errors"]["holds"]
    )
    assert archive.runs() == [] and archive.folder.names() == ["reports"]
    assert marks(spark, settings) == {ARVEN_KEY: at("2019-12-01")}
    assert records(run_export(spark, settings, NOW)[0]) == [1, 1, 2, 1, 2]


def test_reset_clears_all_watermarks_and_preserves_archived_runs(spark, settings):
    WatermarkStore(spark, settings.state).advance(["other"], EVENING)
    run_export(spark, settings, EVENING)
    files_before = read_file_bytes(settings.archive)
    definitions = settings.definitions(spark)
    definitions.folder.write_text("000001.json", '["outdated"]')
    definitions.store()
    assert definitions.folder.names() == ["000001.json"]
    (run,) = run_export(spark, replace(settings, reset=True), NOW)
    assert (run.entries[0].job_type, records(run)) == ("full", [1, 1, 3, 1, 2])
    assert marks(spark, settings) == {ARVEN_KEY: NOW}
    assert files_before.items() <= read_file_bytes(settings.archive).items()
    assert rows(definitions.query(settings.source, NOW, "SELECT bib_years(1)")) == [
        ('["1999"]',)
    ]


def test_exports_100_systems_in_one_batch(spark, settings, make_tables, monkeypatch):
    batch_sizes = []
    monkeypatch.setattr(
        WatermarkStore,
        "advance",
        lambda self, keys, timestamp: batch_sizes.append(len(keys)),
    )
    units = [(1, "ROOT", None), *((n, f"S{n}", 1) for n in range(100, 200))]
    tables = make_tables(
        org_unit=units, patron=[{"id": n, "home_ou": 100 + n // 2} for n in range(199)]
    )
    runs = run_export(
        spark, replace(settings, source=tables, branches="", every_system=True), NOW
    )
    assert batch_sizes == [100] and [records(run)[3] for run in runs] == [2] * 99 + [1]


def test_time_zone_applies_to_run_names_year_boundaries_and_timestamps(
    spark, settings, make_tables
):
    start_times = [
        "2025-01-01 05:59:59.12",
        "2025-01-01 06:00",
        "2025-07-01",
        "1800-01-01 12:00",
    ]
    tables = make_tables(
        circulation=[
            {"id": n, "usr": 1, "xact_start": at(start)}
            for n, start in enumerate(start_times)
        ]
    )
    source = settings.source.replace(circulation=tables.circulation)
    (run,) = run_export(
        spark, replace(settings, source=source, time_zone="America/Chicago"), NOW
    )
    assert run.name == "library_full_2025-08-31" and marks(spark, settings) == {
        ARVEN_KEY: NOW
    }
    assert [
        line.split("\t")[3] for line in read_dataset_text(run, "circs").splitlines()
    ] == [
        "2024-12-31 23:59:59.12-06",
        "2025-01-01 00:00:00-06",
        "2025-06-30 19:00:00-05",
        "1800-01-01 06:09:24-05:50:36",
    ]
    assert read_dataset_text(run, "items").endswith("\t2\t4\n") and read_dataset_text(
        run, "patrons"
    ).split("\t")[4:7] == ["2", "1", "4"]


def test_manifest_is_written_before_run_is_published(spark, settings, monkeypatch):
    original_move_to = Folder.move_to
    completeness_checks = []

    def spy_move_to(self, target, *options):
        if str(target) == f"{settings.archive}/library_full_2025-09-01":
            completeness_checks.append(
                len(self.names()) == 6 and "manifest.json" in self.names()
            )
        original_move_to(self, target, *options)

    monkeypatch.setattr(Folder, "move_to", spy_move_to)
    run_export(spark, settings, NOW)
    assert completeness_checks == [True]


def test_verify_run_accepts_literal_output_and_detects_corruption(spark, settings):
    (run,) = run_export(spark, replace(settings, literal=True), NOW)
    assert rows(verify_run(run), "sound") == [(True,)] * 5
    part_files = {
        name: next(Path(str(run.files(name))).glob("part-*")) for name in DATASETS
    }
    # Deliberately corrupt the run: a modified byte, a missing header, a missing file and an unexpected file.
    part_files["circs"].write_bytes(
        part_files["circs"].read_bytes().replace(b"007", b"008", 1)
    )
    part_files["items"].write_bytes(
        part_files["items"].read_bytes().partition(b"\n")[2]
    )
    part_files["holds"].rename(part_files["bibs"].with_name("stray.txt"))
    assert rows(verify_run(run).drop("records")) == [
        ("bibs", 0, 0, 1, False),
        ("circs", 0, 1, 0, False),
        ("holds", 1, 0, 0, False),
        ("items", 0, 1, 0, False),
        ("patrons", 0, 0, 0, True),
    ]


def test_multi_system_export_matches_single_system_export(spark, settings, tmp_path):
    WatermarkStore(spark, settings.state).advance([ARVEN_KEY], EVENING)
    arven, dunek = run_export(
        spark, replace(settings, branches="", every_system=True), NOW
    )
    assert (arven.archive.folder.name, arven.name) == (
        "system_2",
        "library_diff_2025-09-01",
    )
    assert (records(arven), records(dunek)) == ([0, 0, 1, 0, 0], [1, 1, 0, 0, 0])
    assert marks(spark, settings) == {ARVEN_KEY: NOW, "library_12,3": NOW}
    (standalone,) = run_export(
        spark, replace(settings, branches="dunek", state=f"{tmp_path}/other"), NOW
    )
    assert [read_dataset_text(dunek, name) for name in DATASETS] == [
        read_dataset_text(standalone, name) for name in DATASETS
    ]


def test_failed_delivery_is_reported_and_retried_in_order(spark, settings, tmp_path):
    (tmp_path / "file").write_text("not a folder")
    with pytest.raises(DeliveryError, match="library_full_2025-08-01"):
        run_export(
            spark,
            replace(settings, destination=f"{tmp_path}/file/inbox", compress=True),
            EVENING,
        )
    archive = Archive(spark, settings.archive)
    assert [
        (report["outcome"], bool(report["error"])) for report in archive.reports()
    ] == [("failed", True)]
    assert marks(spark, settings) == {ARVEN_KEY: EVENING}

    inbox = tmp_path / "in box é"
    run_export(spark, replace(settings, destination=str(inbox)), NOW)
    first, second = archive.runs()
    assert [(report["run"], report["outcome"]) for report in archive.reports()[1:]] == [
        (first.name, "delivered"),
        (second.name, "delivered"),
    ]
    assert [entry["records"] for entry in archive.reports()[1]["datasets"]] == records(
        first
    )
    assert all(
        read_file_bytes(inbox / run.name) == read_file_bytes(run.folder)
        for run in (first, second)
    )
    assert deliver_pending(archive, ARVEN_KEY, inbox) == []
    assert deliver(first, inbox)["outcome"] == "delivered"


def test_delivery_excludes_other_scopes_in_shared_archive(spark, settings, tmp_path):
    run_export(spark, replace(settings, branches="dunek"), EVENING)
    (arven_run,) = run_export(
        spark, replace(settings, destination=f"{tmp_path}/inbox"), NOW
    )
    assert [run.entries for run in Archive(spark, tmp_path / "inbox").runs()] == [
        arven_run.entries
    ]
