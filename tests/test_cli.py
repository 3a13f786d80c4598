"""Tests for the command-line interface and its settings files."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from shelfmetrics import cli
from shelfmetrics.plans.loading import LoadedTables
from shelfmetrics.plans.settings import SettingsError, read_settings
from tests.support.results import rows
from tests.support.tables import DEFAULTS, build_arrow_table, at, write_tables

COMMON_CONFIG = 'archive = "a"\nstate = "s"\nbranches = "arven"\n'


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


@pytest.fixture
def settings_file(tmp_path):
    def write_settings(text):
        (tmp_path / "settings.toml").write_text(text)
        return str(tmp_path / "settings.toml")

    return write_settings


def test_example_settings_are_valid():
    assert read_settings(
        str(Path(__file__).parents[1] / "settings.example.toml")
    ).compress


@pytest.mark.parametrize(
    ("text", "complaint"),
    [
        (COMMON_CONFIG, "source is missing"),
        (COMMON_CONFIG + 'source = "t"\ncompres = true', "unknown settings: compres"),
        (COMMON_CONFIG + 'source = "t"\nfull = "no"', "full must be a bool"),
        (COMMON_CONFIG + 'source = "t"\nprefix = "../x"', "prefix must start"),
        (
            COMMON_CONFIG + 'source = "t"\nevery_system = true',
            "either branches or every_system",
        ),
        (COMMON_CONFIG + '[source]\nurl = "u"\nreaders = 0', "at least 1"),
        (
            COMMON_CONFIG
            + '[source]\nurl = "u"\npassword_variable = "NO_SUCH_VARIABLE"',
            "NO_SUCH_VARIABLE is not set",
        ),
        (
            COMMON_CONFIG + 'source = "t"\ntime_zone = "Nowhere/Land"',
            "time_zone 'Nowhere/Land' is unknown",
        ),
        ("not toml", "cannot read"),
    ],
)
def test_invalid_settings_report_descriptive_error(
    settings_file, capsys, text, complaint
):
    with pytest.raises(SettingsError, match=complaint):
        read_settings(settings_file(text))
    assert cli.main(["export", settings_file(text)]) == 2
    assert complaint in capsys.readouterr().err


def test_password_is_read_from_environment(settings_file, monkeypatch):
    # Dummy password, used only in this test.
    monkeypatch.setenv("TEST_PASSWORD", "made-up-secret")
    settings = read_settings(
        settings_file(
            COMMON_CONFIG + '[source]\nurl = "u"\npassword_variable = "TEST_PASSWORD"'
        )
    )
    assert settings.source.properties == {"password": "made-up-secret"}
    assert "made-up-secret" not in repr(settings)


def test_export_then_deliver_then_verify(settings_file, awkward, tmp_path):
    config_text = f'source = "{awkward}"\narchive = "{tmp_path}/a"\nstate = "{tmp_path}/s"\nbranches = "arven"\n'
    assert (
        cli.main(
            ["export", settings_file(config_text), "--full", "--as-of", "2025-09-01"]
        )
        == 0
    )
    assert cli.main(["deliver", settings_file(config_text)]) == 2
    assert (
        cli.main(
            [
                "deliver",
                settings_file(config_text + f'destination = "{tmp_path}/inbox"'),
            ]
        )
        == 0
    )
    delivery_dir = tmp_path / "inbox" / "library_full_2025-09-01"
    assert cli.main(["verify", str(delivery_dir)]) == 0

    # Deliberately corrupt the file: first a missing record, then an extra tab.
    (part_file,) = delivery_dir.glob("*_circs_*/part-*")
    lines = part_file.read_bytes().splitlines(keepends=True)
    for corrupted in (lines[:-1], [*lines[:-1], b"\t" + lines[-1]]):
        part_file.write_bytes(b"".join(corrupted))
        assert cli.main(["verify", str(delivery_dir)]) == 1


def test_dry_run_reports_export_counts_without_writing_files(
    settings_file, awkward, tmp_path, capsys
):
    config_text = f'source = "{awkward}"\narchive = "{tmp_path}/a"\nstate = "{tmp_path}/s"\nevery_system = true\n'

    def export_and_get_counts(*options):
        assert (
            cli.main(
                [
                    "export",
                    settings_file(config_text),
                    "--as-of",
                    "2025-09-01",
                    *options,
                ]
            )
            == 0
        )
        return sorted(
            line.rpartition("\t")[2] for line in capsys.readouterr().out.splitlines()
        )

    dry_run_counts = export_and_get_counts("--dry-run")
    assert [path.name for path in tmp_path.iterdir()] == ["settings.toml"]
    assert len(dry_run_counts) == 20 and export_and_get_counts() == dry_run_counts


def test_query_writes_parquet_output(spark, awkward, tmp_path):
    assert (
        cli.main(["query", "patron_status", awkward, "--output", f"{tmp_path}/out"])
        == 0
    )
    assert len(rows(spark.read.parquet(f"{tmp_path}/out"))) == 60


def test_query_writes_to_given_quarantine_path(awkward, tmp_path):
    assert (
        cli.main(
            [
                "query",
                "catalog_record_check",
                awkward,
                "--quarantine",
                f"{tmp_path}/set-aside",
            ]
        )
        == 0
    )
    assert list(tmp_path.glob("set-aside/snapshots/*/part-*"))
    assert (
        cli.main(
            ["query", "patron_status", awkward, "--quarantine", f"{tmp_path}/unused"]
        )
        == 2
    )


def test_sql_command_can_call_registered_functions(
    spark, settings_file, awkward, tmp_path
):
    config_text = f'source = "{awkward}"\narchive = "a"\nstate = "{tmp_path}/s"\nbranches = "arven"\n'
    statement = (
        "SELECT patronid, normalize_text('Ærø') AS island FROM patrons_by_id(array(7))"
    )
    assert (
        cli.main(
            [
                "sql",
                settings_file(config_text),
                statement,
                "--output",
                f"{tmp_path}/out",
            ]
        )
        == 0
    )
    assert rows(spark.read.parquet(f"{tmp_path}/out")) == [(7, "aero")]


def test_land_then_lookup(spark, settings_file, tmp_path):
    source = write_tables(
        tmp_path / "source", bib_record=[{"id": 1, "title": "Nana"}, {"id": 2}]
    )
    assert (
        cli.main(["land", settings_file(COMMON_CONFIG + f'source = "{source}"')]) == 2
    )
    settings_path = settings_file(
        COMMON_CONFIG + f'source = "{source}"\nwarehouse = "{tmp_path}/warehouse"'
    )
    assert cli.main(["export", settings_path]) == 2
    assert (
        cli.main(["land", settings_path, "--layouts", "bib_record", "bib_field"]) == 0
    )
    assert (
        cli.main(
            ["lookup", settings_path, "bibs", "1", "3", "--output", f"{tmp_path}/out"]
        )
        == 0
    )
    assert rows(spark.read.parquet(f"{tmp_path}/out"), "requested_id", "title") == [
        (1, "Nana"),
        (3, None),
    ]
    assert cli.main(["lookup", settings_path, "patrons", "1"]) == 1


def test_follow_then_export_then_erase_then_load(spark, settings_file, tmp_path):
    source = write_tables(
        tmp_path / "source",
        bib_volume=[{"id": 1, "record": 1}],
        item_copy=[{"id": 1, "call_number": 1}],
        circulation=[{"id": 1, "usr": 1}],
        patron=[{"id": 1}, {"id": 2}],
    )
    path_settings = (
        f'{name} = "{tmp_path}/{name}"\n'
        for name in ("archive", "state", "mirror", "usage")
    )
    settings_path = settings_file(
        f'source = "{source}"\nevery_system = true\n{"".join(path_settings)}'
    )
    (tmp_path / "feed").mkdir()

    def ingest_change(change_id: int, table: str, **row: object) -> None:
        base_change = {
            "change_id": change_id,
            "changed_at": at("2025-09-02"),
            "table_name": table,
            **DEFAULTS[table],
        }
        pq.write_table(
            build_arrow_table("source_change", [base_change | row]),
            tmp_path / "feed" / f"{change_id}.parquet",
        )
        assert cli.main(["follow", settings_path, f"{tmp_path}/feed"]) == 0

    assert cli.main(["export", settings_path]) == 1
    ingest_change(1, "circulation", circ_id=2, usr=2)
    assert cli.main(["export", settings_path, "--as-of", "2025-09-03"]) == 0
    ingest_change(2, "patron", patron_id=1, deleted=True)
    assert cli.main(["erase", settings_path]) == 0
    assert cli.main(["load", f"{tmp_path}/archive/system_2", f"{tmp_path}/loaded"]) == 0
    loaded_tables = LoadedTables(spark, tmp_path / "loaded").tables
    assert rows(loaded_tables["patrons"].read(), "patronid", "patron_circ_count") == [
        (2, 1)
    ]
    assert rows(loaded_tables["circs"].read(), "patron_id") == [(None,), (2,)]
    assert rows(loaded_tables["items"].read(), "circ_count") == [(2,)]
