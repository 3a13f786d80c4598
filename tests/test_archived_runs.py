"""Tests for loading archived runs into typed tables and erasing patrons from them. All patron data is synthetic."""

from pathlib import Path

import pytest

from shelfmetrics.operators import joins
from shelfmetrics.operators.datasets import DATASETS
from shelfmetrics.operators.org_tree import Scope
from shelfmetrics.plans.archive import Archive
from shelfmetrics.plans.erasure import erase_patrons
from shelfmetrics.plans.loading import LoadedTables
from shelfmetrics.plans.marks import RunPlan
from shelfmetrics.plans.receiving import verify_run
from shelfmetrics.session import create_local_df, run_concurrently
from shelfmetrics.sources.delimited import write_delimited
from shelfmetrics.sources.files import Folder
from shelfmetrics.sources.schemas import SchemaMismatchError
from tests.support.results import (
    read_file_bytes,
    read_part_texts,
    rows,
    total_shuffle_bytes,
)
from tests.support.tables import DEFAULT_TIMESTAMP, at

CHECKOUT_TIME = at("2025-01-02 03:04:05.000006")


@pytest.fixture
def archive(spark, tmp_path):
    return Archive(spark, tmp_path / "an archive")


@pytest.fixture
def publish(spark, archive):
    """Return a function that archives a run with the given records, preserving their order."""

    def publish_run(
        job_type: str,
        day: str,
        key: str = "library_2",
        options: dict | None = None,
        **records: list[dict],
    ):
        with archive.folder.staging() as staging_dir:

            def write_dataset(name: str):
                dataset = DATASETS[name]
                values = [
                    (n, *map(record.get, dataset.columns))
                    for n, record in enumerate(records.get(name, []))
                ]
                df = create_local_df(spark, values, f"place bigint, {dataset.schema}")
                return write_delimited(
                    df, staging_dir / name, "place", dataset.columns, **options or {}
                )[0]

            written = {
                name: future.result()
                for name, future in run_concurrently(
                    spark, write_dataset, DATASETS
                ).items()
            }
            return archive.publish(
                RunPlan(Scope(), key, DEFAULT_TIMESTAMP, at(day), job_type == "full"),
                "library",
                written,
            )

    return publish_run


def loaded_rows(loaded: LoadedTables, name: str, *columns: str) -> list[tuple]:
    return rows(
        loaded.tables[name].read().selectExpr(*columns, "right(name, 2) AS day")
    )


def test_diff_run_upserts_by_key_and_full_run_overwrites(
    spark, archive, publish, tmp_path
):
    loan = {"copyid": 1, "checkout_date": CHECKOUT_TIME, "checkout_branch": "A"}
    loaded = LoadedTables(spark, tmp_path / "tables")
    publish(
        "diff",
        "2025-09-03",
        bibs=[{"id": 2, "title": " \\N "}],
        circs=[loan | {"barcode": "new"}],
        holds=[{}],
    )
    publish("diff", "2025-09-01", bibs=[{"id": 9}])
    loans = [loan, loan, loan | {"patron_id": 5}, loan | {"patron_id": 5}]
    publish(
        "full",
        "2025-09-02",
        options={"compress": True},
        bibs=[{"id": 1}, {"id": 2}],
        circs=loans,
        holds=[{}],
    )
    (archive.folder / "library_diff_2025-09-04").create()
    assert [run.name for run in loaded.load(archive)] == [
        "library_full_2025-09-02",
        "library_diff_2025-09-03",
    ]
    assert loaded_rows(loaded, "bibs", "id", "title") == [
        (1, None, "02"),
        (2, " \\N ", "03"),
    ]
    expected = [
        (None, "new", CHECKOUT_TIME, "03"),
        (5, None, CHECKOUT_TIME, "02"),
        (5, None, CHECKOUT_TIME, "02"),
    ]
    assert (
        loaded_rows(loaded, "circs", "patron_id", "barcode", "checkout_date")
        == expected
    )
    assert loaded_rows(loaded, "holds") == [("02",), ("03",)]

    before = read_file_bytes(tmp_path / "tables")
    assert loaded.load(archive) == [] and read_file_bytes(tmp_path / "tables") == before

    publish("full", "2025-09-05", items=[{"copyid": 3}])
    publish("diff", "2025-09-05", items=[{"copyid": 3}])
    publish("full", "2025-09-06", key="another scope")
    loaded.load(archive)
    assert rows(loaded.lines()) == [
        ("items", "library_diff_items_2025-09-05", "3" + "\t" * 17)
    ]
    with pytest.raises(SchemaMismatchError, match="only one of the scopes"):
        LoadedTables(spark, tmp_path / "other tables").load(archive)


def test_corrupt_run_is_rejected_and_interrupted_load_resumes(
    spark, archive, publish, tmp_path, monkeypatch
):
    loaded = LoadedTables(spark, tmp_path / "tables")
    diff_run = publish(
        "diff", "2025-09-02", bibs=[{"id": 1}], holds=[{"bibid": 1}, {"bibid": 1}]
    )
    with pytest.raises(SchemaMismatchError, match="full run is needed"):
        loaded.load(archive)
    publish("full", "2025-09-01", bibs=[{"id": 1}])
    (part_file,) = Path(str(diff_run.files("holds"))).iterdir()
    original = part_file.read_text()
    # Deliberately corrupt the file: a wrong header, a missing line and an unparseable number.
    for corrupted in (
        original.replace("branch", "unit"),
        original.removesuffix("1\t\t\t\n"),
        original.replace("1\t", "x\t", 1),
    ):
        part_file.write_text(corrupted)
        with pytest.raises(SchemaMismatchError, match=diff_run.entry("holds").name):
            loaded.load(archive)
    part_file.write_text(original)
    assert rows(loaded.lines(), "name") == [("library_full_bibs_2025-09-01",)]

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(loaded.tables["bibs"], "upsert", lambda *_: 1 / 0)
        loaded.load(archive)
    assert loaded_rows(loaded, "bibs") == [("01",)]
    loaded.load(archive)
    assert (loaded_rows(loaded, "bibs"), loaded_rows(loaded, "holds")) == (
        [("02",)],
        [("02",), ("02",)],
    )


def make_patron_datasets(erased_ids: set[int]) -> dict[str, list[dict]]:
    counts = dict.fromkeys(
        ["patron_circ_ytd", "patron_prev_year_circ_count", "patron_circ_count"], 3
    )
    patron = {"patron_branch": "A", "patron_status": "active", **counts}
    loan = {
        "copyid": 3,
        "barcode": "3\t\n3",
        "bibid": 3,
        "checkout_date": CHECKOUT_TIME,
        "checkout_branch": "A",
    }
    borrower_ids = [3, None, 33, -4, 1, 2, 2, 2, 5, 5, 5, 3]
    return {
        "bibs": [{"id": 3}],
        "patrons": [
            patron | {"patronid": n, "street1": f"Flat {n}\r\n3"}
            for n in range(-4, 34)
            if n not in erased_ids
        ],
        "circs": [
            loan
            | {
                "patron_id": None if patron_id in erased_ids else patron_id,
                "due_date": CHECKOUT_TIME if n % 2 else None,
            }
            for n, patron_id in enumerate(borrower_ids)
        ],
    }


def read_dataset_text(run, dataset: str) -> str:
    header = run.entry(dataset).header + "\n"
    assert all(text.startswith(header) for text in read_part_texts(run.files(dataset)))
    return "".join(
        text.removeprefix(header) for text in read_part_texts(run.files(dataset))
    )


@pytest.mark.parametrize(
    "options",
    [{"compress": True}, {"keep_breaks": True}],
    ids=["compressed", "literal"],
)
def test_erased_run_matches_run_written_without_the_patrons(
    spark, archive, publish, configure, options
):
    options = options | {"records_per_file": 4}
    publish("full", "2025-09-01", options=options, **make_patron_datasets(set()))
    expected = publish(
        "diff", "2025-09-02", options=options, **make_patron_datasets({3, -4})
    )
    configure({"spark.sql.files.maxPartitionBytes": "300"})
    before = read_file_bytes(archive.folder)
    patron_ids_df = create_local_df(spark, zip([3, 3, -4, 77, None]), "id bigint")
    counts = erase_patrons(archive, patron_ids_df)
    run = archive.runs()[0]
    after = read_file_bytes(archive.folder)
    assert counts == archive.reports()[0]["runs"]
    assert counts == {
        run.name: {"patrons": 2, "circs": 3},
        expected.name: {"patrons": 0, "circs": 0},
    }
    for name in DATASETS:
        assert (read_dataset_text(run, name), run.entry(name).records) == (
            read_dataset_text(expected, name),
            expected.entry(name).records,
        )
    assert rows(verify_run(run), "sound") == [(True,)] * 5
    assert [path.partition("/")[0] for path in after.keys() ^ before.keys()] == [
        "reports"
    ]
    assert len([path for path in before if before[path] != after[path]]) <= 2 + 3 + len(
        ["manifest"]
    )
    assert not list(Path(str(archive.folder)).glob("_*"))


def make_large_patron_datasets(erased_ids: set[int]) -> dict[str, list[dict]]:
    """Build large patron and loan datasets that include duplicate rows and loans with a null patron ID."""
    (patron, *_), (loan, *_) = (
        make_patron_datasets(set())["patrons"],
        make_patron_datasets(set())["circs"],
    )
    ids = [n // 2 for n in range(4000)]
    return {
        "patrons": [patron | {"patronid": n} for n in ids if n not in erased_ids],
        "circs": [
            loan
            | {"copyid": n, "patron_id": None if n in erased_ids or n % 5 == 0 else n}
            for n in ids
        ],
    }


@pytest.mark.parametrize(
    ("options", "few_patrons"),
    [
        ({"compress": True}, True),
        ({"compress": True}, False),
        ({}, True),
        ({"compress": True, "keep_breaks": True}, True),
    ],
    ids=["compressed", "many patrons", "plain", "compressed literal"],
)
def test_erasure_preserves_row_order_in_large_files(
    spark, archive, publish, configure, monkeypatch, options, few_patrons
):
    erased_ids = set(range(0, 2000, 97))
    run = publish(
        "full",
        "2025-09-01",
        options=options | {"records_per_file": 2000},
        **make_large_patron_datasets(set()),
    )
    expected = publish(
        "diff", "2025-09-02", options=options, **make_large_patron_datasets(erased_ids)
    )
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "16k",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    if not few_patrons:
        monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    erase_patrons(archive, create_local_df(spark, zip(erased_ids), "id bigint"))
    for name in ("patrons", "circs"):
        assert read_dataset_text(run, name) == read_dataset_text(expected, name)


def test_erasure_rewrites_compressed_files_without_shuffling_rows(
    spark, archive, publish
):
    run = publish(
        "full",
        "2025-09-01",
        options={"compress": True},
        **make_large_patron_datasets(set()),
    )
    before = total_shuffle_bytes(spark)
    assert erase_patrons(archive, spark.range(1, 2)) == {
        run.name: {"patrons": 2, "circs": 2}
    }
    assert total_shuffle_bytes(spark) - before < 4000


def test_interrupted_erasure_preserves_other_rows_and_is_idempotent(
    spark, archive, publish, monkeypatch
):
    run = publish("full", "2025-09-01", **make_patron_datasets(set()))
    original_move_to = Folder.move_to
    original_circs = read_dataset_text(run, "circs")
    all_patron_ids_df = spark.range(-4, 34)

    def fail_on_circs_move(self, target, overwrite=False):
        if "_circs_" in str(target):
            raise ConnectionError("stopped")
        original_move_to(self, target, overwrite)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Folder, "move_to", fail_on_circs_move)
        erase_patrons(archive, all_patron_ids_df)
    assert (
        read_dataset_text(run, "circs") == original_circs
        and read_dataset_text(run, "patrons") == ""
    )
    erase_patrons(archive, all_patron_ids_df)
    assert [
        line.split("\t")[5] for line in read_dataset_text(run, "circs").splitlines()
    ] == [""] * 12
    assert rows(verify_run(archive.run(run.name)), "sound") == [(True,)] * 5
    after_erasure = read_file_bytes(archive.folder)
    erase_patrons(archive, all_patron_ids_df)
    assert read_file_bytes(archive.folder) == after_erasure
