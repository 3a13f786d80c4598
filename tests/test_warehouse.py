"""Tests that a warehouse landing returns the same rows as its source with fewer files, row groups and shuffles."""

from pathlib import Path

import pytest
from pyspark.sql.functions import broadcast, raise_error

from shelfmetrics.operators.changes import Selection
from shelfmetrics.operators.datasets import CIRCS, DATASETS, ITEMS, PATRONS
from shelfmetrics.operators.usage import with_item_usage, with_patron_usage
from shelfmetrics.plans.point_lookups import (
    LOOKUP_PATHS,
    lookup_by_ids,
    fetch_source_rows,
)
from shelfmetrics.queries.defaults import AS_OF, DIFF_RUN, FULL_RUN, SCOPE
from shelfmetrics.queries.statements import statement
from shelfmetrics.session import create_local_df
from shelfmetrics.sources.schemas import SOURCE_SCHEMAS, SchemaMismatchError
from shelfmetrics.sources.tables import open_tables
from shelfmetrics.sources.warehouse import Warehouse
from tests.support.results import assert_matches_sql, find_file_scans, rows, run_sql
from tests.support.tables import at


@pytest.fixture(scope="module")
def source(spark, awkward):
    return open_tables(spark, awkward)


@pytest.fixture(scope="module")
def landing(spark, source, tmp_path_factory):
    return Warehouse(
        spark, tmp_path_factory.mktemp("landed") / "the library's warehouse"
    ).land(source, buckets=4)


@pytest.fixture(scope="module")
def tables(landing, source):
    return landing.over(source)


def test_landed_tables_match_source(tables, awkward):
    for name in SOURCE_SCHEMAS:
        assert sorted(rows(tables[name]), key=repr) == sorted(
            rows(run_sql(awkward, f"FROM {name}")), key=repr
        )


@pytest.mark.parametrize("name", DATASETS)
def test_datasets_match_reference_sql(tables, awkward, name):
    assert_matches_sql(
        DATASETS[name].extract(tables, FULL_RUN), awkward, statement(f"extract_{name}")
    )


@pytest.mark.parametrize(
    ("selection", "first_month"), [(DIFF_RUN, 202508), (FULL_RUN, 202209)]
)
def test_cutoff_prunes_earlier_month_partitions(
    tables, source, landing, selection, first_month
):
    df = CIRCS.extract(tables, selection)
    ((scan, _),) = find_file_scans(df, "/circulation")
    assert f">= {first_month})" in scan.metadata().apply("PartitionFilters")
    expected_months = [month for month in landing.months if int(month) >= first_month]
    assert (
        scan.selectedPartitions().partitionCount()
        == len(expected_months)
        < len(landing.months)
    )
    assert rows(df) == rows(CIRCS.extract(source, selection))


@pytest.mark.parametrize(
    "job",
    [
        lambda tables: with_item_usage(
            tables.item_copy.selectExpr("id AS copyid"), tables, AS_OF
        ),
        lambda tables: with_patron_usage(
            tables.patron.selectExpr("id AS patronid"), tables, AS_OF
        ),
        lambda tables: CIRCS.everything(tables, AS_OF),
        lambda tables: CIRCS.extract(tables, Selection.of(SCOPE, AS_OF)),
    ],
    ids=["item usage", "patron usage", "all loans", "first run"],
)
def test_no_exchange_above_bucketed_loan_scan(tables, source, configure, job):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "11",
        }
    )
    df = job(tables.replace(org_unit=broadcast(tables.org_unit)))
    (ancestors,) = (
        ancestors
        for scan, ancestors in find_file_scans(df, "/loans_by_")
        if scan.bucketedScan()
    )
    assert not [
        node for node in ancestors if "Exchange" in node
    ] and not find_file_scans(df, "/circulation")
    assert rows(df) == rows(job(source))


@pytest.mark.parametrize("dataset", [ITEMS, PATRONS], ids=["items", "patrons"])
def test_incremental_extract_aggregates_bucketed_loans_without_shuffle(tables, dataset):
    scans = find_file_scans(dataset.extract(tables, DIFF_RUN), "/loans_by_")
    (ancestors,) = (ancestors for scan, ancestors in scans if scan.bucketedScan())
    agg_index = ancestors.index("HashAggregate")
    assert (
        ancestors[agg_index + 1] == "HashAggregate"
        and "ShuffleExchange" not in ancestors[:agg_index]
    )


def test_hot_keys_are_excluded_from_buckets(tables):
    for key, loans in tables.shortcuts.by_key.items():
        assert 7 in loans.crowded_keys and loans.ordinary.where(f"{key} = 7").isEmpty()


@pytest.mark.parametrize("name", DATASETS)
def test_point_lookup_matches_source(spark, landing, source, name):
    ids = [7, 7, -1, 2**40 + 1, 99_999, None, *range(8, 30)]
    ids_df = create_local_df(spark, zip(ids), "requested_id bigint")
    expected_df = DATASETS[name].by_ids(source, ids_df, "requested_id", AS_OF)
    assert rows(lookup_by_ids(landing, source, DATASETS[name], ids, AS_OF)) == rows(
        expected_df
    )


def test_small_lookup_skips_most_row_groups(spark, data_dir, tmp_path):
    source = open_tables(spark, str(data_dir / "sf0.1"))
    landing = Warehouse(spark, tmp_path, rows_per_group=100).land(
        source, LOOKUP_PATHS["patrons"], buckets=2
    )
    patron_ids = [key for (key,) in rows(source.patron.select("id"))]
    # Above ten values, row group statistics are only checked against the list's min and max, so the second is split.
    for ids in (patron_ids[11::800], patron_ids[11::400]):
        for table, df in fetch_source_rows(landing, PATRONS, ids).items():
            assert len(df.collect()) > 0
            rows_read = sum(
                scan.metrics().apply("numOutputRows").value()
                for scan, _ in find_file_scans(df, "/")
            )
            assert rows_read <= 1.5 * len(ids) * 100 < source[table].count() / 2


def test_large_lookup_reads_only_matching_row_groups(spark, make_tables, tmp_path):
    source = make_tables(bib_volume=[{"id": n} for n in range(40_000)])
    landing = Warehouse(spark, tmp_path / "warehouse", rows_per_group=100).land(
        source, ["bib_volume"]
    )
    ids = [*range(5000, 5500), *range(35_000, 35_500)]
    df = landing.having("bib_volume", ids)
    assert sorted(row.id for row in df.collect()) == ids
    ((scan, _),) = find_file_scans(df, "/")
    assert scan.metrics().apply("numOutputRows").value() <= len(ids) + 4 * 100


def test_only_changed_month_partitions_are_rewritten(spark, make_tables, tmp_path):
    starts = ["2025-06-30 23:59:59", "2025-07-01", "2025-08-05", "2024-01-01"]
    loans = [
        {"id": n, "usr": 1, "xact_start": start and at(start)}
        for n, start in enumerate([None, *starts])
    ]
    warehouse = Warehouse(spark, tmp_path / "warehouse")
    first = warehouse.land(make_tables(circulation=loans), ["circulation", "patron"])
    updated = make_tables(
        circulation=[
            *loans[:3],
            loans[3] | {"usr": None},
            {"id": 9, "xact_start": AS_OF},
        ]
    )
    second = warehouse.land(updated, ["circulation"])
    landing_by_month = {
        int(month): int(metadata["landing"])
        for month, metadata in second.months.items()
    }
    assert landing_by_month == {0: 1, 202506: 1, 202507: 1, 202508: 2, 202509: 2}
    assert (
        rows(second.read("circulation"))
        == rows(updated.circulation)
        != rows(first.read("circulation"))
    )
    superseded = [Path(folder).name for folder in warehouse.superseded_folders()]
    assert superseded == ["patron", "start_month=202401", "start_month=202508"]
    with pytest.raises(SchemaMismatchError, match="patron is not among"):
        second.read("patron")


def test_failed_landing_preserves_previous_landing_even_if_empty(
    spark, make_tables, tmp_path
):
    warehouse = Warehouse(spark, tmp_path / "warehouse")
    empty = make_tables()
    warehouse.land(empty, ["circulation", "item_copy", "loans_by_item"])
    broken = empty.replace(
        org_unit=empty.org_unit.withColumn(
            "shortname", raise_error("disk failed").cast("string")
        )
    )
    with pytest.raises(Exception, match="disk failed"):
        warehouse.land(broken, ["patron", "org_unit"])
    assert [path.name for path in (tmp_path / "warehouse").iterdir()] == ["000001"]
    tables = warehouse.latest().over(empty)
    assert (
        CIRCS.extract(tables, DIFF_RUN).isEmpty()
        and CIRCS.everything(tables, AS_OF).isEmpty()
    )
