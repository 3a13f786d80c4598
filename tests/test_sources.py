"""Tests for reading source tables from Parquet and over JDBC."""

import uuid
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from shelfmetrics.operators import holds
from shelfmetrics.sources.database import Database
from shelfmetrics.sources.schemas import SOURCE_SCHEMAS, SchemaMismatchError
from shelfmetrics.sources.tables import open_tables, read_table
from tests.support.results import rows
from tests.support.tables import at


@pytest.fixture(params=["file", "folder"])
def store(request, tmp_path):
    """Return a function that writes a table as a single Parquet file or a directory of part files."""

    def write(table, **columns):
        path = tmp_path / f"{table}.parquet"
        if request.param == "folder":
            path.mkdir()
            path /= "part-0.parquet"
        pq.write_table(pa.table(columns), path)
        return str(tmp_path)

    return write


def test_schema_mismatch_error_names_table_and_column(spark, store):
    source_dir = store("org_unit", id=["1"], shortname=["A"])
    with pytest.raises(
        SchemaMismatchError,
        match="org_unit.id is string, not bigint; org_unit.parent_ou is missing",
    ):
        read_table(spark, source_dir, "org_unit")


def test_compatible_types_are_widened_and_extra_columns_ignored(spark, store):
    source_dir = store(
        "patron_activity",
        note=["x"],
        event_time=[datetime(2025, 1, 1)],
        USR=pa.array([7], pa.int32()),
    )
    df = read_table(spark, source_dir, "patron_activity")
    assert df.dtypes == [("usr", "bigint"), ("event_time", "timestamp")]
    assert rows(df) == [(7, at("2025-01-01"))]


def test_partitioned_table_has_only_declared_columns(spark, make_tables, tmp_path):
    loans_df = make_tables(
        circulation=[{"id": 1, "circ_lib": 10}, {"id": 2, "circ_lib": 11}]
    ).circulation
    loans_df.withColumn("day", lit(1)).write.partitionBy("day", "circ_lib").parquet(
        f"{tmp_path}/circulation.parquet"
    )
    partitioned_df = read_table(spark, str(tmp_path), "circulation")
    assert partitioned_df.dtypes == loans_df.dtypes and rows(partitioned_df) == rows(
        loans_df
    )


def create_embedded_database(**tables):
    """Create a process-local, in-memory Derby database with the given tables and return its JDBC URL."""
    url = f"jdbc:derby:memory:{uuid.uuid4().hex}"
    for name, df in tables.items():
        df.write.jdbc(f"{url};create=true", name)
    return url


@pytest.fixture
def loans(make_tables):
    ids = [-5, *range(400), *range(2**40, 2**40 + 90), 2**62]
    start_times = [None, at("2025-08-01 15:00"), at("2025-08-01 15:00:00.000001")]
    return make_tables(
        circulation=[{"id": n, "xact_start": start_times[n % 3]} for n in ids]
    ).circulation


@pytest.mark.parametrize(("readers", "page_size"), [(1, 500), (3, 1), (7, 50)])
def test_incremental_load_writes_changed_rows_exactly_once(
    spark, loans, tmp_path, readers, page_size
):
    url = create_embedded_database(lent=loans)
    watermark = at("2025-08-01 15:00")
    source = Database(
        url, relations={"circulation": "lent"}, readers=readers, page_size=page_size
    )
    landed_df = source.land(
        spark, "circulation", tmp_path / "landing", changed=("xact_start", watermark)
    )
    assert rows(landed_df) == [
        row for row in rows(loans) if row[4] and row[4] > watermark
    ]
    assert rows(open_tables(spark, str(tmp_path / "landing")).circulation) == rows(
        landed_df
    )


def test_jdbc_partitions_are_balanced_with_sparse_ids(spark, loans):
    df = Database(create_embedded_database(circulation=loans), readers=4).read(
        spark, "circulation"
    )
    partition_sizes = [
        count for _, count in rows(df.groupBy(spark_partition_id()).count())
    ]
    assert (
        len(partition_sizes) == 4
        and sum(partition_sizes) == 492
        and max(partition_sizes) <= 1.5 * 123
    )


@pytest.mark.parametrize("hot", [7, None])
def test_jdbc_partitions_are_balanced_with_skewed_key(spark, make_tables, hot):
    events = [
        (hot if n % 3 else n, at("2025-01-01") + timedelta(seconds=7 * n))
        for n in range(600)
    ]
    activity_df = make_tables(
        patron_activity=[*events, (hot, None), (hot, None)]
    ).patron_activity
    df = Database(
        create_embedded_database(patron_activity=activity_df), readers=4
    ).read(spark, "patron_activity")
    partition_sizes = [
        count for _, count in rows(df.groupBy(spark_partition_id()).count())
    ]
    assert rows(df) == rows(activity_df) and max(partition_sizes) <= 1.3 * 150


def test_jdbc_partitions_are_balanced_with_single_key_value(spark, make_tables):
    fields_df = make_tables(
        bib_field=[(-3, "505", None, "x" * n) for n in range(200)]
    ).bib_field
    df = Database(create_embedded_database(bib_field=fields_df), readers=4).read(
        spark, "bib_field"
    )
    partition_sizes = [
        count for _, count in rows(df.groupBy(spark_partition_id()).count())
    ]
    assert rows(df) == rows(fields_df) and partition_sizes == [50] * 4


def test_jdbc_read_includes_rows_with_null_keys(spark, make_tables):
    activity_df = make_tables(
        patron_activity=[(n or None, at("2025-01-01")) for n in range(20)]
    ).patron_activity
    source = Database(create_embedded_database(patron_activity=activity_df), readers=3)
    assert rows(source.read(spark, "patron_activity")) == rows(activity_df)
    assert (
        rows(source.read(spark, "patron_activity", ("event_time", at("2030-01-01"))))
        == []
    )


def test_normalized_database_is_denormalized_into_source_tables(spark, awkward):
    tables = open_tables(spark, awkward)
    bibs_df = tables.bib_record
    items_df = tables.item_copy
    works_df = tables.metarecord_map

    def select_labels(kind, column):
        return tables.code_label.where(col("kind") == kind).selectExpr(
            "id", f"label AS {column}"
        )

    denormalized_tables = {"bib_record", "item_copy", "metarecord_map", "code_label"}
    url = create_embedded_database(
        **{name: tables[name] for name in SOURCE_SCHEMAS.keys() - denormalized_tables},
        bib=bibs_df.select("id", "marc", "edit_date"),
        bib_summary=bibs_df.selectExpr(
            "id", "title", "author", "to_json(summary_isbn) AS isbn"
        ),
        bib_attr=bibs_df.selectExpr(
            "id", "to_json(attrs, map('ignoreNullFields', 'false')) AS attrs"
        ).dropna(),
        item=items_df.drop("part_id"),
        item_part=tables.item_part_map,
        metarecord=works_df.selectExpr("metarecord AS id", "master_record").distinct(),
        metarecord_source=works_df.drop("master_record"),
        item_status=select_labels("status", "name"),
        item_location=select_labels("location", "name"),
        volume_prefix=select_labels("prefix", "label"),
        volume_suffix=select_labels("suffix", "label"),
    )
    actual = Database(url, normalized=True, readers=1).tables(spark)
    expected = tables.replace(
        item_copy=items_df.withColumn("part_id", lit(None).cast("long"))
    )
    assert actual.several_parts
    for name in [*SOURCE_SCHEMAS, "item_part_map"]:
        assert actual[name].dtypes == expected[name].dtypes and rows(
            actual[name]
        ) == rows(expected[name])


def test_part_holds_on_multipart_items_are_resolved_and_counted(make_tables):
    tables = make_tables(
        bib_volume=[{"id": 1, "record": 8}, {"id": 2, "record": 9}],
        item_copy=[
            {"id": 1, "call_number": 1},
            {"id": 2, "call_number": 2, "part_id": 3},
        ],
        item_part_map=[(1, 1), (2, 1), (2, 1), (2, 2)],
        hold_request=[{"id": n, "hold_type": "P", "target": n} for n in (1, 2, 3)],
    )
    tables.several_parts = True
    result_df = holds.with_demand(tables, tables.hold_request, at("2025-01-01"))
    assert rows(result_df, "id", "bibid", "current_request_count") == [
        (1, 8, 2),
        (2, 8, 2),
        (3, None, 0),
    ]
    assert rows(
        holds.compute_hold_demand(tables, at("2025-01-01")), "bibid", "part_holds"
    ) == [(8, 2), (9, 1)]


def test_jdbc_password_is_not_exposed_in_repr_or_query_plan(spark, loans):
    # Dummy password, used only in this test.
    source = Database(
        create_embedded_database(circulation=loans), {"password": "made-up-secret"}
    )
    plan = source.read(spark, "circulation")._jdf.queryExecution().toString()
    assert "made-up-secret" not in repr(source) + plan
