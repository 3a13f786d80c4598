"""Tests for the SQL views and functions exposed to analysts."""

import json
import re

import pytest
from pyspark.sql.functions import count_distinct

from shelfmetrics.functions.text import normalized
from shelfmetrics.operators.datasets import DATASETS
from shelfmetrics.plans import sql_definitions
from shelfmetrics.plans.sql_lookups import CATALOG_FUNCTIONS
from shelfmetrics.queries.datasets import ITEMS_ON_HOLD_SQL, sql_stored_definitions
from shelfmetrics.queries.defaults import AS_OF, FULL_RUN
from shelfmetrics.queries.statements import statement
from shelfmetrics.sources.tables import SourceTables, open_tables
from tests.support.results import assert_matches_sql, rows, run_sql, total_shuffle_bytes
from tests.support.tables import at, write_tables


@pytest.fixture(scope="module")
def tables(spark, awkward):
    source_tables = open_tables(spark, awkward)
    sql_definitions.install_definitions(source_tables, AS_OF)
    sql_definitions.install_definitions(source_tables, AS_OF)
    return source_tables


def test_text_functions(spark, tables):
    df = spark.sql(
        "SELECT normalize_text('Éditions Nord,') a, render_list(array('12X (pbk.)', 'Ø')) b"
    )
    assert rows(df) == [("editions nord", '["12x pbk","o"]')]


def test_catalog_functions(spark, awkward, tables):
    calls = ", ".join(
        f"{name}(id) AS {column}" for name, column in CATALOG_FUNCTIONS.items()
    )
    df = spark.sql(f"SELECT id, {calls} FROM bib_record")
    assert rows(df) == rows(
        run_sql(awkward, statement("bib_descriptions")), *df.columns
    )
    assert rows(spark.sql("SELECT bib_isbn(123456789)")) == [(None,)]


def test_hold_demand_view(spark, awkward, tables):
    df = spark.table("hold_demand").drop("oldest_request")
    assert_matches_sql(df, awkward, statement("hold_demand_by_system"))


@pytest.mark.parametrize("name", DATASETS)
def test_view_matches_dataset(spark, tables, name):
    view_df = spark.table(name)
    dataset_df = DATASETS[name].everything(tables, AS_OF)
    assert view_df.dtypes == dataset_df.dtypes and rows(view_df) == rows(dataset_df)


def test_org_systems_view_matches_org_tree(spark, tables):
    assert rows(spark.table("org_systems")) == rows(tables.tree.units())


@pytest.mark.parametrize("name", DATASETS)
def test_table_functions_return_one_row_per_requested_id(spark, tables, name):
    first = rows(DATASETS[name].extract(tables, FULL_RUN))[0]
    df = spark.sql(
        f"SELECT * FROM {name}_by_id(array({first[0]}L, {first[0]}L, {2**50}))"
    )
    assert rows(df) == [
        (first[0], *first),
        (first[0], *first),
        (2**50, *[None] * len(first)),
    ]


@pytest.mark.parametrize("name", DATASETS)
def test_lateral_lookup_on_id_column_matches_dataset(spark, tables, name):
    expected = spark.table(name).toArrow()
    spark.createDataFrame(expected.select([DATASETS[name].key])).toDF(
        "wanted"
    ).createOrReplaceTempView("asked")
    df = spark.sql(
        f"SELECT d.* EXCEPT (requested_id) FROM asked, LATERAL {name}_by_id(array(wanted)) d"
    )
    assert rows(df) == rows(expected)


def test_text_functions_work_in_aggregates_and_joins(spark, tables):
    titles = rows(
        spark.sql(
            "SELECT normalize_text(title) FROM bib_record WHERE title IS NOT NULL"
        )
    )
    agg_sql = "SELECT count(DISTINCT normalize_text(title)) AS n, max(render_list(summary_isbn)) FROM bib_record"
    python_api_df = tables.bib_record.agg(
        count_distinct(normalized("title")).alias("n")
    )
    assert rows(spark.sql(agg_sql), "n") == rows(python_api_df) == [(len(set(titles)),)]
    join_condition = "normalize_text(a.title) = normalize_text(b.title)"
    pairs_df = spark.sql(
        f"SELECT 1 FROM bib_record a JOIN bib_record b ON {join_condition}"
    )
    assert pairs_df.count() == sum(map(titles.count, titles))


def get_optimized_plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_scalar_lookup_pushes_id_filter_down_to_every_catalog_scan(spark, tables):
    leaves = (
        spark.sql("SELECT bib_upc(11)")
        ._jdf.queryExecution()
        .sparkPlan()
        .collectLeaves()
    )
    scans = [
        leaves.apply(n)
        for n in range(leaves.size())
        if "FileSource" in leaves.apply(n).getClass().getName()
    ]
    assert scans and all(
        "EqualTo(id,11)" in scan.metadata().apply("PushedFilters") for scan in scans
    )


def test_lookups_join_on_ids_before_aggregating_or_parsing(spark, tables):
    def iter_pre_join_operators(node, ancestors=()):
        if node.nodeName() == "LogicalRelation":
            yield node.schema().fieldNames(), ancestors
        child_ancestors = (
            () if node.nodeName() == "Join" else (*ancestors, node.simpleString(100))
        )
        for n in range(node.children().size()):
            yield from iter_pre_join_operators(
                node.children().apply(n), child_ancestors
            )

    num_parses = get_optimized_plan(spark.table("bibs")).count("from_xml(")
    queries = [
        f"SELECT * FROM {name}_by_id(array(7))"
        for name in ("bibs", "items", "patrons", "holds")
    ]
    for sql in [ITEMS_ON_HOLD_SQL, *queries]:
        df = spark.sql(sql)
        assert get_optimized_plan(df).count("from_xml(") == (
            0 if re.search("patrons_by|holds_by", sql) else num_parses
        )
        for columns, operators in iter_pre_join_operators(
            df._jdf.queryExecution().optimizedPlan()
        ):
            if "holds_by" in sql or {"marc", "subfield", "xact_start"} & set(columns):
                assert not re.search(
                    "Aggregate|from_xml|array_join", " ".join(operators)
                )


def test_lookup_does_not_shuffle_isbn_text_for_unrequested_items(spark, make_tables):
    tables = make_tables(
        bib_record=[{"id": 1}],
        bib_field=[{"record": 1, "value": str(9780000000000 + n)} for n in range(1000)],
        bib_volume=[{"id": 1, "record": 1}],
        item_copy=[{"id": n, "call_number": 1} for n in range(3000)],
        hold_request=[{"id": 1, "hold_type": "C", "target": 5}],
    )
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    sql_definitions.install_definitions(
        open_tables(session, tables.bib_record.inputFiles()[0].rpartition("/")[0]),
        AS_OF,
    )
    bytes_before = total_shuffle_bytes(spark)
    ((isbn,),) = rows(session.sql(ITEMS_ON_HOLD_SQL), "isbn")
    assert (
        len(isbn) == 16_001
        and total_shuffle_bytes(spark) - bytes_before < 3000 * len(isbn) / 20
    )


def test_item_lookup_aggregates_each_title_once(spark, tmp_path):
    source = write_tables(
        tmp_path,
        bib_record=[{"id": 1}],
        bib_field=[{"record": 1, "value": str(n)} for n in range(100, 300)],
        bib_volume=[{"id": 1, "record": 1}],
        item_copy=[{"id": n, "call_number": 1} for n in range(300)],
    )
    session = spark.newSession()
    sql_definitions.install_definitions(
        open_tables(session, source), AS_OF, used_by="items_by_id"
    )
    df = session.sql(
        "SELECT DISTINCT length(isbn) FROM item_copy c, LATERAL items_by_id(array(c.id))"
    )
    assert max_join_output_rows(df) == 300 and df.collect() == [
        (200 * len('"100",') + 1,)
    ]


def test_hold_demand_by_author_and_format(spark, tmp_path):
    titles = [
        ("Zola, Émile.", "Nana", "book"),
        ("ZOLA Emile", "NANA!", "book"),
        ("Zola, Emile", "Nana", "dvd"),
    ]
    titles += [(None, "?", None)]
    holds = [(0, 10), (0, 11), (0, 12), (1, 10), (2, 999), (3, 10), (77, 10)]
    source = write_tables(
        tmp_path,
        bib_record=[
            {
                "id": n,
                "author": author,
                "title": title,
                "attrs": [("icon_format", icon_format)],
            }
            for n, (author, title, icon_format) in enumerate(titles)
        ],
        hold_request=[
            *(
                {"id": n, "target": target, "pickup_lib": branch}
                for n, (target, branch) in enumerate(holds)
            ),
            {"id": 99, "target": 0, "expire_time": AS_OF},
        ],
    )
    expected = [
        ("", "unknown", 1, 0, 1),
        ("zola emile", "book", 4, 1, 2),
        ("zola emile", "dvd", 1, 1, 0),
    ]
    assert rows(sql_stored_definitions(spark, source)) == expected


def max_join_output_rows(df) -> int:
    """Execute the query and return the largest output row count of any join, excluding joins on the pickup branch."""

    def iter_join_row_counts(node):
        class_name = node.getClass().getSimpleName()
        if class_name == "AdaptiveSparkPlanExec":
            yield from iter_join_row_counts(node.executedPlan())
        elif class_name.endswith("QueryStageExec"):
            yield from iter_join_row_counts(node.plan())
        elif re.search(
            "(Hash|Merge)Join", class_name
        ) and "pickup_lib" not in node.simpleString(100):
            yield node.metrics().apply("numOutputRows").value()
        for n in range(node.children().size()):
            yield from iter_join_row_counts(node.children().apply(n))

    df.collect()
    return max(iter_join_row_counts(df._jdf.queryExecution().executedPlan()))


def test_hold_lookup_counts_only_requested_title_system_pairs_once_each(
    spark, tmp_path
):
    title_targets = [("T", 1), ("V", 1), ("C", 1), ("P", 1), ("M", 1)]
    holds = [(*target, 10) for target in title_targets] + [("T", 1, 12)] * 500
    holds += [(hold_type, n, 10) for n in range(2, 99) for hold_type in "TVCPM"]
    source = write_tables(
        tmp_path,
        bib_record=[{"id": n} for n in range(99)],
        metarecord_map=[(n, n, n) for n in range(99)],
        bib_volume=[{"id": n, "record": n} for n in range(99)],
        item_copy=[{"id": n, "call_number": n, "part_id": n} for n in range(99)],
        hold_request=[
            (n, *hold, AS_OF, None, None, None) for n, hold in enumerate(holds, 7)
        ],
    )
    session = spark.newSession()
    sql_definitions.install_definitions(
        open_tables(session, source), AS_OF, used_by="holds_by_id"
    )
    single_df = session.sql(
        "SELECT bibid, current_request_count FROM holds_by_id(array(7))"
    )
    assert max_join_output_rows(single_df) == len(
        title_targets
    ) and single_df.collect() == [(1, len(title_targets))]
    bulk_df = session.sql(
        "SELECT DISTINCT current_request_count "
        "FROM (SELECT id FROM hold_request WHERE pickup_lib = 12) h, LATERAL holds_by_id(array(h.id))"
    )
    assert max_join_output_rows(bulk_df) <= 2 * 500 and bulk_df.collect() == [(500,)]


def test_new_session_uses_stored_sql_and_installs_only_required_definitions(
    spark, tmp_path, monkeypatch
):
    sql_definitions.StoredDefinitions(spark, tmp_path / "definitions").store()
    stored_definitions = json.loads(
        (tmp_path / "definitions" / "000001.json").read_text()
    )
    for definition in stored_definitions:
        definition["statement"] = definition["statement"].replace(
            "WHERE cancel_time IS NULL AND", "WHERE"
        )
    (tmp_path / "definitions" / "000002.json").write_text(
        json.dumps(stored_definitions)
    )
    monkeypatch.delattr(sql_definitions, "current_definitions")

    end_times = [{}, {"cancel_time": AS_OF}, {"expire_time": at("2025-09-15")}]
    source = write_tables(
        tmp_path / "source",
        bib_volume=[{"id": 1, "record": 5}],
        item_copy=[{"id": 1, "call_number": 1}],
        item_part_map=[(8, 1)],
        hold_request=[
            {"id": n, "hold_type": "P", "target": 8, **end}
            for n, end in enumerate(end_times)
        ],
    )
    session = spark.newSession()
    tables = SourceTables(
        session, open_tables(session, source).__getitem__, several_parts=True
    )
    store = sql_definitions.StoredDefinitions(session, tmp_path / "definitions")
    sql = "SELECT bibid, current_request_count, report_time FROM Holds_By_Id(:ids)"
    for as_of, request_count in ((AS_OF, 3), (at("2025-10-01"), 2)):
        assert rows(store.query(tables, as_of, sql, {"ids": [0, 9]})) == [
            (None,) * 3,
            (5, request_count, as_of),
        ]
    assert not any(
        map(session.catalog.tableExists, ["bibs", "hold_demand", "circulation"])
    )
