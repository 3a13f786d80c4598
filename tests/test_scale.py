"""Tests for query plans at scale: predicate pushdown, scan counts, skew handling and running without broadcasts."""

import re

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import spark_partition_id

from shelfmetrics import session
from shelfmetrics.operators import holds, joins, ordered
from shelfmetrics.operators.bloom import KeyFilter, KeyHashFilter, build_key_filter
from shelfmetrics.operators.datasets import CIRCS, DATASETS, HOLDS, ITEMS, PATRONS
from shelfmetrics.operators.labels import with_branch
from shelfmetrics.queries.defaults import AS_OF, DIFF_RUN, FULL_RUN
from shelfmetrics.queries.registry import QUERIES
from shelfmetrics.queries.statements import statement
from shelfmetrics.reports.holds import compute_queue_positions
from shelfmetrics.reports.loans import find_overlapping_loans
from shelfmetrics.sources.delimited import read_data_lines, write_delimited
from shelfmetrics.sources.tables import open_tables
from tests.support.results import (
    assert_matches_sql,
    count_jobs,
    count_split_records,
    rows,
)
from tests.support.tables import write_tables

# Lower the thresholds so that a few thousand rows trigger the same plans as billions would.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "24",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
}


@pytest.fixture
def as_if_huge(configure, monkeypatch):
    configure(LARGE_SCALE_CONF)
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    monkeypatch.setattr(ordered, "GROUP_ROWS_PER_TASK", 10)


@pytest.fixture
def plan(capsys):
    def explain(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def scans(formatted_plan, table):
    return [
        node for node in formatted_plan.split("\n\n") if f"/{table}.parquet]" in node
    ]


@pytest.mark.parametrize("name", DATASETS)
def test_datasets_use_only_equi_joins_and_no_python_udfs(spark, sample, plan, name):
    query_plan = plan(DATASETS[name].extract(open_tables(spark, sample), FULL_RUN))
    assert not re.search("Cartesian|NestedLoop|Python|InArrow|InPandas", query_plan)


@pytest.mark.parametrize(
    ("dataset", "unused"), [(ITEMS, "usr"), (PATRONS, "target_copy")]
)
def test_diff_scans_loans_once_and_filters_before_shuffle(
    spark, sample, plan, dataset, unused
):
    extract_df = dataset.extract(open_tables(spark, sample), DIFF_RUN)
    (scan,) = scans(plan(extract_df, "formatted"), "circulation")
    assert unused not in scan
    plan_above_scan = re.split(
        r"FileScan parquet \[[^\]]*xact_start", plan(extract_df)
    )[0]
    assert plan_above_scan.rfind("LeftSemi, BuildRight") > plan_above_scan.rfind(
        "Exchange hashpartitioning"
    )


def test_cutoff_filter_is_pushed_down_to_loan_scan(spark, sample, plan):
    (scan,) = scans(
        plan(CIRCS.extract(open_tables(spark, sample), DIFF_RUN), "formatted"),
        "circulation",
    )
    assert "GreaterThan(xact_start," in scan


@pytest.mark.parametrize(
    ("name", "own_scans"),
    [
        ("hold_demand_by_system", 0),
        ("hold_demand", 0),
        ("extract_holds", 0),
        ("hold_purchase_alerts", 1),
        ("weeding_candidates", 2),
    ],
)
def test_hold_demand_adds_no_catalog_scans_to_final_plan(
    spark, sample, plan, name, own_scans
):
    query_plan = plan(QUERIES[name](spark, sample), "formatted")
    assert (
        len(scans(query_plan, "item_copy"))
        == len(scans(query_plan, "bib_volume"))
        == own_scans
    )
    assert not scans(query_plan, "metarecord_map")


@pytest.mark.parametrize(
    ("name", "most"), [("extract_holds", 35), ("export_first_run", 104)]
)
def test_holds_and_exports_stay_within_job_count_limit(spark, sample, name, most):
    jobs_before = count_jobs(spark)
    QUERIES[name](spark, sample).write.format("noop").mode("append").save()
    assert count_jobs(spark) - jobs_before <= most


@pytest.mark.parametrize(
    ("words", "most_by_chance"), [(joins.BROADCAST_ROWS, 0), (400, 2000)]
)
def test_bloom_filter_has_bounded_size_and_no_false_negatives(
    spark, plan, monkeypatch, configure, words, most_by_chance
):
    configure(LARGE_SCALE_CONF)
    monkeypatch.setattr(joins, "BROADCAST_ROWS", words)
    bloom_filter = KeyFilter.of(spark.range(-50_000, 50_000, 50), "id", "'kind'")
    filtered_df = bloom_filter.sift(spark.range(-50_000, 50_000), "id", "'kind'")
    matched_keys = {key for (key,) in rows(filtered_df)}
    assert (
        matched_keys >= set(range(-50_000, 50_000, 50))
        and len(matched_keys) - 2000 <= most_by_chance
    )
    assert bloom_filter.words.count() <= words and "SortMergeJoin" not in plan(
        filtered_df
    )


@pytest.mark.parametrize(
    ("most_rows", "kind"), [(2000, KeyHashFilter), (1999, KeyFilter)]
)
def test_key_hash_filter_is_used_only_within_broadcast_limit(
    spark, monkeypatch, most_rows, kind
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", most_rows)
    key_filter = build_key_filter(
        joins.checkpoint_rows(spark.range(-50_000, 50_000, 50)), "id", "'kind'"
    )
    matched_keys = {
        key
        for (key,) in rows(
            key_filter.sift(spark.range(-50_000, 50_000), "id", "'kind'")
        )
    }
    assert (
        isinstance(key_filter, kind)
        and matched_keys >= set(range(-50_000, 50_000, 50))
        and len(matched_keys) < 2100
    )


def test_competing_holds_and_bridge_tables_are_pruned_to_one_system(make_tables):
    tables = make_tables(
        metarecord_map=[
            (work_id, bib_id, None)
            for work_id in range(10)
            for bib_id in (work_id, work_id + 1)
        ],
        hold_request=[
            {"id": n, "hold_type": "M", "target": work_id, "pickup_lib": 10 + n}
            for n, work_id in enumerate([0, 0, 9])
        ],
    )
    competing_holds_df = holds.get_competing_holds(
        tables, tables.hold_request.where("id = 0"), AS_OF
    )
    assert rows(competing_holds_df, "id") == [(0,), (1,)]
    editions_df = holds.Bridges.reached_by(tables, competing_holds_df).editions
    assert rows(editions_df, "metarecord", "source") == [
        (0, 0),
        (0, 1),
        (1, 1),
        (1, 2),
        (2, 2),
    ]


def test_branch_filter_is_pushed_down_to_both_join_sides(spark, sample, plan):
    tables = open_tables(spark, sample)
    query_plan = plan(
        with_branch(tables, tables.patron, "home_ou", "branch").where("home_ou = 7"),
        "formatted",
    )
    assert (
        "EqualTo(home_ou,7)" in scans(query_plan, "patron")[0]
        and "EqualTo(id,7)" in scans(query_plan, "org_unit")[0]
    )


def test_marc_record_is_parsed_once_for_all_fields(spark, sample, plan):
    one_field_plan, all_fields_plan = (
        plan(QUERIES[name](spark, sample), "formatted")
        for name in ("bib_upcs", "extract_bibs")
    )
    assert all_fields_plan.count("from_xml(") == one_field_plan.count("from_xml(") > 0


@pytest.mark.parametrize(
    "name",
    [
        *(f"extract_{name}" for name in DATASETS),
        "lookup_patrons_by_id",
        "org_monthly_loan_rollup",
        "hold_queue_positions",
        "hold_outcomes_by_branch",
        "overlapping_loans",
        "item_status_history",
        "late_entered_loans",
        "duplicate_bib_clusters",
        "write_extract_file",
    ],
)
def test_results_match_sql_with_large_scale_config(spark, awkward, as_if_huge, name):
    assert_matches_sql(QUERIES[name](spark, awkward), awkward, statement(name))


@pytest.fixture(scope="module")
def hot_source(spark, tmp_path_factory):
    """Build skewed source tables in which ID 0 accounts for half of the title, item and patron references."""
    source_dir = write_tables(tmp_path_factory.mktemp("hot"))
    tables = open_tables(spark, source_dir)
    ids_df = spark.range(0, 240_000, 1, 16)
    skewed_key = "if(id % 2 = 0, 0, id)"
    timestamp_expr = "timestamp_seconds(1740000000 + id)"

    def generate_table(table, **columns):
        column_exprs = {
            "id": "id",
            "deleted": "false",
            "edit_date": timestamp_expr,
        } | columns
        cast_exprs = [
            f"CAST({column_exprs.get(name, 'NULL')} AS {dtype}) AS {name}"
            for name, dtype in tables[table].dtypes
        ]
        ids_df.selectExpr(*cast_exprs).write.parquet(f"{source_dir}/{table}")
        return spark.read.parquet(f"{source_dir}/{table}")

    return tables.replace(
        bib_record=generate_table("bib_record"),
        bib_volume=generate_table(
            "bib_volume", record=skewed_key, owning_lib=10, prefix=0, suffix=0
        ),
        item_copy=generate_table("item_copy", call_number="id", circ_lib=10, status=0),
        circulation=generate_table(
            "circulation",
            usr=skewed_key,
            target_copy=skewed_key,
            circ_lib=10,
            xact_start=timestamp_expr,
        ),
        hold_request=generate_table(
            "hold_request",
            hold_type="'T'",
            target=skewed_key,
            pickup_lib=10,
            request_time=timestamp_expr,
        ),
        patron=generate_table("patron", home_ou=10),
    )


@pytest.mark.parametrize(
    "job",
    [
        lambda tables: ITEMS.extract(tables, FULL_RUN),
        lambda tables: CIRCS.extract(tables, FULL_RUN),
        lambda tables: HOLDS.extract(tables, FULL_RUN),
        lambda tables: PATRONS.by_ids(tables, tables.circulation, "usr", AS_OF),
        lambda tables: compute_queue_positions(tables, AS_OF),
        lambda tables: find_overlapping_loans(tables, AS_OF),
    ],
    ids=["items", "circs", "holds", "lookup", "queues", "overlaps"],
)
def test_skewed_keys_are_split_across_partitions(
    hot_source, configure, monkeypatch, job
):
    configure(
        LARGE_SCALE_CONF
        | {
            "spark.sql.autoBroadcastJoinThreshold": "5k",
            "spark.sql.shuffle.partitions": "48",
        }
    )
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 1000)
    monkeypatch.setattr(ordered, "GROUP_ROWS_PER_TASK", 1000)
    result_df = job(hot_source).withColumn("task", spark_partition_id())
    partition_sizes = [
        count
        for _, count in rows(
            joins.checkpoint_rows(result_df).frame.groupBy("task").count()
        )
    ]
    assert (
        sum(partition_sizes) >= 119_999
        and max(partition_sizes) <= sum(partition_sizes) / 8
    )


def test_task_retries_do_not_double_count_or_write_duplicates(spark, tmp_path):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("executor lost")

    flaky_df = spark.range(0, 50_000, 1, 2).mapInArrow(
        fail_on_first_attempt, "id bigint"
    )
    checkpointed = joins.checkpoint_rows(flaky_df)
    assert checkpointed.rows == checkpointed.frame.distinct().count() == 50_000
    assert count_split_records(write_delimited(flaky_df, tmp_path / "out", "id")) == [
        50_000
    ]
    assert read_data_lines(spark, tmp_path / "out", ["id"]).count() == 50_000


def test_checkpoint_dir_is_read_from_session_config(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        spark.conf, "get", lambda name, default: f"file://{tmp_path}/shared/"
    )
    checkpoint_dir = session.get_checkpoint_dir(spark)
    assert (
        checkpoint_dir.startswith(f"file:{tmp_path}/shared/")
        and session.get_checkpoint_dir(spark) == checkpoint_dir
    )


def test_cluster_requires_configured_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.conf, "get", lambda name, default: default)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.get_checkpoint_dir(spark)
