"""Queries that return the five datasets as typed rows: by scope, by id and through SQL."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from shelfmetrics.operators.changes import Selection
from shelfmetrics.operators.datasets import (
    BIBS,
    CIRCS,
    HOLDS,
    ITEMS,
    PATRONS,
    get_changed_ids,
)
from shelfmetrics.operators.holds import filter_open_holds
from shelfmetrics.operators.versions import apply_change_feed
from shelfmetrics.plans import sql_definitions
from shelfmetrics.queries.defaults import (
    AS_OF,
    DIFF_RUN,
    FULL_RUN,
    NEXT_DIFF_RUN,
    SCOPE,
)
from shelfmetrics.reports.history import compare_snapshots
from shelfmetrics.session import create_local_df, new_scratch_path
from shelfmetrics.sources.tables import open_tables
from shelfmetrics.streaming.mirror import Mirror

ITEMS_ON_HOLD_SQL = """
    SELECT h.id AS hold_id, i.copyid, i.barcode, i.bibid, b.isbn, b.upc, i.call_number, i.status,
           i.circ_count, b.publication_date, b.publisher
    FROM (SELECT id, target FROM hold_request WHERE hold_type = 'C') h,
         LATERAL items_by_id(array(h.target)) i,
         LATERAL bibs_by_id(array(i.bibid)) b
"""

AUTHORS_ON_HOLD_SQL = """
    WITH waiting AS (
        SELECT id FROM hold_request
        WHERE cancel_time IS NULL AND fulfillment_time IS NULL AND (expire_time > report_clock()) IS NOT FALSE
    ),
    described AS (
        SELECT coalesce(normalize_text(b.author), '') AS author, normalize_text(b.title) AS title,
               b.mat_type, h.current_request_count
        FROM waiting, LATERAL holds_by_id(array(waiting.id)) h, LATERAL bibs_by_id(array(h.bibid)) b
        WHERE b.id IS NOT NULL
    )
    SELECT author, mat_type, count(*) AS holds, count(DISTINCT nullif(title, '')) AS titles,
           max(current_request_count) AS peak_demand
    FROM described
    GROUP BY author, mat_type
"""

HOLDS_BY_ID_SQL = """
    SELECT :session_no AS session_no, h.requested_id, h.bibid, h.branch, h.current_request_count, h.report_time
    FROM listed_ids, LATERAL holds_by_id(array(listed_ids.id)) h
"""


def extract_bibs(spark: SparkSession, source: str) -> DataFrame:
    """Extract all titles held in scope, with identifiers, format and publication details."""
    return BIBS.extract(open_tables(spark, source), FULL_RUN)


def extract_items(spark: SparkSession, source: str) -> DataFrame:
    """Extract all live items owned in scope, with labels, identifiers and usage."""
    return ITEMS.extract(open_tables(spark, source), FULL_RUN)


def extract_circs(spark: SparkSession, source: str) -> DataFrame:
    """Extract three years of loans of items owned in scope, regardless of checkout branch."""
    return CIRCS.extract(open_tables(spark, source), FULL_RUN)


def extract_patrons(spark: SparkSession, source: str) -> DataFrame:
    """Extract all non-deleted patrons in scope, with status, loan counts, last activity and address."""
    return PATRONS.extract(open_tables(spark, source), FULL_RUN)


def extract_holds(spark: SparkSession, source: str) -> DataFrame:
    """Extract all open holds with a pickup branch in scope, with each one's title and its system-wide demand."""
    return HOLDS.extract(open_tables(spark, source), FULL_RUN)


def item_dimensions(spark: SparkSession, source: str) -> DataFrame:
    """Return the whole consortium's inventory, with no scope or cut-off filter."""
    return ITEMS.everything(open_tables(spark, source), AS_OF)


def circ_dimensions(spark: SparkSession, source: str) -> DataFrame:
    """Return the whole consortium's loans of live items, with no scope or cut-off filter."""
    return CIRCS.everything(open_tables(spark, source), AS_OF)


def changed_record_ids(spark: SparkSession, source: str) -> DataFrame:
    """Return the ids of in-scope bibs, items, loans, patrons and holds that changed since the last run."""
    return get_changed_ids(open_tables(spark, source), DIFF_RUN).drop("scope")


def lookup_patrons_by_id(spark: SparkSession, source: str) -> DataFrame:
    """Look up the full patron profile for each patron activity event."""
    tables = open_tables(spark, source)
    ids_df = tables.patron_activity.where("usr IS NOT NULL").selectExpr(
        "usr AS requested_id"
    )
    return PATRONS.by_ids(tables, ids_df, "requested_id", AS_OF)


def sql_item_lookup(spark: SparkSession, source: str) -> DataFrame:
    """Look up the items targeted by copy holds, using one statement over the installed SQL definitions."""
    sql_definitions.install_definitions(open_tables(spark, source), AS_OF)
    return spark.sql(ITEMS_ON_HOLD_SQL)


def sql_stored_definitions(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate open holds by author and format in a new session, using previously stored SQL definitions."""
    folder = new_scratch_path(spark, "definitions")
    sql_definitions.StoredDefinitions(spark, folder).store()
    new_session = spark.newSession()
    return sql_definitions.StoredDefinitions(new_session, folder).query(
        open_tables(new_session, source), AS_OF, AUTHORS_ON_HOLD_SQL
    )


def lookup_holds_by_id(spark: SparkSession, source: str) -> DataFrame:
    """Look up each branch's oldest open hold, plus id -1 twice, via stored SQL before and after a month of changes."""
    folder = new_scratch_path(spark, "lookups")
    tables = open_tables(spark, source)
    mirrored_table_names = ("bib_volume", "item_copy", "hold_request")
    mirror = Mirror(spark, f"{folder}/tables", mirrored_table_names)
    mirror.seed(tables)
    sql_definitions.StoredDefinitions(spark, f"{folder}/definitions").store()
    holds_by_branch = filter_open_holds(tables.hold_request, AS_OF).groupBy(
        "pickup_lib"
    )
    oldest_ids_df = holds_by_branch.agg(
        expr("min((request_time, id)).id AS id")
    ).select("id")
    oldest_ids_df.union(
        create_local_df(spark, [(-1,), (-1,)], "id bigint")
    ).write.parquet(f"{folder}/ids")

    def run_lookup(session_no: int, as_of: datetime) -> None:
        new_session = spark.newSession()
        new_session.read.parquet(f"{folder}/ids").createTempView("listed_ids")
        current_tables = Mirror(new_session, mirror.path, mirrored_table_names).over(
            open_tables(new_session, source)
        )
        definition_store = sql_definitions.StoredDefinitions(
            new_session, f"{folder}/definitions"
        )
        result_df = definition_store.query(
            current_tables, as_of, HOLDS_BY_ID_SQL, {"session_no": session_no}
        )
        result_df.write.parquet(f"{folder}/found", "append")

    run_lookup(1, AS_OF)
    mirror.apply(tables.source_change)
    run_lookup(2, NEXT_DIFF_RUN.as_of)
    return spark.read.parquet(f"{folder}/found")


def extract_snapshot_changes(spark: SparkSession, source: str) -> DataFrame:
    """Return rows that differ between two full exports a month apart, and whether the diff export includes each."""
    tables = open_tables(spark, source)
    return compare_snapshots(
        tables, Selection.of(SCOPE, AS_OF), apply_change_feed(tables), NEXT_DIFF_RUN
    )
