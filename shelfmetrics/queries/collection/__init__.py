"""Queries on items and holdings."""

from pyspark.sql import DataFrame, SparkSession

from shelfmetrics.operators import holdings
from shelfmetrics.operators.usage import with_item_usage
from shelfmetrics.queries.defaults import AS_OF
from shelfmetrics.reports import collection
from shelfmetrics.reports.history import build_item_state_history
from shelfmetrics.sources.tables import open_tables


def live_items(spark: SparkSession, source: str) -> DataFrame:
    """Return the consortium's non-deleted items in non-deleted volumes, with bib id and owning library."""
    items_df = holdings.live_items(open_tables(spark, source))
    return items_df.select(
        "copyid", "barcode", "volume_id", "bibid", "owning_lib", "circ_lib"
    )


def item_usage(spark: SparkSession, source: str) -> DataFrame:
    """Return each item's loan counts, last checkout, last check-in and current due date."""
    tables = open_tables(spark, source)
    return with_item_usage(tables.item_copy.selectExpr("id AS copyid"), tables, AS_OF)


def collection_turnover(spark: SparkSession, source: str) -> DataFrame:
    """Return turnover metrics per branch and collection."""
    return collection.compute_turnover(open_tables(spark, source), AS_OF)


def weeding_candidates(spark: SparkSession, source: str) -> DataFrame:
    """Return items unused for three years, flagging last copies and titles in demand."""
    return collection.weeding_candidates(open_tables(spark, source), AS_OF)


def collection_age_profile(spark: SparkSession, source: str) -> DataFrame:
    """Return each system's holdings and usage by format and publication decade."""
    return collection.compute_age_profile(open_tables(spark, source), AS_OF)


def system_collection_overlap(spark: SparkSession, source: str) -> DataFrame:
    """Count the titles shared by each pair of systems."""
    return collection.compute_system_overlap(open_tables(spark, source))


def work_usage(spark: SparkSession, source: str) -> DataFrame:
    """Return copy, loan and borrower counts per work."""
    return collection.work_usage(open_tables(spark, source))


def item_status_history(spark: SparkSession, source: str) -> DataFrame:
    """Return each item's location and status history, one row per validity period, from the change feed."""
    return build_item_state_history(open_tables(spark, source))
