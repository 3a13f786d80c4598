"""Queries on holds."""

from pyspark.sql import DataFrame, SparkSession

from shelfmetrics.operators import holds
from shelfmetrics.queries.defaults import AS_OF
from shelfmetrics.reports.holds import (
    compute_item_supply,
    summarize_outcomes_by_branch,
    compute_purchase_alerts,
    compute_queue_positions,
)
from shelfmetrics.sources.tables import open_tables


def open_holds(spark: SparkSession, source: str) -> DataFrame:
    """Return the holds that are still open."""
    open_holds_df = holds.filter_open_holds(
        open_tables(spark, source).hold_request, AS_OF
    )
    return open_holds_df.drop("cancel_time", "fulfillment_time")


def hold_target_bibs(spark: SparkSession, source: str) -> DataFrame:
    """Resolve each hold to its catalogue record, regardless of hold type."""
    tables = open_tables(spark, source)
    return holds.with_bib_id(tables, tables.hold_request).selectExpr(
        "id AS hold_id", "hold_type", "bibid"
    )


def hold_demand_by_system(spark: SparkSession, source: str) -> DataFrame:
    """Count open holds of all five types per title and library system."""
    return holds.compute_hold_demand(open_tables(spark, source), AS_OF).drop(
        "oldest_request"
    )


def hold_demand(spark: SparkSession, source: str) -> DataFrame:
    """Return every hold, open or closed, with its title and the current demand for that title in its system."""
    tables = open_tables(spark, source)
    demand_df = holds.with_demand(tables, tables.hold_request, AS_OF)
    return demand_df.selectExpr("id AS hold_id", "bibid", "current_request_count")


def hold_queue_positions(spark: SparkSession, source: str) -> DataFrame:
    """Return each open hold's queue position for its title within its system."""
    return compute_queue_positions(open_tables(spark, source), AS_OF)


def hold_purchase_alerts(spark: SparkSession, source: str) -> DataFrame:
    """Return titles with too few copies for a system's demand, and the number of copies to buy."""
    return compute_purchase_alerts(open_tables(spark, source), AS_OF)


def hold_outcomes_by_branch(spark: SparkSession, source: str) -> DataFrame:
    """Summarise hold outcomes and wait times of fulfilled holds per pickup branch and year."""
    return summarize_outcomes_by_branch(open_tables(spark, source), AS_OF)


def hold_item_supply(spark: SparkSession, source: str) -> DataFrame:
    """Count the items that could fill each open hold: consortium-wide, in its system and at its pickup branch."""
    return compute_item_supply(open_tables(spark, source), AS_OF)
