"""Patron queries."""

from pyspark.sql import DataFrame, SparkSession

from shelfmetrics.operators import usage
from shelfmetrics.queries.defaults import AS_OF
from shelfmetrics.reports import patrons
from shelfmetrics.sources.tables import open_tables


def patron_status(spark: SparkSession, source: str) -> DataFrame:
    """Classify each patron as barred, deleted, active or inactive."""
    return (
        open_tables(spark, source)
        .patron.select("id", usage.patron_status())
        .toDF("patronid", "patron_status")
    )


def patron_circ_counts(spark: SparkSession, source: str) -> DataFrame:
    """Return each patron's year-to-date, prior-year and lifetime loan counts and latest checkout."""
    tables = open_tables(spark, source)
    return usage.with_patron_usage(
        tables.patron.selectExpr("id AS patronid"), tables, AS_OF
    )


def patron_last_active(spark: SparkSession, source: str) -> DataFrame:
    """Return the latest activity for each patron with any recorded activity."""
    return usage.get_last_activity(open_tables(spark, source).patron_activity)


def latest_address(spark: SparkSession, source: str) -> DataFrame:
    """Return the current address of each patron who has one."""
    return usage.get_latest_addresses(open_tables(spark, source).patron_address)


def patron_engagement_by_branch(spark: SparkSession, source: str) -> DataFrame:
    """Count each branch's patrons by engagement level: borrower, online-only, lapsed or never active."""
    return patrons.summarize_engagement_by_branch(open_tables(spark, source), AS_OF)


def patron_cohort_retention(spark: SparkSession, source: str) -> DataFrame:
    """Count the patrons in each quarterly signup cohort who borrow in each subsequent quarter."""
    return patrons.compute_cohort_retention(open_tables(spark, source))


def patron_reach_by_zip(spark: SparkSession, source: str) -> DataFrame:
    """Summarize each branch's patrons and their loans by ZIP code."""
    return patrons.summarize_reach_by_zip(open_tables(spark, source), AS_OF)
