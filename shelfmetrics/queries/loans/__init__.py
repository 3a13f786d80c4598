"""Loan queries."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from shelfmetrics.queries.defaults import AS_OF, LOAN_HISTORY_START
from shelfmetrics.reports import loans
from shelfmetrics.sources.tables import open_tables


def top_titles_by_system(spark: SparkSession, source: str) -> DataFrame:
    """Return the ten most borrowed titles per system and year."""
    return loans.get_top_titles(open_tables(spark, source))


def titles_borrowed_together(spark: SparkSession, source: str) -> DataFrame:
    """Return the top five co-borrowed titles for each title, ranked by shared borrowers."""
    return loans.find_co_borrowed_titles(open_tables(spark, source))


def intersystem_lending_flows(spark: SparkSession, source: str) -> DataFrame:
    """Count loans per year, owning system and lending system."""
    return loans.compute_intersystem_flows(open_tables(spark, source))


def org_monthly_loan_rollup(spark: SparkSession, source: str) -> DataFrame:
    """Roll up monthly loans through the org hierarchy, with year-to-date and prior-year counts."""
    return loans.compute_monthly_rollup(open_tables(spark, source))


def overdue_loan_aging(spark: SparkSession, source: str) -> DataFrame:
    """Count overdue loans per lending branch and aging bucket."""
    return loans.compute_overdue_aging(open_tables(spark, source), AS_OF)


def daily_loans_outstanding(spark: SparkSession, source: str) -> DataFrame:
    """Count daily checkouts, returns and outstanding loans per system over the exported years."""
    yesterday = AS_OF.date() - timedelta(days=1)
    return loans.compute_daily_outstanding(
        open_tables(spark, source), LOAN_HISTORY_START.date(), yesterday
    )


def overlapping_loans(spark: SparkSession, source: str) -> DataFrame:
    """Find loans that started while the item was still checked out, and flag duplicate scans."""
    return loans.find_overlapping_loans(open_tables(spark, source), AS_OF)
