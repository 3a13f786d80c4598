"""Approximate queries computed with sketches."""

from pyspark.sql import DataFrame, SparkSession

from shelfmetrics.reports import estimates
from shelfmetrics.sources.tables import open_tables


def approx_borrowers_by_unit(spark: SparkSession, source: str) -> DataFrame:
    """Estimate distinct borrowers per year at every level of the branch hierarchy."""
    return estimates.estimate_borrowers_by_unit(open_tables(spark, source))


def approx_loan_length_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the median and tail quantiles of loan duration per loan class and year."""
    return estimates.estimate_loan_length_quantiles(open_tables(spark, source))


def approx_popular_titles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate which titles account for at least 0.1% of each year's loans."""
    return estimates.estimate_popular_titles(open_tables(spark, source))
