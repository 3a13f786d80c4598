"""Queries that train a model on earlier data and apply it to later data."""

from pyspark.sql import DataFrame, SparkSession

from shelfmetrics.models import forecast, formats, hold_wait, patrons, recommend
from shelfmetrics.queries.defaults import (
    AS_OF,
    FORECAST_START,
    HALF_YEAR_SPLIT,
    YEAR_SPLIT,
)
from shelfmetrics.sources.tables import open_tables


def recommend_titles(spark: SparkSession, source: str) -> DataFrame:
    """Recommend ten titles per patron, excluding titles the patron has already borrowed."""
    return recommend.recommend_titles(open_tables(spark, source), HALF_YEAR_SPLIT)


def predict_patron_lapse(spark: SparkSession, source: str) -> DataFrame:
    """Predict each recent borrower's churn risk (no loans in the next six months)."""
    return patrons.lapse_risk(open_tables(spark, source), HALF_YEAR_SPLIT)


def segment_patrons(spark: SparkSession, source: str) -> DataFrame:
    """Cluster patrons into five usage segments, using the patrons dataset's three loan counts as features."""
    return patrons.cluster_patrons_by_usage(open_tables(spark, source), AS_OF)


def predict_hold_wait(spark: SparkSession, source: str) -> DataFrame:
    """Return the predicted and actual wait in days for each of this year's holds."""
    return hold_wait.predict_hold_waits(open_tables(spark, source), YEAR_SPLIT)


def forecast_system_loans(spark: SparkSession, source: str) -> DataFrame:
    """Forecast four weeks of daily checkouts per system for staff planning."""
    return forecast.forecast_loans(open_tables(spark, source), FORECAST_START)


def predict_missing_format(spark: SparkSession, source: str) -> DataFrame:
    """Predict the format of titles that have no format or were edited this year."""
    return formats.predict_missing_formats(open_tables(spark, source), YEAR_SPLIT)
