"""Data quality checks for the source tables and exports."""

from pyspark.sql import DataFrame, SparkSession

from shelfmetrics.operators.datasets import DATASETS
from shelfmetrics.plans.marks import WATERMARK_OVERLAP
from shelfmetrics.queries.defaults import DIFF_RUN, FULL_RUN
from shelfmetrics.reports import quality
from shelfmetrics.session import run_concurrently, new_scratch_path
from shelfmetrics.sources.files import Location
from shelfmetrics.sources.tables import open_tables


def load_source_tables(spark: SparkSession, source: str) -> DataFrame:
    """Validate the schema of every source table and report column completeness."""
    return quality.profile_columns(open_tables(spark, source))


def source_link_audit(spark: SparkSession, source: str) -> DataFrame:
    """Report null and orphaned foreign keys in the source tables."""
    return quality.audit_source_foreign_keys(open_tables(spark, source))


def catalog_record_check(
    spark: SparkSession, source: str, quarantine: Location | None = None
) -> DataFrame:
    """Report issues per catalog record and write malformed records to ``quarantine`` (default: a scratch path)."""
    return quality.check_catalog(
        open_tables(spark, source),
        quarantine or new_scratch_path(spark, "malformed-records"),
    )


def extract_rejected_rows(
    spark: SparkSession, source: str, quarantine: Location | None = None
) -> DataFrame:
    """Return in-scope items, loans and patrons that no export includes, with reasons; write them to ``quarantine``."""
    quarantine = quarantine or new_scratch_path(spark, "rejects")
    return quality.quarantine_rejected_rows(
        open_tables(spark, source), FULL_RUN, quarantine
    )


def extract_cross_check(spark: SparkSession, source: str) -> DataFrame:
    """Check referential integrity across the datasets of a full export and report unmatched ids."""
    tables = open_tables(spark, source)
    futures = run_concurrently(
        spark, lambda name: DATASETS[name].extract(tables, FULL_RUN), DATASETS
    )
    return quality.audit_dataset_foreign_keys(
        {name: future.result() for name, future in futures.items()}
    )


def diff_missed_changes(spark: SparkSession, source: str) -> DataFrame:
    """Find deletions, returns, closed holds and new usage since the last run that a diff export misses."""
    return quality.find_missed_changes(open_tables(spark, source), DIFF_RUN)


def late_entered_loans(spark: SparkSession, source: str) -> DataFrame:
    """Find late-arriving loans whose entry delay exceeds the watermark overlap between diff exports."""
    return quality.find_late_arriving_loans(
        open_tables(spark, source), WATERMARK_OVERLAP
    )
