"""Trial exports that write to new folders in the shared scratch space, leaving real watermarks and archives intact."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, zeroifnull

from shelfmetrics.operators.changes import changed_loans
from shelfmetrics.operators.datasets import PATRONS
from shelfmetrics.operators.org_tree import Scope
from shelfmetrics.plans.archive import Archive
from shelfmetrics.plans.export import preview_export, run_export
from shelfmetrics.plans.marks import WatermarkStore, build_selection
from shelfmetrics.plans.receiving import verify_run
from shelfmetrics.plans.settings import ExportSettings
from shelfmetrics.queries.defaults import AS_OF, FULL_RUN, PREFIX, SCOPE
from shelfmetrics.session import create_local_df, new_scratch_path
from shelfmetrics.sources.delimited import read_numbered_lines, write_delimited
from shelfmetrics.sources.tables import open_tables

# Six nightly runs, each given as (scope, prefix, force a full run).
SCHEDULE = (
    (Scope("arven"), PREFIX, False),
    (Scope(" ARVEN, arven-01"), PREFIX, False),
    (Scope("arven", include_descendants=False), PREFIX, False),
    (Scope("arven"), "other", False),
    (Scope("arven"), PREFIX, True),
    (Scope("arven"), PREFIX, False),
)


def make_scratch_settings(
    spark: SparkSession, source: str, **overrides: object
) -> ExportSettings:
    """Build default export settings with an empty archive and no watermarks, then apply ``overrides``."""
    folder = new_scratch_path(spark, "export")
    defaults = {
        "archive": f"{folder}/archive",
        "state": f"{folder}/marks",
        "branches": SCOPE.branches,
    }
    return ExportSettings(
        source=open_tables(spark, source), prefix=PREFIX, **defaults | overrides
    )


def run_manifest(spark: SparkSession, source: str) -> DataFrame:
    """Return the record counts of a forced full export as a dry run, without writing any records."""
    return preview_export(
        spark, make_scratch_settings(spark, source, full=True), AS_OF
    ).drop("folder", "since")


def export_first_run(spark: SparkSession, source: str) -> DataFrame:
    """Run a scope's initial export and return the manifest with the resulting watermark."""
    settings = make_scratch_settings(spark, source)
    (run,) = run_export(spark, settings, AS_OF)
    manifest_df = run.manifest().join(
        WatermarkStore(spark, settings.state).table.read(), "state_key"
    )
    return manifest_df.select(
        "dataset", "job_type", "name", "header", "records", "last_run"
    )


def export_verified_delivery(spark: SparkSession, source: str) -> DataFrame:
    """Export and deliver a compressed initial run, then verify the recipient's copy against its manifest."""
    settings = make_scratch_settings(
        spark, source, compress=True, destination=new_scratch_path(spark, "recipient")
    )
    (run,) = run_export(spark, settings, AS_OF)
    return verify_run(Archive(spark, settings.destination).run(run.name))


def export_state_marks(spark: SparkSession, source: str) -> DataFrame:
    """Advance the watermarks through ``SCHEDULE`` and return each run's job type, cut-off and loan count."""
    tables = open_tables(spark, source)
    watermark_store = WatermarkStore(spark, new_scratch_path(spark, "marks"))
    plans = []
    for day, (scope, prefix, force_full) in enumerate(SCHEDULE, start=1):
        (plan,) = watermark_store.plan(
            tables.tree,
            [scope],
            prefix,
            datetime(2025, 8, day, 20, tzinfo=UTC),
            force_full,
        )
        watermark_store.advance([plan.state_key], plan.as_of)
        plans.append(plan)
    runs_df = create_local_df(
        spark,
        [
            (i + 1, plan.state_key, plan.previous_run, plan.job_type, plan.since)
            for i, plan in enumerate(plans)
        ],
        "run_no int, state_key string, previous_run timestamp, job_type string, since timestamp",
    )
    loan_counts_df = (
        changed_loans(tables, build_selection(plans))
        .groupBy((col("scope") + 1).alias("run_no"))
        .count()
    )
    return runs_df.join(loan_counts_df, "run_no", "left").select(
        *runs_df.columns, zeroifnull("count").alias("loans")
    )


def write_extract_file(spark: SparkSession, source: str) -> DataFrame:
    """Write the patron extract in the delivery format and return the numbered lines of the output files."""
    folder = new_scratch_path(spark, "patrons")
    write_delimited(
        PATRONS.extract(open_tables(spark, source), FULL_RUN),
        folder,
        order_by=PATRONS.key,
    )
    return read_numbered_lines(spark, folder)
