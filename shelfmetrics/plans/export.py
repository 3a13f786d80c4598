"""Export job: select changed records, write and archive the five datasets, advance watermarks, and deliver."""

import logging
import re
from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, zeroifnull

from shelfmetrics.operators.changes import Selection
from shelfmetrics.operators.datasets import DATASETS, LITERAL_COLUMNS
from shelfmetrics.operators.joins import checkpoint_rows, union_all
from shelfmetrics.operators.org_tree import Scope
from shelfmetrics.plans.archive import Archive, ArchivedRun
from shelfmetrics.plans.delivery import deliver_pending
from shelfmetrics.plans.marks import (
    WatermarkStore,
    RunPlan,
    build_selection,
    state_keys,
)
from shelfmetrics.plans.settings import ExportSettings, SettingsError
from shelfmetrics.session import create_local_df, run_concurrently
from shelfmetrics.sources.delimited import WriteResult, write_delimited
from shelfmetrics.sources.files import Folder
from shelfmetrics.sources.tables import SourceTables

log = logging.getLogger(__name__)


class ExportError(RuntimeError):
    """Writing datasets failed. The affected scopes were not published and their watermarks are unchanged."""


class DeliveryError(RuntimeError):
    """Runs were archived and their watermarks advanced, but at least one delivery failed."""


def get_system_folder(system_id: int) -> str:
    """Return the archive and destination subfolder name for a separately exported library system."""
    return f"system_{system_id}"


def list_archives(spark: SparkSession, settings: ExportSettings) -> list[Archive]:
    """Return the root archive and every per-system archive under it."""
    root = Folder(spark, settings.archive)
    system_folders = [
        name for name in root.names() if re.fullmatch(r"system_-?\d+", name)
    ]
    return [Archive(spark, root / name) for name in ["", *system_folders]]


def get_scopes_by_folder(
    tables: SourceTables, settings: ExportSettings
) -> dict[str, Scope]:
    """Return the scopes to export, keyed by subfolder. An explicit branch list uses the root folder."""
    if not settings.every_system:
        return {"": Scope(settings.branches, settings.include_descendants)}
    system_ids = sorted(row.system_id for row in tables.tree.systems().collect())
    if not system_ids:
        raise SettingsError("every_system is set, but the branch tree has no systems")
    return {
        get_system_folder(system_id): Scope(unit_ids=(system_id,))
        for system_id in system_ids
    }


def _write_datasets(
    tables: SourceTables,
    settings: ExportSettings,
    plans: Sequence[RunPlan],
    staging_dir: Folder,
) -> dict[str, list[WriteResult]]:
    """Write the five datasets concurrently and return the per-scope write results, keyed by dataset."""
    selection = build_selection(plans)

    def write_dataset(name: str) -> list[WriteResult]:
        dataset = DATASETS[name]
        changed_records = checkpoint_rows(dataset.changed(tables, selection))
        return write_delimited(
            dataset.describe_some(
                tables, changed_records, selection.as_of, settings.literal
            ),
            staging_dir / name,
            order_by=dataset.key,
            columns=dataset.columns,
            ids=changed_records,
            compress=settings.compress,
            keep_breaks=settings.literal,
            zone=settings.time_zone,
            split_by="scope",
            splits=len(plans),
        )

    futures = run_concurrently(tables.spark, write_dataset, DATASETS)
    errors = {
        name: future.exception()
        for name, future in futures.items()
        if future.exception()
    }
    if errors:
        Archive(tables.spark, settings.archive).report(
            "export",
            "failed",
            as_of=selection.as_of,
            written=[name for name in futures if name not in errors],
            errors={name: str(error) for name, error in errors.items()},
        )
        cause = next(iter(errors.values()))
        raise ExportError(f"could not write {', '.join(errors)}: {cause}") from cause
    return {name: future.result() for name, future in futures.items()}


def _export_scopes(
    tables: SourceTables,
    settings: ExportSettings,
    scopes: dict[str, Scope],
    as_of: datetime,
) -> list[ArchivedRun]:
    """Export multiple scopes in a single pass over the source tables."""
    watermarks = WatermarkStore(tables.spark, settings.state)
    plans = watermarks.plan(
        tables.tree, list(scopes.values()), settings.prefix, as_of, settings.full
    )
    root = Folder(tables.spark, settings.archive)
    subfolders = list(scopes)
    with root.staging() as staging_dir:
        write_results = _write_datasets(tables, settings, plans, staging_dir)

        def publish(index: int) -> ArchivedRun:
            scope_results = {name: write_results[name][index] for name in DATASETS}
            run = Archive(tables.spark, root / subfolders[index]).publish(
                plans[index], settings.prefix, scope_results
            )
            log.info(
                "archived %s: %s",
                run.folder,
                {name: result.records for name, result in scope_results.items()},
            )
            return run

        runs = [
            future.result()
            for future in run_concurrently(
                tables.spark, publish, range(len(plans))
            ).values()
        ]
    watermarks.advance([plan.state_key for plan in plans], as_of)
    return runs


def _deliver_runs(
    spark: SparkSession, settings: ExportSettings, keys_by_folder: Mapping[str, str]
) -> None:
    archive = Folder(spark, settings.archive)
    destination = Folder(spark, settings.destination)
    reports = [
        report
        for subfolder, key in keys_by_folder.items()
        for report in deliver_pending(
            Archive(spark, archive / subfolder), key, destination / subfolder
        )
    ]
    failures = [
        f"{report['run']}: {report['error']}"
        for report in reports
        if report["outcome"] == "failed"
    ]
    if failures:
        raise DeliveryError("; ".join(failures))


def retry_deliveries(spark: SparkSession, settings: ExportSettings) -> None:
    """Deliver the pending archived runs for these settings without re-extracting any data."""
    settings.validate()
    if not settings.destination:
        raise SettingsError("destination is missing")
    tables = settings.tables(spark)
    scopes = get_scopes_by_folder(tables, settings)
    keys = state_keys(tables.tree, list(scopes.values()), settings.prefix)
    _deliver_runs(spark, settings, dict(zip(scopes, keys, strict=True)))


def run_export(
    spark: SparkSession, settings: ExportSettings, as_of: datetime | None = None
) -> list[ArchivedRun]:
    """Run the export at ``as_of`` (default: now) and return one archived run per scope.

    Scopes without a watermark get a full run; the rest get a diff. A run is published only after all
    five datasets are written, and its watermark advances only after publishing. An interrupted job is
    therefore safe to rerun, with at-least-once delivery of changes. ``as_of`` becomes the new
    watermark, so if the source is a snapshot it must be the time that snapshot was taken.
    """
    settings.validate()
    run_time = settings.clock(as_of)
    tables = settings.tables(spark)
    if settings.reset:
        settings.definitions(spark).store(renew=True)
        WatermarkStore(spark, settings.state).reset()
    scopes = get_scopes_by_folder(tables, settings)
    runs = _export_scopes(tables, settings, scopes, run_time)
    if settings.destination:
        _deliver_runs(
            spark,
            settings,
            {folder: run.state_key for folder, run in zip(scopes, runs, strict=True)},
        )
    return runs


def preview_export(
    spark: SparkSession, settings: ExportSettings, as_of: datetime | None = None
) -> DataFrame:
    """Dry-run the export and return the job type, cutoff and record count per ``folder`` and ``dataset``.

    Nothing is archived and watermarks are unchanged. ``since`` is null for a full run.
    """
    settings.validate()
    tables = settings.tables(spark)
    scopes = get_scopes_by_folder(tables, settings)
    plans = WatermarkStore(spark, settings.state).plan(
        tables.tree,
        list(scopes.values()),
        settings.prefix,
        settings.clock(as_of),
        settings.full,
    )
    if settings.reset:
        plans = [replace(plan, previous_run=None) for plan in plans]
    plan_rows = [
        (index, folder, name, plan.job_type, plan.since)
        for index, (folder, plan) in enumerate(zip(scopes, plans, strict=True))
        for name in DATASETS
    ]

    def count_records(name: str) -> DataFrame:
        df = DATASETS[name].extract_scopes(tables, build_selection(plans))
        return df.groupBy("scope", lit(name).alias("dataset")).count()

    counts_df = union_all(
        [
            future.result()
            for future in run_concurrently(spark, count_records, DATASETS).values()
        ]
    )
    return (
        create_local_df(
            spark,
            plan_rows,
            "scope int, folder string, dataset string, job_type string, since timestamp",
        )
        .join(counts_df, ["scope", "dataset"], "left")
        .select(
            "folder",
            "dataset",
            "job_type",
            "since",
            zeroifnull("count").alias("records"),
        )
    )


def find_literal_mode_differences(
    tables: SourceTables, selection: Selection
) -> DataFrame:
    """Return the values that differ between default and literal mode, by ``dataset``, ``id`` and ``column_name``."""

    def pair_mode_values(name: str) -> DataFrame:
        dataset = DATASETS[name]
        columns = LITERAL_COLUMNS[name]
        changed_records = checkpoint_rows(dataset.changed(tables, selection))
        default_df, literal_df = (
            dataset.describe_some(
                tables, changed_records, selection.as_of, mode == "literal"
            ).selectExpr(
                f"{dataset.key} AS id",
                *(f"string({column}) AS {mode}_{column}" for column in columns),
            )
            for mode in ("default", "literal")
        )
        stack_args = ", ".join(
            f"'{column}', default_{column}, literal_{column}" for column in columns
        )
        unpivot_expr = f"stack({len(columns)}, {stack_args}) AS (column_name, default_value, literal_value)"
        return default_df.join(literal_df, "id").select(
            lit(name).alias("dataset"), "id", expr(unpivot_expr)
        )

    futures = run_concurrently(tables.spark, pair_mode_values, LITERAL_COLUMNS)
    return union_all([future.result() for future in futures.values()]).where(
        "NOT default_value <=> literal_value"
    )
