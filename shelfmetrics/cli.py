"""Command-line interface for exporting, delivering, ingesting and mirroring source data, loading runs, and querying."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame

from shelfmetrics.operators.datasets import DATASETS
from shelfmetrics.plans.archive import Archive
from shelfmetrics.plans.erasure import erase_patrons
from shelfmetrics.plans.export import (
    DeliveryError,
    ExportError,
    list_archives,
    preview_export,
    retry_deliveries,
    run_export,
)
from shelfmetrics.plans.following import stream_change_feed
from shelfmetrics.plans.loading import LoadedTables
from shelfmetrics.plans.point_lookups import lookup_by_ids
from shelfmetrics.plans.receiving import verify_run
from shelfmetrics.plans.settings import ExportSettings, SettingsError, read_settings
from shelfmetrics.queries.registry import QUERIES
from shelfmetrics.session import build_session
from shelfmetrics.sources.schemas import SchemaMismatchError
from shelfmetrics.sources.warehouse import TABLE_KEYS, Warehouse
from shelfmetrics.streaming.live_table import read_stream


def _export(options: argparse.Namespace) -> int:
    settings = read_settings(options.settings)
    settings = replace(
        settings,
        full=settings.full or options.full,
        reset=settings.reset or options.reset,
    )
    if options.dry_run:
        for row in sorted(
            preview_export(build_session(), settings, options.as_of).collect()
        ):
            print(f"{row.folder or '.'}\t{row.dataset}\t{row.job_type}\t{row.records}")
        return 0
    for run in run_export(build_session(), settings, options.as_of):
        for entry in run.entries:
            print(f"{run.folder}/{entry.name}\t{entry.records}")
    return 0


def _deliver(options: argparse.Namespace) -> int:
    settings = read_settings(options.settings)
    retry_deliveries(build_session(), settings)
    return 0


def _verify(options: argparse.Namespace) -> int:
    archive_dir, _, run_name = options.run.rstrip("/").rpartition("/")
    results = verify_run(
        Archive(build_session(), archive_dir or ".").run(run_name)
    ).collect()
    for result in results:
        print(
            "\t".join(f"{column}={value}" for column, value in result.asDict().items())
        )
    return 0 if all(result.sound for result in results) else 1


def _open_warehouse(settings: ExportSettings) -> Warehouse:
    if not settings.warehouse:
        raise SettingsError("warehouse is missing")
    return Warehouse(build_session(), settings.warehouse)


def _ingest(options: argparse.Namespace) -> int:
    settings = read_settings(options.settings)
    warehouse = _open_warehouse(settings)
    snapshot = warehouse.land(
        settings.source_tables(warehouse.spark),
        options.layouts or TABLE_KEYS,
        options.buckets,
    )
    print(snapshot.root / snapshot.name)
    return 0


def _follow(options: argparse.Namespace) -> int:
    settings = read_settings(options.settings)
    stream_change_feed(
        settings,
        read_stream(build_session(), "source_change", options.feed),
        options.every,
    )
    return 0


def _load(options: argparse.Namespace) -> int:
    spark = build_session()
    for run in LoadedTables(spark, options.tables).load(
        Archive(spark, options.archive), options.state_key
    ):
        print(run.name)
    return 0


def _erase(options: argparse.Namespace) -> int:
    settings = read_settings(options.settings)
    spark = build_session()
    patrons = (
        spark.read.parquet(options.ids)
        if options.ids
        else settings.tables(spark).patron.where("deleted")
    )
    for archive in list_archives(spark, settings):
        for run, counts in erase_patrons(archive, patrons).items():
            print(f"{archive.folder / run}\t{counts['patrons']}\t{counts['circs']}")
    return 0


def _output_result(result: DataFrame, output: str | None) -> int:
    if output:
        result.write.parquet(output)
    else:
        result.show()
    return 0


def _query(options: argparse.Namespace) -> int:
    query = QUERIES[options.name]
    if options.quarantine and "quarantine" not in inspect.signature(query).parameters:
        raise SettingsError(f"{options.name} quarantines nothing")
    paths = (
        [options.source, options.quarantine] if options.quarantine else [options.source]
    )
    return _output_result(query(build_session(), *paths), options.output)


def _sql(options: argparse.Namespace) -> int:
    settings = read_settings(options.settings)
    spark = build_session()
    result = settings.definitions(spark).query(
        settings.tables(spark), settings.clock(options.as_of), options.statement
    )
    return _output_result(result, options.output)


def _lookup(options: argparse.Namespace) -> int:
    settings = read_settings(options.settings)
    warehouse = _open_warehouse(settings)
    dataset = DATASETS[options.dataset]
    snapshot = warehouse.latest()
    tables = snapshot.over(settings.source_tables(warehouse.spark))
    return _output_result(
        lookup_by_ids(
            snapshot, tables, dataset, options.ids, settings.clock(options.as_of)
        ),
        options.output,
    )


def _add_copy_commands(add_command: Callable[..., argparse.ArgumentParser]) -> None:
    land = add_command("land", help="copy the source into the warehouse")
    land.add_argument("settings", help="a TOML file")
    land.add_argument(
        "--layouts",
        nargs="+",
        choices=TABLE_KEYS,
        metavar="LAYOUT",
        help=f"only some of {', '.join(TABLE_KEYS)}",
    )
    land.add_argument(
        "--buckets", type=int, help="the buckets of items, patrons and their loans"
    )
    land.set_defaults(command=_ingest)

    follow = add_command(
        "follow",
        help="keep the mirror and the stored usage current from the feed of edits",
    )
    follow.add_argument("settings", help="a TOML file")
    follow.add_argument(
        "feed", help="the folder in which the feed's Parquet files arrive"
    )
    follow.add_argument(
        "--every",
        help="an interval such as '5 minutes'; without it, stop when all is applied",
    )
    follow.set_defaults(command=_follow)

    load = add_command(
        "load", help="load the new runs of an archive or inbox into five typed tables"
    )
    load.add_argument("archive", help="the folder of the runs")
    load.add_argument("tables", help="the folder of the tables")
    load.add_argument(
        "--state-key", help="the scope to load, if the runs are of several"
    )
    load.set_defaults(command=_load)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="shelfmetrics", description="Exports and reports for libraries."
    )
    parser.add_argument("--verbose", action="store_true", help="log each step")
    subparsers = parser.add_subparsers(required=True, metavar="command")

    export = subparsers.add_parser(
        "export", help="export what changed since the last run"
    )
    export.add_argument("settings", help="a TOML file")
    export.add_argument(
        "--full",
        action="store_true",
        help="export everything, with three years of loans",
    )
    export.add_argument(
        "--reset",
        action="store_true",
        help="first erase all marks and renew the SQL definitions",
    )
    export.add_argument(
        "--dry-run", action="store_true", help="only count what would be exported"
    )
    export.add_argument(
        "--as-of",
        type=datetime.fromisoformat,
        help="when the source was copied (UTC; default: now)",
    )
    export.set_defaults(command=_export)

    deliver = subparsers.add_parser(
        "deliver", help="deliver the archived runs that the recipient lacks"
    )
    deliver.add_argument("settings", help="a TOML file")
    deliver.set_defaults(command=_deliver)

    verify = subparsers.add_parser(
        "verify", help="check a run's files against its manifest"
    )
    verify.add_argument("run", help="the folder of an archived or delivered run")
    verify.set_defaults(command=_verify)

    erase = subparsers.add_parser("erase", help="erase patrons from all archived runs")
    erase.add_argument("settings", help="a TOML file")
    erase.add_argument(
        "--ids",
        help="a Parquet table with the column id (default: the source's deleted patrons)",
    )
    erase.set_defaults(command=_erase)

    _add_copy_commands(subparsers.add_parser)

    lookup = subparsers.add_parser(
        "lookup", help="describe a few records from the warehouse"
    )
    lookup.add_argument("settings", help="a TOML file")
    lookup.add_argument("dataset", choices=DATASETS)
    lookup.add_argument("ids", type=int, nargs="+")
    lookup.add_argument(
        "--as-of", type=datetime.fromisoformat, help="the clock (UTC; default: now)"
    )
    lookup.add_argument(
        "--output", help="a new Parquet folder; without it, the first rows are shown"
    )
    lookup.set_defaults(command=_lookup)

    query = subparsers.add_parser(
        "query",
        help="run a ready-made query",
        epilog="\n".join(
            f"{name}: {inspect.getdoc(function)}" for name, function in QUERIES.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    query.add_argument("name", choices=QUERIES, metavar="name")
    query.add_argument("source", help="the folder of the source tables")
    query.add_argument(
        "--output", help="a new Parquet folder; without it, the first rows are shown"
    )
    query.add_argument(
        "--quarantine", help="the table for rows that the query sets aside"
    )
    query.set_defaults(command=_query)

    sql = subparsers.add_parser(
        "sql", help="run a statement over the stored SQL definitions"
    )
    sql.add_argument("settings", help="a TOML file")
    sql.add_argument("statement")
    sql.add_argument(
        "--as-of", type=datetime.fromisoformat, help="the clock (UTC; default: now)"
    )
    sql.add_argument(
        "--output", help="a new Parquet folder; without it, the first rows are shown"
    )
    sql.set_defaults(command=_sql)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 0 for success, 1 for failure and 2 for invalid settings."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(
        logging.INFO if options.verbose else logging.WARNING
    )
    try:
        return options.command(options)
    except (
        SettingsError,
        SchemaMismatchError,
        ExportError,
        DeliveryError,
        OSError,
    ) as error:
        print(f"error: {error}", file=sys.stderr)
        return 2 if isinstance(error, SettingsError) else 1
