"""Rebuild the recipient's five typed tables using only the files of archived runs."""

import json
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from shelfmetrics.operators.changes import MIN_TIMESTAMP
from shelfmetrics.operators.datasets import DATASETS
from shelfmetrics.operators.joins import checkpoint_rows, union_all
from shelfmetrics.plans.archive import Archive, ArchivedRun
from shelfmetrics.plans.receiving import LOAN_NATURAL_KEY
from shelfmetrics.session import run_concurrently
from shelfmetrics.sources.delimited import format_delimited_line, parse_delimited
from shelfmetrics.sources.files import Folder, Location
from shelfmetrics.sources.schemas import SchemaMismatchError
from shelfmetrics.sources.stored_table import StoredTable

# Keys used to upsert a diff's rows. Delivered holds have no key, so they are append-only.
MERGE_KEYS = {
    "bibs": ["id"],
    "items": ["copyid"],
    "circs": LOAN_NATURAL_KEY,
    "patrons": ["patronid"],
    "holds": [],
}

# Bucket loans by checkout year: diffs contain recent loans, so compaction can skip the older buckets.
_BUCKET_EXPRESSIONS = {
    "circs": "pmod(zeroifnull(unix_seconds(checkout_date)) DIV (365 * 86400), 64)"
}


def _read_validated_rows(run: ArchivedRun, name: str) -> DataFrame:
    """Read a dataset's typed rows in one pass, validating the header, each line and the manifest's record count."""
    dataset = DATASETS[name]
    entry = run.entry(name)
    files = run.files(name)
    parsed = checkpoint_rows(
        parse_delimited(files.spark, files, dataset.schema).drop("line", "file"),
        broken=count("reason"),
    )
    if parsed.measures["broken"] or parsed.rows != entry.records:
        summary = f"{parsed.rows} lines, {parsed.measures['broken']} of them broken"
        raise SchemaMismatchError(
            f"{files} has {summary}, but its manifest lists {entry.records} records"
        )
    return parsed.frame.select("record.*", lit(entry.name).alias("name"))


class LoadedTables:
    """One stored table per dataset, with a ``name`` column identifying the archived dataset each row came from.

    A full run overwrites the tables. A diff replaces all existing rows with a matching merge key and inserts the rest.
    A run is marked as loaded once all five tables have committed it. Each table commits atomically and stays
    readable in the meantime, and loading again completes an interrupted run.
    """

    def __init__(self, spark: SparkSession, path: Location):
        self.spark = spark
        self.notes = Folder(spark, path) / "loaded_runs"
        self.tables = {
            name: StoredTable(
                spark,
                f"{path}/{name}",
                f"{dataset.schema}, name string",
                MERGE_KEYS[name],
                None,
                _BUCKET_EXPRESSIONS.get(name),
            )
            for name, dataset in DATASETS.items()
        }

    def _for_each(self, func: Callable[[str], object]) -> dict:
        return {
            name: future.result()
            for name, future in run_concurrently(self.spark, func, self.tables).items()
        }

    def _last_note(self) -> dict | None:
        marker_names = self.notes.names()
        return (
            json.loads(self.notes.read_text(marker_names[-1])) if marker_names else None
        )

    def _apply(self, run: ArchivedRun, last_marker: dict | None) -> None:
        is_full = run.job_type == "full"
        if not is_full and (
            last_marker is None
            or run.as_of < datetime.fromisoformat(last_marker["as_of"])
        ):
            raise SchemaMismatchError(
                f"the diff {run.name} does not follow on the loaded runs; a new full run is needed"
            )
        dfs = self._for_each(lambda name: _read_validated_rows(run, name))
        if is_full:
            self._for_each(lambda name: self.tables[name].replace(dfs[name]))
            commit_id = max(table.last_commit() for table in self.tables.values())
        else:
            # The commit ID makes retries idempotent for tables that applied this diff before an interruption.
            commit_id = last_marker["commit"] + 1
            self._for_each(lambda name: self.tables[name].upsert(dfs[name], commit_id))
        as_of = run.as_of.isoformat()
        marker = {
            "commit": commit_id,
            "as_of": as_of,
            "full_as_of": as_of if is_full else last_marker["full_as_of"],
        }
        self.notes.write_text(
            f"{commit_id:09d}-{run.name}",
            json.dumps(marker | {"state_key": run.state_key}),
        )

    def load(self, archive: Archive, state_key: str | None = None) -> list[ArchivedRun]:
        """Load and return the new, completed runs in ``as_of`` order, skipping those superseded by a full run.

        The tables hold a single scope; pass ``state_key`` if the archive has several. A run is rejected if it has a
        bad header, a wrong record count or a malformed line, including literal-mode tabs or line breaks inside values.
        A rejected run changes nothing and aborts the load, since applying later diffs would leave a gap.
        """
        last_marker = self._last_note()
        runs = archive.runs(
            except_for={
                marker_name.partition("-")[2] for marker_name in self.notes.names()
            }
        )
        scope_keys = {state_key, last_marker and last_marker["state_key"]} - {None} or {
            run.state_key for run in runs
        }
        if len(scope_keys) > 1:
            raise SchemaMismatchError(
                f"the tables can hold only one of the scopes {', '.join(sorted(scope_keys))}"
            )
        scope_runs = [run for run in runs if run.state_key in scope_keys]
        loaded_full_as_of = (
            datetime.fromisoformat(last_marker["full_as_of"])
            if last_marker
            else MIN_TIMESTAMP
        )
        latest_full_as_of = max(
            [
                loaded_full_as_of,
                *(run.as_of for run in scope_runs if run.job_type == "full"),
            ]
        )
        pending_runs = [run for run in scope_runs if run.as_of >= latest_full_as_of]
        pending_runs.sort(key=lambda run: (run.as_of, run.job_type != "full"))
        for run in pending_runs:
            self._apply(run, self._last_note())
        return pending_runs

    def lines(self, time_zone: str = "UTC") -> DataFrame:
        """Return every stored row as a ``line`` in the delivery format, with its ``dataset`` and ``name``."""

        def format_lines(name: str) -> DataFrame:
            df = self.tables[name].read()
            line = format_delimited_line(df, DATASETS[name].columns, zone=time_zone)
            return df.select(lit(name).alias("dataset"), "name", line.alias("line"))

        return union_all([format_lines(name) for name in self.tables])
