"""Archive of completed runs, with status reports for exports and deliveries.

::

    library_diff_2025-09-01/               later runs on the same day get 0, 1, ... appended to each name
        library_diff_bibs_2025-09-01/      one folder of part files per dataset
        ...
        manifest.json                      record counts, and the size and checksum of every file
    reports/
    receipts/                              per recipient, an empty marker file for each delivered run
"""

import itertools
import json
import uuid
from collections.abc import Container, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shelfmetrics.functions.times import as_utc
from shelfmetrics.operators.datasets import DATASETS
from shelfmetrics.operators.joins import union_all
from shelfmetrics.plans.marks import RunPlan
from shelfmetrics.session import create_local_df
from shelfmetrics.sources.delimited import WriteResult, read_data_lines, header
from shelfmetrics.sources.files import Folder, Location

MANIFEST_FILENAME = "manifest.json"

_MANIFEST_SCHEMA = (
    "dataset string, name string, job_type string, since timestamp, as_of timestamp, "
    "state_key string, header string, records bigint"
)


@dataclass(frozen=True)
class ManifestEntry:
    """Metadata for one dataset of a completed run. ``since`` is its cutoff; ``files`` holds per-file statistics."""

    dataset: str
    name: str
    job_type: str
    since: datetime
    as_of: datetime
    state_key: str
    header: str
    records: int
    files: dict[str, dict] = field(default_factory=dict)

    @classmethod
    def from_json(cls, data: dict) -> "ManifestEntry":
        """Deserialize an entry from its stored JSON representation."""
        return cls(
            **data
            | {key: datetime.fromisoformat(data[key]) for key in ("since", "as_of")}
        )

    def summary(self) -> dict:
        """Return the entry as a dict, excluding ``files``."""
        return {name: value for name, value in asdict(self).items() if name != "files"}


def _to_json(value: object) -> str:
    return json.dumps(value, indent=2, default=datetime.isoformat) + "\n"


@dataclass(frozen=True)
class ArchivedRun:
    """A completed run stored in an archive."""

    archive: "Archive"
    name: str
    entries: Sequence[ManifestEntry]

    @property
    def folder(self) -> Folder:
        """The folder containing the run's datasets and manifest."""
        return self.archive.folder / self.name

    @property
    def state_key(self) -> str:
        """The key identifying the exported prefix and scope."""
        return self.entries[0].state_key

    @property
    def job_type(self) -> str:
        """``full`` or ``diff``."""
        return self.entries[0].job_type

    @property
    def as_of(self) -> datetime:
        """The run's as-of timestamp."""
        return self.entries[0].as_of

    def entry(self, dataset: str) -> ManifestEntry:
        """Return the manifest entry for a dataset."""
        return next(entry for entry in self.entries if entry.dataset == dataset)

    def files(self, dataset: str) -> Folder:
        """Return the folder containing a dataset's files."""
        return self.folder / self.entry(dataset).name

    def amend(self, entries: Iterable[ManifestEntry]) -> None:
        """Atomically rewrite the manifest, upserting the given entries by dataset."""
        entries_by_dataset = {
            entry.dataset: asdict(entry) for entry in (*self.entries, *entries)
        }
        self.folder.write_text(
            MANIFEST_FILENAME,
            _to_json(list(entries_by_dataset.values())),
            overwrite=True,
        )

    def manifest(self) -> DataFrame:
        """Return the manifest as a DataFrame with one row per dataset."""
        rows = [entry.summary().values() for entry in self.entries]
        return create_local_df(self.folder.spark, rows, _MANIFEST_SCHEMA)

    def lines(self) -> DataFrame:
        """Return every record as a raw ``line``, with its ``dataset`` and that dataset's ``name``."""
        return union_all(
            [
                read_data_lines(
                    self.folder.spark,
                    self.folder / entry.name,
                    entry.header.split("\t"),
                ).select(
                    lit(entry.dataset).alias("dataset"),
                    lit(entry.name).alias("name"),
                    "line",
                )
                for entry in self.entries
            ]
        )


class Archive:
    """A folder of runs. Runs are never overwritten and are immutable except for patron erasure."""

    def __init__(self, spark: SparkSession, path: Location):
        self.folder = Folder(spark, path)

    def publish(
        self, plan: RunPlan, prefix: str, written: Mapping[str, WriteResult]
    ) -> ArchivedRun:
        """Publish the written datasets and their manifest under unique names, with a single atomic rename."""
        base_name = f"{prefix}_{plan.job_type}"
        run_date = plan.as_of.date().isoformat()
        suffixes = itertools.chain(
            [run_date], (f"{run_date}{number}" for number in itertools.count())
        )
        existing_names = self.folder.names()
        suffix = next(
            candidate
            for candidate in suffixes
            if f"{base_name}_{candidate}" not in existing_names
        )
        entries = [
            ManifestEntry(
                dataset=name,
                name=f"{base_name}_{name}_{suffix}",
                job_type=plan.job_type,
                since=plan.cutoff.limit(of_loan=name == "circs"),
                as_of=as_utc(plan.as_of),
                state_key=plan.state_key,
                header=header(dataset.columns),
                records=written[name].records,
                files=written[name].files,
            )
            for name, dataset in DATASETS.items()
        ]
        run = ArchivedRun(self, f"{base_name}_{suffix}", entries)
        with self.folder.staging() as staging_dir:
            for entry in entries:
                written[entry.dataset].folder.move_to(
                    staging_dir / run.name / entry.name
                )
            (staging_dir / run.name).write_text(
                MANIFEST_FILENAME, _to_json([asdict(entry) for entry in entries])
            )
            (staging_dir / run.name).move_to(run.folder)
        return run

    def run(self, name: str) -> ArchivedRun:
        """Load a completed run by its folder name."""
        raw_entries = json.loads((self.folder / name).read_text(MANIFEST_FILENAME))
        return ArchivedRun(
            self, name, [ManifestEntry.from_json(entry) for entry in raw_entries]
        )

    def runs(self, except_for: Container[str] = ()) -> list[ArchivedRun]:
        """List completed runs, oldest first. Runs in ``except_for`` are skipped without reading their manifests."""
        names = [name for name in self.folder.names() if name not in except_for]
        runs = [
            self.run(name)
            for name in names
            if (self.folder / name / MANIFEST_FILENAME).exists()
        ]
        return sorted(runs, key=lambda run: (run.as_of, len(run.name), run.name))

    def report(self, step: str, outcome: str, **details: object) -> dict:
        """Write a monitoring report with the outcome of an export, delivery or erasure, and return it."""
        now = datetime.now(UTC)
        report_json = _to_json(
            {"step": step, "outcome": outcome, "reported_at": now, **details}
        )
        filename = f"{now:%Y%m%dT%H%M%S%f}-{step}-{outcome}-{uuid.uuid4().hex[:8]}.json"
        (self.folder / "reports").write_text(filename, report_json)
        return json.loads(report_json)

    def reports(self) -> list[dict]:
        """Return all reports, oldest first."""
        reports_dir = self.folder / "reports"
        return [
            json.loads(reports_dir.read_text(filename))
            for filename in reports_dir.names()
        ]
