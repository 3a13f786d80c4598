"""Per-scope watermarks, which record the last export time and determine what the next run covers."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import SparkSession
from pyspark.sql.functions import col, unix_micros

from shelfmetrics.functions.times import as_utc, from_micros, subtract_years
from shelfmetrics.operators.changes import MIN_TIMESTAMP, Cutoff, Selection
from shelfmetrics.operators.org_tree import OrgTree, Scope
from shelfmetrics.session import create_local_df
from shelfmetrics.sources.files import Location
from shelfmetrics.sources.stored_table import StoredTable

# A diff starts this long before the watermark to capture changes that were still uncommitted at that time.
WATERMARK_OVERLAP = timedelta(hours=5)

# Years of loan history in a forced full export. A scope's initial export includes the entire history.
LOAN_HISTORY_YEARS = 3

_WATERMARK_SCHEMA = "state_key string, last_run timestamp"


@dataclass(frozen=True)
class RunPlan:
    """The extraction window for one run of a scope. The time zone of ``as_of`` sets the run date and current year."""

    scope: Scope
    state_key: str
    previous_run: datetime | None
    as_of: datetime
    forced: bool = False

    @property
    def since(self) -> datetime | None:
        """The cutoff timestamp for a diff, or ``None`` for a full run."""
        return (
            None
            if self.forced or self.previous_run is None
            else self.previous_run - WATERMARK_OVERLAP
        )

    @property
    def job_type(self) -> str:
        """``full`` or ``diff``."""
        return "full" if self.since is None else "diff"

    @property
    def cutoff(self) -> Cutoff:
        """The lower time bounds used to filter the datasets."""
        loans_since = (
            subtract_years(self.as_of, LOAN_HISTORY_YEARS) if self.forced else None
        )
        return Cutoff(self.since or MIN_TIMESTAMP, loans_since)


def build_selection(plans: Sequence[RunPlan]) -> Selection:
    """Combine run plans that share an ``as_of`` time into a single selection."""
    return Selection(
        [plan.scope for plan in plans], [plan.cutoff for plan in plans], plans[0].as_of
    )


def state_keys(tree: OrgTree, scopes: Sequence[Scope], prefix: str) -> list[str]:
    """Return the watermark key for each scope, in input order."""
    return [row.state_key for row in sorted(tree.state_keys(scopes, prefix).collect())]


class WatermarkStore:
    """Persists one watermark per prefix and resolved scope."""

    def __init__(self, spark: SparkSession, path: Location):
        self.table = StoredTable(spark, path, _WATERMARK_SCHEMA, key=["state_key"])

    def plan(
        self,
        tree: OrgTree,
        scopes: Sequence[Scope],
        prefix: str,
        as_of: datetime,
        force_full: bool = False,
    ) -> list[RunPlan]:
        """Resolve the scopes and build a run plan for each from its watermark."""
        keys = state_keys(tree, scopes, prefix)
        watermarks = self.read(keys)
        return [
            RunPlan(scope, key, watermarks.get(key), as_of, force_full)
            for scope, key in zip(scopes, keys, strict=True)
        ]

    def read(self, keys: Sequence[str]) -> dict[str, datetime]:
        """Return the watermarks for the given keys, omitting keys that have none."""
        watermarks_df = self.table.read().where(col("state_key").isin(*keys))
        rows = watermarks_df.select("state_key", unix_micros("last_run")).collect()
        return {key: from_micros(micros) for key, micros in rows}

    def advance(self, keys: Sequence[str], watermark: datetime) -> None:
        """Atomically upsert the watermark for the given keys, leaving other keys unchanged."""
        rows = [(key, as_utc(watermark)) for key in dict.fromkeys(keys)]
        self.table.upsert(
            create_local_df(self.table.spark, rows, _WATERMARK_SCHEMA).coalesce(1)
        )

    def reset(self) -> None:
        """Delete all watermarks so that each scope's next run is an initial export."""
        self.table.replace(create_local_df(self.table.spark, [], _WATERMARK_SCHEMA))
