"""Change detection for exports: select the records in each scope that changed after its cutoff."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, greatest

from shelfmetrics.functions.times import as_utc, instant
from shelfmetrics.operators.holdings import live_items, live_loans
from shelfmetrics.operators.holds import filter_open_holds
from shelfmetrics.operators.org_tree import Scope
from shelfmetrics.sources.tables import SourceTables

# Cutoff for a full export. Records with no change timestamp are still excluded.
MIN_TIMESTAMP = datetime(1000, 1, 1, tzinfo=UTC)


@dataclass(frozen=True)
class Cutoff:
    """An exclusive lower bound on change timestamps. ``loans_since`` overrides ``since`` for loans."""

    since: datetime = MIN_TIMESTAMP
    loans_since: datetime | None = None

    def limit(self, of_loan: bool = False) -> datetime:
        """Return the UTC cutoff for loans if ``of_loan`` is set, otherwise the one for all other records."""
        return as_utc(self.loans_since if of_loan and self.loans_since else self.since)


@dataclass(frozen=True)
class Selection:
    """Scopes with one cutoff each, and a reference time. Selected rows have their scope's index in ``scope``.

    All scopes are processed in a single pass over the tables. ``as_of`` determines the current year (in
    its own time zone) and which holds have expired. It is not an upper bound on change timestamps.
    """

    scopes: Sequence[Scope]
    cutoffs: Sequence[Cutoff]
    as_of: datetime

    @classmethod
    def of(
        cls,
        scope: Scope,
        as_of: datetime,
        since: datetime = MIN_TIMESTAMP,
        loans_since: datetime | None = None,
    ) -> "Selection":
        """Create a selection for a single scope."""
        return cls([scope], [Cutoff(since, loans_since)], as_of)

    def in_scope(self, tables: SourceTables, df: DataFrame, unit_col: str) -> DataFrame:
        """Return the rows whose org unit in ``unit_col`` belongs to one of the scopes."""
        return tables.tree.with_scope(df, unit_col, self.scopes)

    def owned(self, tables: SourceTables) -> SourceTables:
        """Restrict the source tables to volumes owned in scope. Items and loans are scoped by their volume's owner."""
        return tables.replace(
            bib_volume=self.in_scope(tables, tables.bib_volume, "owning_lib")
        )

    def recent(self, time_col: Column | str, of_loan: bool = False) -> Column:
        """Return whether ``time_col`` is after the cutoff of the row's scope, or null for a null timestamp.

        The earliest cutoff is also compared as a literal to allow predicate pushdown.
        """
        time_col = col(time_col) if isinstance(time_col, str) else time_col
        cutoff_times = [cutoff.limit(of_loan) for cutoff in self.cutoffs]
        after_earliest = time_col > instant(min(cutoff_times))
        if len(set(cutoff_times)) == 1:
            return after_earliest
        return after_earliest & (
            time_col > array(*map(instant, cutoff_times))[col("scope")]
        )


def changed_bibs(tables: SourceTables, selection: Selection) -> DataFrame:
    """Return the ``id`` of titles with a non-deleted volume in scope, where the title or such a volume changed."""
    volume_edits = (
        selection.owned(tables)
        .bib_volume.where("NOT deleted")
        .groupBy(col("record").alias("id"), "scope")
        .agg(F.max("edit_date").alias("volume_edited"))
    )
    titles = volume_edits.join(tables.bib_record.select("id", "edit_date"), "id")
    return titles.where(
        selection.recent(greatest("edit_date", "volume_edited"))
    ).select("scope", "id")


def changed_items(tables: SourceTables, selection: Selection) -> DataFrame:
    """Return live items owned in scope, where the item or its volume changed."""
    is_changed = selection.recent(greatest("item_edited", "volume_edited"))
    return live_items(selection.owned(tables)).where(is_changed)


def changed_loans(tables: SourceTables, selection: Selection) -> DataFrame:
    """Return new loans of live items owned in scope, from any lending library. Check-ins do not count as changes."""
    earliest_cutoff = min(cutoff.limit(of_loan=True) for cutoff in selection.cutoffs)
    if earliest_cutoff > MIN_TIMESTAMP:
        tables = tables.lent_since(earliest_cutoff)
    return live_loans(selection.owned(tables), "scope").where(
        selection.recent("xact_start", of_loan=True)
    )


def changed_patrons(tables: SourceTables, selection: Selection) -> DataFrame:
    """Return updated, non-deleted patrons whose home library is in scope, keyed by ``patronid``."""
    patrons = selection.in_scope(tables, tables.patron.where("NOT deleted"), "home_ou")
    return patrons.where(selection.recent("last_update_time")).withColumnRenamed(
        "id", "patronid"
    )


def changed_holds(tables: SourceTables, selection: Selection) -> DataFrame:
    """Return new, open holds whose pickup library is in scope, keyed by ``hold_id``."""
    holds = selection.in_scope(
        tables, filter_open_holds(tables.hold_request, selection.as_of), "pickup_lib"
    )
    return holds.where(selection.recent("request_time")).withColumnRenamed(
        "id", "hold_id"
    )
