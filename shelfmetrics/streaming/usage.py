"""Item and patron usage metrics, maintained incrementally from loan changes."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import any_value, col, count, expr, lit, struct
from pyspark.sql.streaming import StreamingQuery

from shelfmetrics.functions.times import local_year
from shelfmetrics.operators.joins import Checkpoint, checkpoint_rows, union_all
from shelfmetrics.operators.versions import get_latest_versions
from shelfmetrics.sources.files import Location
from shelfmetrics.sources.schemas import SchemaMismatchError
from shelfmetrics.sources.stored_table import StoredTable
from shelfmetrics.sources.tables import SourceTables
from shelfmetrics.streaming.live_table import start_batch_stream

# Maps each entity kind to the loan column that holds its key.
ENTITY_KEY_COLUMNS = {"item": "target_copy", "patron": "usr"}

# Maps each max-timestamp column to the column counting the loans that can contribute to it.
_TIMESTAMP_TO_COUNT_COLUMN = {
    "last_checkout": "circ_count",
    "last_checkin_date": "circ_count",
    "due_date": "due_count",
}
_COUNT_COLUMNS = ["circ_count", "due_count"]
_METRIC_COLUMNS = [*_COUNT_COLUMNS, "loans_by_year", *_TIMESTAMP_TO_COUNT_COLUMN]

_SCHEMA = (
    "kind string, id bigint, circ_count bigint, due_count bigint, loans_by_year map<int,bigint>, "
    "last_checkout timestamp, last_checkin_date timestamp, due_date timestamp, "
    "target_copy bigint, usr bigint, change_id bigint"
)

# Loans are bucketed by large id ranges. Most changes affect recent loans, so a batch reads only a few buckets.
_METRIC_BUCKETS = {"item": 0, "patron": 1}
_LOAN_BUCKETS = range(2, 66)
_BUCKET_EXPR = f"""CASE kind
    {" ".join(f"WHEN '{kind}' THEN {bucket}" for kind, bucket in _METRIC_BUCKETS.items())}
    ELSE {_LOAN_BUCKETS.start} + pmod(shiftright(id, 24), {len(_LOAN_BUCKETS)})
END"""

_TIME_ZONE_FILE = "_time_zone"


def _get_loan_contributions(loans_df: DataFrame) -> DataFrame:
    """Select the values that each loan contributes to its item and patron metrics."""
    return loans_df.selectExpr(
        *("'loan' AS kind", "id", "change_id", *ENTITY_KEY_COLUMNS.values()),
        "xact_start AS last_checkout",
        "xact_finish AS last_checkin_date",
        "if(xact_finish IS NULL, due_date, NULL) AS due_date",
    )


def _aggregate_usage(
    contributions_df: DataFrame,
    time_zone: str,
    kinds: Collection[str] = tuple(ENTITY_KEY_COLUMNS),
) -> DataFrame:
    """Aggregate loan contributions into usage metrics per ``kind`` and ``id``."""
    stack_args = ", ".join(f"'{kind}', {ENTITY_KEY_COLUMNS[kind]}" for kind in kinds)
    max_timestamps = [
        F.max(ts_col).alias(ts_col) for ts_col in _TIMESTAMP_TO_COUNT_COLUMN
    ]
    by_year_expr = "map_from_entries(collect_list(struct(year, circ_count)) FILTER (WHERE year IS NOT NULL))"
    return (
        contributions_df.selectExpr(
            f"stack({len(kinds)}, {stack_args}) AS (kind, id)",
            *_TIMESTAMP_TO_COUNT_COLUMN,
        )
        .where("id IS NOT NULL")
        .groupBy("kind", "id", local_year("last_checkout", time_zone).alias("year"))
        .agg(
            count("*").alias("circ_count"),
            count("due_date").alias("due_count"),
            *max_timestamps,
        )
        .groupBy("kind", "id")
        .agg(
            *(F.sum(count_col).alias(count_col) for count_col in _COUNT_COLUMNS),
            expr(by_year_expr).alias("loans_by_year"),
            *max_timestamps,
        )
    )


def _apply_usage_deltas(
    current_df: DataFrame, retracted_df: DataFrame, added_df: DataFrame
) -> DataFrame:
    """Update the current metrics by subtracting the retracted aggregates and adding the new ones.

    Counts are always exact. A row is flagged ``unsure`` if one of its max timestamps was retracted, no equal or
    later value was added, and unchanged loans remain. That maximum must be recomputed from the loan history.
    """
    inputs = {"before": current_df, "lost": retracted_df, "gained": added_df}
    struct_dfs = [
        df.select("kind", "id", struct(*_METRIC_COLUMNS).alias(name))
        for name, df in inputs.items()
    ]
    combined_df = (
        union_all(struct_dfs)
        .groupBy("kind", "id")
        .agg(*(any_value(name, True).alias(name) for name in inputs))
    )

    def unchanged_count_expr(count_col: str) -> str:
        return f"zeroifnull(before.{count_col}) - zeroifnull(lost.{count_col})"

    def merge_yearly_counts(left: str, operator: str, right: str) -> str:
        merge_expr = f"(year, a, b) -> zeroifnull(a) {operator} zeroifnull(b)"
        return f"map_zip_with(coalesce({left}, map()), coalesce({right}, map()), {merge_expr})"

    by_year_expr = merge_yearly_counts(
        merge_yearly_counts("before.loans_by_year", "-", "lost.loans_by_year"),
        "+",
        "gained.loans_by_year",
    )
    retained_max = {
        ts_col: f"if({unchanged_count_expr(count_col)} > 0, before.{ts_col}, NULL)"
        for ts_col, count_col in _TIMESTAMP_TO_COUNT_COLUMN.items()
    }
    recompute_conditions = (
        f"(lost.{ts_col} = {retained_max[ts_col]} AND (gained.{ts_col} >= lost.{ts_col}) IS NOT TRUE)"
        for ts_col in _TIMESTAMP_TO_COUNT_COLUMN
    )
    return combined_df.selectExpr(
        "kind",
        "id",
        *(
            f"{unchanged_count_expr(count_col)} + zeroifnull(gained.{count_col}) AS {count_col}"
            for count_col in _COUNT_COLUMNS
        ),
        f"map_filter({by_year_expr}, (year, loans) -> loans > 0) AS loans_by_year",
        *(
            f"greatest({retained_max[ts_col]}, gained.{ts_col}) AS {ts_col}"
            for ts_col in _TIMESTAMP_TO_COUNT_COLUMN
        ),
        f"({' OR '.join(recompute_conditions)}) IS TRUE AS unsure",
    )


class StoredUsage:
    """Usage metrics for every item and patron with a loan, stored alongside each loan's contribution.

    A new version of a loan retracts the previous contribution and adds its own, so counts and timestamps can
    decrease. Loans and metrics are updated in a single commit, and only newer versions are applied. Out-of-order
    changes, duplicates and replayed batches therefore do not affect the result, and the stream is stateless.

    Loans are counted per calendar year, so the metrics support any as-of time in the time zone used for seeding.
    """

    def __init__(self, spark: SparkSession, path: Location):
        self.table = StoredTable(
            spark, path, _SCHEMA, ["kind", "id"], "circ_count = 0", _BUCKET_EXPR
        )

    def time_zone(self) -> str:
        """Return the time zone used to assign loans to calendar years."""
        if self.table.last_commit() < 0:
            raise SchemaMismatchError(f"{self.table.folder} holds no usage figures yet")
        return self.table.folder.read_text(_TIME_ZONE_FILE)

    def seed(self, source: SourceTables, time_zone: str = "UTC") -> None:
        """Backfill the metrics from the full loan history, unless the table is already seeded."""
        if self.table.last_commit() < 0:
            self.table.folder.write_text(_TIME_ZONE_FILE, time_zone, overwrite=True)
            contributions_df = _get_loan_contributions(
                source.circulation.withColumn("change_id", lit(None))
            )
            self.table.replace(
                union_all(
                    [contributions_df, _aggregate_usage(contributions_df, time_zone)]
                )
            )

    def _recounted(
        self,
        kind: str,
        updated_metrics: Checkpoint,
        changes: Checkpoint,
        time_zone: str,
    ) -> DataFrame:
        """Recompute the ``unsure`` metrics of one kind from the loan history, filtering the scan by their keys."""
        stale_df = updated_metrics.frame.where(f"unsure AND kind = '{kind}'")
        keys_df = updated_metrics.hinted(
            stale_df.selectExpr(f"id AS {ENTITY_KEY_COLUMNS[kind]}")
        )
        stored_df = self.table.read(_LOAN_BUCKETS).join(
            keys_df, ENTITY_KEY_COLUMNS[kind], "semi"
        )
        unchanged_df = stored_df.join(
            changes.hinted(changes.frame.select("id")), "id", "anti"
        )
        changed_df = changes.frame.select("new.*").join(
            keys_df, ENTITY_KEY_COLUMNS[kind], "semi"
        )
        return _aggregate_usage(
            union_all([unchanged_df, changed_df]), time_zone, [kind]
        )

    def apply(self, batch_df: DataFrame) -> None:
        """Apply the loan changes in a change feed batch, updating only each loan's old and new item and patron."""
        time_zone = self.time_zone()
        incoming = checkpoint_rows(
            _get_loan_contributions(get_latest_versions(batch_df, "circulation"))
        )
        stored_df = incoming.restrict(
            self.table.read(self.table.buckets_of(incoming.frame)), "id", "id"
        )
        new_df = incoming.frame.selectExpr("id", "struct(*) AS new")
        old_df = stored_df.selectExpr("id", "struct(*) AS old")
        changes = checkpoint_rows(
            new_df.join(old_df, "id", "left").where(
                "(old.change_id >= new.change_id) IS NOT TRUE"
            )
        )
        if not changes.rows:
            return
        retracted_df, added_df = (
            _aggregate_usage(changes.frame.select(f"{version}.*"), time_zone)
            for version in ("old", "new")
        )
        deltas = checkpoint_rows(
            retracted_df.withColumn("is_lost", lit(True)).union(
                added_df.withColumn("is_lost", lit(False))
            )
        )
        current_df = self.table.read(_METRIC_BUCKETS.values())
        current_df = current_df.join(
            deltas.hinted(deltas.frame.select("kind", "id")), ["kind", "id"], "semi"
        )
        updated_metrics = checkpoint_rows(
            _apply_usage_deltas(
                current_df,
                deltas.frame.where("is_lost"),
                deltas.frame.where("NOT is_lost"),
            ),
            **{
                kind: expr(f"count_if(unsure AND kind = '{kind}')")
                for kind in ENTITY_KEY_COLUMNS
            },
        )
        recomputed_dfs = [
            self._recounted(kind, updated_metrics, changes, time_zone)
            for kind in ENTITY_KEY_COLUMNS
            if updated_metrics.measures[kind]
        ]
        self.table.upsert(
            union_all(
                [
                    changes.frame.select("new.*"),
                    updated_metrics.frame.where("NOT unsure"),
                    *recomputed_dfs,
                ]
            )
        )

    def start(self, feed_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the query, triggering at ``every`` (e.g. ``"5 minutes"``) or with ``availableNow`` if unset."""
        return start_batch_stream(
            feed_df, lambda batch_df, _: self.apply(batch_df), self.table.folder, every
        )

    def read(self, year: int) -> DataFrame:
        """Return all-time, ``year`` and previous-year loan counts and the latest timestamps per ``kind`` and ``id``."""
        return self.table.read(_METRIC_BUCKETS.values()).selectExpr(
            *("kind", "id", "circ_count"),
            f"zeroifnull(try_element_at(loans_by_year, {year:d})) AS ytd_circ_count",
            f"zeroifnull(try_element_at(loans_by_year, {year - 1:d})) AS prev_year_circ_count",
            *_TIMESTAMP_TO_COUNT_COLUMN,
        )

    def over(self, source: SourceTables) -> SourceTables:
        """Return ``source`` with usage lookups served from these precomputed metrics instead of the loan history."""
        metrics_by_key = {
            key: self.table.read([_METRIC_BUCKETS[kind]]).select(
                col("id").alias(key), *_METRIC_COLUMNS
            )
            for kind, key in ENTITY_KEY_COLUMNS.items()
        }
        return source.with_shortcuts(usage=metrics_by_key, usage_zone=self.time_zone())
