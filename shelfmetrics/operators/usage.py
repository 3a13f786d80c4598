"""Item and patron usage metrics, each computed with a single partial aggregation of its fact table."""

from collections.abc import Sequence
from datetime import datetime
from zoneinfo import ZoneInfo

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    max_by,
    struct,
    try_element_at,
    zeroifnull,
)

from shelfmetrics.functions.times import as_utc, in_year_sql
from shelfmetrics.operators.joins import broadcast_if_small
from shelfmetrics.sources.schemas import SchemaMismatchError
from shelfmetrics.sources.tables import BucketedLoans, SourceTables

ITEM_COUNT_COLUMNS = ["ytd_circ_count", "circ_count"]
PATRON_COUNT_COLUMNS = [
    "patron_circ_ytd",
    "patron_prev_year_circ_count",
    "patron_circ_count",
]
ADDRESS_COLUMNS = ("street1", "street2", "city", "state", "zip")
PATRON_STATUS_SQL = (
    "if(barred, 'barred', if(deleted, 'deleted', if(active, 'active', 'inactive')))"
)


def _fill_null_counts(df: DataFrame, count_cols: Sequence[str]) -> DataFrame:
    return df.withColumns({name: zeroifnull(name) for name in count_cols})


def join_metrics(
    df: DataFrame, metrics_df: DataFrame, key: str, count_cols: Sequence[str]
) -> DataFrame:
    """Left-join metrics onto rows with a unique ``key``. Unmatched rows get 0 for counts and null otherwise."""
    return _fill_null_counts(df.join(metrics_df, key, "left"), count_cols)


def item_aggregates_sql(this_year_predicate: str) -> list[str]:
    """Return SQL aggregates over an item's loans: latest checkout and check-in, current due date and loan counts.

    A loan ends when it is closed, which can be later than when the item is returned.
    """
    return [
        "max(xact_start) AS last_checkout",
        "max(xact_finish) AS last_checkin_date",
        "max(if(xact_finish IS NULL, due_date, NULL)) AS due_date",
        f"count_if({this_year_predicate}) AS ytd_circ_count",
        "count(target_copy) AS circ_count",
    ]


def patron_aggregates_sql(
    this_year_predicate: str, last_year_predicate: str
) -> list[str]:
    """Return SQL aggregates over a patron's loans: loan counts and the last checkout."""
    return [
        f"count_if({this_year_predicate}) AS patron_circ_ytd",
        f"count_if({last_year_predicate}) AS patron_prev_year_circ_count",
        "count(usr) AS patron_circ_count",
        "max(xact_start) AS patron_last_checkout_date",
    ]


def compute_item_metrics(circulation_df: DataFrame, as_of: datetime) -> DataFrame:
    """Compute usage metrics for each ``copyid`` that has loans. Also supports streaming DataFrames."""
    aggregates = item_aggregates_sql(in_year_sql("xact_start", as_of))
    return circulation_df.groupBy(col("target_copy").alias("copyid")).agg(
        *map(expr, aggregates)
    )


def _get_precomputed_metrics(
    tables: SourceTables, key: str, as_of: datetime
) -> DataFrame:
    """Return the source's precomputed metrics for ``key``, using both the item and patron aggregate column names."""
    usage_zone = ZoneInfo(tables.shortcuts.usage_zone)
    years = range(as_of.year - 1, as_of.year + 2)
    if any(
        datetime(year, 1, 1, tzinfo=usage_zone)
        != as_utc(datetime(year, 1, 1, tzinfo=as_of.tzinfo))
        for year in years
    ):
        raise SchemaMismatchError(
            f"the stored usage counts the years of {usage_zone}, which are not those of the clock"
        )
    this_year_count, last_year_count = (
        try_element_at("loans_by_year", lit(as_of.year - years_ago))
        for years_ago in (0, 1)
    )
    return tables.shortcuts.usage[key].withColumns(
        {
            "ytd_circ_count": this_year_count,
            "patron_circ_ytd": this_year_count,
            "patron_prev_year_circ_count": last_year_count,
            "patron_circ_count": col("circ_count"),
            "patron_last_checkout_date": col("last_checkout"),
        }
    )


def _with_usage(
    df: DataFrame,
    own_key: str,
    tables: SourceTables,
    key: str,
    aggregates: Sequence[str],
    as_of: datetime,
) -> DataFrame:
    """Add loan aggregates by ``key``, from precomputed metrics or bucketed loans if available, else with a shuffle.

    Bucketed loans are aggregated and joined without a shuffle. Their skewed keys are aggregated separately,
    across any number of tasks.
    """
    metric_cols = [aggregate.rpartition(" AS ")[2] for aggregate in aggregates]

    def aggregate_loans(loans_df: DataFrame) -> DataFrame:
        return (
            loans_df.where(col(key).isNotNull())
            .groupBy(col(key).alias(own_key))
            .agg(*map(expr, aggregates))
        )

    if key in tables.shortcuts.usage:
        return df.join(
            _get_precomputed_metrics(tables, key, as_of).select(
                col(key).alias(own_key), *metric_cols
            ),
            own_key,
            "left",
        )
    loans = tables.shortcuts.by_key.get(key) or BucketedLoans(
        tables.circulation, None, []
    )
    df = df.join(aggregate_loans(loans.ordinary), own_key, "left")
    if not loans.crowded_keys:
        return df
    skewed_metrics_df = aggregate_loans(loans.crowded).select(
        own_key, struct(*metric_cols).alias("crowded")
    )
    df = df.join(
        broadcast_if_small(skewed_metrics_df, len(loans.crowded_keys)), own_key, "left"
    )
    return df.withColumns(
        {name: coalesce(name, f"crowded.{name}") for name in metric_cols}
    ).drop("crowded")


def with_item_usage(
    items_df: DataFrame, tables: SourceTables, as_of: datetime
) -> DataFrame:
    """Add the ``compute_item_metrics`` columns to a DataFrame with one row per ``copyid``."""
    aggregates = item_aggregates_sql(in_year_sql("xact_start", as_of))
    return _fill_null_counts(
        _with_usage(items_df, "copyid", tables, "target_copy", aggregates, as_of),
        ITEM_COUNT_COLUMNS,
    )


def with_patron_usage(
    patrons_df: DataFrame, tables: SourceTables, as_of: datetime
) -> DataFrame:
    """Add current-year, previous-year and all-time loan counts and the last checkout to one row per ``patronid``."""
    aggregates = patron_aggregates_sql(
        in_year_sql("xact_start", as_of), in_year_sql("xact_start", as_of, 1)
    )
    return _fill_null_counts(
        _with_usage(patrons_df, "patronid", tables, "usr", aggregates, as_of),
        PATRON_COUNT_COLUMNS,
    )


def _group_by_patron(df: DataFrame):
    return df.where("usr IS NOT NULL").groupBy(col("usr").alias("patronid"))


def get_last_activity(patron_activity_df: DataFrame) -> DataFrame:
    """Return the latest card activity time for each ``patronid`` as ``patron_last_active``."""
    return _group_by_patron(patron_activity_df).agg(
        F.max("event_time").alias("patron_last_active")
    )


def get_latest_addresses(
    patron_address_df: DataFrame, columns: Sequence[str] = ADDRESS_COLUMNS
) -> DataFrame:
    """Return the address with the highest id for each ``patronid``. All values, including nulls, come from that row."""
    grouped_addresses = _group_by_patron(
        patron_address_df.withColumnRenamed("post_code", "zip")
    )
    return grouped_addresses.agg(max_by(struct(*columns), "id").alias("latest")).select(
        "patronid", "latest.*"
    )


def patron_status() -> Column:
    """Return the patron's highest-precedence flag (barred, deleted, active), or ``inactive`` if none is set."""
    return expr(PATRON_STATUS_SQL)
