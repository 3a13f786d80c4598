"""Streaming aggregates for items, patrons, branches and hold demand.

Rows are partially aggregated in each task before they reach the state store, which holds one entry per
result row. Each batch writes only the rows that changed.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest

from shelfmetrics.functions.times import utc_date
from shelfmetrics.operators.holds import compute_hold_demand
from shelfmetrics.operators.joins import checkpoint_rows, union_all
from shelfmetrics.operators.labels import with_branch
from shelfmetrics.operators.usage import compute_item_metrics
from shelfmetrics.sources.files import Location
from shelfmetrics.sources.stored_table import StoredTable
from shelfmetrics.sources.tables import SourceTables
from shelfmetrics.streaming.live_table import LiveTable

DAILY_LOANS_SCHEMA = (
    "circ_lib bigint, loan_day date, branch string, loans bigint, anonymous_loans bigint, "
    "last_checkout timestamp"
)
HOLD_DEMAND_SCHEMA = "bibid bigint, system_id bigint, current_request_count bigint, oldest_request timestamp"


def _build_keyed_live_table(
    updates_df: DataFrame, path: Location, *key: str
) -> LiveTable:
    schema = ", ".join(f"{name} {dtype}" for name, dtype in updates_df.dtypes)
    return LiveTable(
        StoredTable(updates_df.sparkSession, path, schema, key), updates_df
    )


def build_item_usage(
    circulation: DataFrame, as_of: datetime, path: Location
) -> LiveTable:
    """Build a live table of usage metrics for each loaned item.

    Year-to-date metrics use the year of ``as_of``, so each new year requires a new table.
    """
    return _build_keyed_live_table(
        compute_item_metrics(circulation, as_of), path, "copyid"
    )


def patron_last_active(
    circulation: DataFrame, patron_activity: DataFrame, path: Location
) -> LiveTable:
    """Build a live table of each patron's latest checkout and activity timestamps.

    Late or duplicate rows never move a timestamp backwards.
    """
    checkouts_df = circulation.where("xact_start IS NOT NULL").select(
        "usr", "xact_start"
    )
    latest_df = (
        union_all([checkouts_df, patron_activity])
        .where("usr IS NOT NULL")
        .groupBy(col("usr").alias("patronid"))
        .agg(
            F.max("xact_start").alias("patron_last_checkout_date"),
            F.max("event_time").alias("patron_last_active"),
        )
        .withColumn(
            "last_seen", greatest("patron_last_checkout_date", "patron_last_active")
        )
    )
    return _build_keyed_live_table(latest_df, path, "patronid")


def build_branch_daily_loans(
    tables: SourceTables, circulation: DataFrame, path: Location
) -> LiveTable:
    """Build a live table of checkouts per branch and day. Late-arriving loans count towards their checkout date."""
    daily_loans_df = (
        circulation.where("xact_start IS NOT NULL")
        .groupBy("circ_lib", utc_date("xact_start").alias("loan_day"))
        .agg(
            count("*").alias("loans"),
            count_if(col("usr").isNull()).alias("anonymous_loans"),
            F.max("xact_start").alias("last_checkout"),
        )
    )
    table = StoredTable(
        tables.spark, path, DAILY_LOANS_SCHEMA, key=["circ_lib", "loan_day"]
    )
    return LiveTable(
        table,
        daily_loans_df,
        lambda batch_df, _: with_branch(tables, batch_df, "circ_lib", "branch", "left"),
    )


def hold_demand(
    tables: SourceTables,
    hold_request: DataFrame,
    as_of: datetime,
    path: Location,
    num_buckets: int = 16,
) -> LiveTable:
    """Build a live table of open holds per title and system.

    Each hold is assumed to arrive once and is added to the stored counts. A batch reads only the buckets
    that contain its titles. ``num_buckets`` must not change once the table is created.
    """
    key = ["bibid", "system_id"]
    table = StoredTable(
        tables.spark,
        path,
        HOLD_DEMAND_SCHEMA,
        key,
        bucket_by=f"pmod(xxhash64(bibid), {num_buckets})",
    )

    def prepare(batch_df: DataFrame, batch_id: int) -> DataFrame:
        new_demand = checkpoint_rows(
            compute_hold_demand(tables.replace(hold_request=batch_df), as_of).select(
                table.columns
            )
        )
        stored_df = table.read(table.buckets_of(new_demand.frame)).join(
            new_demand.hinted(), key, "semi"
        )
        return (
            new_demand.frame.unionByName(stored_df)
            .groupBy(key)
            .agg(
                F.sum("current_request_count").alias("current_request_count"),
                F.min("oldest_request").alias("oldest_request"),
            )
        )

    return LiveTable(table, hold_request, prepare)
