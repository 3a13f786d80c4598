"""Trial warehouse loads into shared scratch space, each paired with a query that benefits from its storage layout."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, struct

from shelfmetrics.operators.datasets import CIRCS, HOLDS, PATRONS
from shelfmetrics.operators.holds import HOLD_TYPES, filter_open_holds
from shelfmetrics.operators.usage import with_item_usage, with_patron_usage
from shelfmetrics.plans.hold_lookups import HOLD_LAYOUTS
from shelfmetrics.plans.point_lookups import LOOKUP_PATHS, lookup_by_ids
from shelfmetrics.queries.defaults import AS_OF, DIFF_RUN
from shelfmetrics.session import new_scratch_path
from shelfmetrics.sources.tables import SourceTables, open_tables
from shelfmetrics.sources.warehouse import WarehouseSnapshot, Warehouse

NUM_TOP_BORROWERS = 10


def _land_tables(
    spark: SparkSession, source: str, *layouts: str
) -> tuple[WarehouseSnapshot, SourceTables]:
    tables = open_tables(spark, source)
    snapshot = Warehouse(spark, new_scratch_path(spark, "warehouse")).land(
        tables, layouts
    )
    return snapshot, snapshot.over(tables)


def warehouse_loan_diff(spark: SparkSession, source: str) -> DataFrame:
    """Load loans partitioned by month and extract the default diff, pruning all but the latest partitions."""
    _, tables = _land_tables(spark, source, "circulation")
    return CIRCS.extract(tables, DIFF_RUN)


def warehouse_item_usage(spark: SparkSession, source: str) -> DataFrame:
    """Load items and loans with matching buckets and compute usage per item without shuffling either table."""
    _, tables = _land_tables(spark, source, "item_copy", "loans_by_item")
    return with_item_usage(tables.item_copy.selectExpr("id AS copyid"), tables, AS_OF)


def warehouse_loan_history(spark: SparkSession, source: str) -> DataFrame:
    """Load loans bucketed by item and return all loans of live items, enriched without shuffling the loans."""
    _, tables = _land_tables(spark, source, "loans_by_item")
    return CIRCS.everything(tables, AS_OF)


def warehouse_top_borrowers(spark: SparkSession, source: str) -> DataFrame:
    """Load the patron tables and look up the top ten borrowers' profiles, reading only their row groups."""
    snapshot, tables = _land_tables(spark, source, *LOOKUP_PATHS[PATRONS.name])
    patron_usage = with_patron_usage(
        tables.patron.selectExpr("id AS patronid"), tables, AS_OF
    )
    top_borrowers = patron_usage.orderBy(desc("patron_circ_count"), "patronid").take(
        NUM_TOP_BORROWERS
    )
    return lookup_by_ids(
        snapshot, tables, PATRONS, [row.patronid for row in top_borrowers], AS_OF
    )


def warehouse_oldest_holds(spark: SparkSession, source: str) -> DataFrame:
    """Load holds and their indexes and look up the oldest open hold per type, reading only its title's row groups."""
    snapshot, tables = _land_tables(spark, source, *HOLD_LAYOUTS)
    open_holds = filter_open_holds(tables.hold_request, AS_OF).where(
        col("hold_type").isin(*HOLD_TYPES)
    )
    oldest_holds = open_holds.groupBy("hold_type").agg(
        F.min(struct("request_time", "id"))["id"].alias("id")
    )
    return lookup_by_ids(
        snapshot, tables, HOLDS, [row.id for row in oldest_holds.collect()], AS_OF
    )
