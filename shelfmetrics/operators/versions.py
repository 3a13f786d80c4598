"""Change data capture (CDC) feed handling. Each feed row is the full after-image of a changed source row."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, max_by, struct

from shelfmetrics.operators.joins import lookup, checkpoint_rows
from shelfmetrics.sources.schemas import FEED_IDS, get_declared_schema
from shelfmetrics.sources.tables import SourceTables

# Non-nullable columns per table. Feed rows with a null in any of them are not valid versions and are dropped.
REQUIRED_COLUMNS = {
    "bib_volume": ["id", "record", "owning_lib", "deleted"],
    "item_copy": ["id", "call_number", "circ_lib", "deleted"],
    "circulation": ["id", "target_copy", "circ_lib"],
    "hold_request": ["id", "target", "pickup_lib", "request_time"],
    "patron": ["id", "home_ou", "barred", "deleted", "active"],
}


def get_versions(feed_df: DataFrame, table: str) -> DataFrame:
    """Return a table's feed rows in its schema, plus ``change_id`` and ``changed_at``. May contain duplicates."""
    _, *columns = get_declared_schema(table).names
    changes_df = feed_df.where(col("table_name") == table)
    versions_df = changes_df.select(
        col(FEED_IDS[table]).alias("id"), *columns, "change_id", "changed_at"
    )
    return versions_df.dropna(subset=REQUIRED_COLUMNS[table])


def get_latest_versions(feed_df: DataFrame, table: str) -> DataFrame:
    """Return the version with the highest ``change_id`` for each id, regardless of event time or arrival order."""
    versions_df = get_versions(feed_df, table).drop("changed_at")
    return (
        versions_df.groupBy("id")
        .agg(max_by(struct(*versions_df.columns), "change_id").alias("latest"))
        .select("latest.*")
    )


def apply_change_feed(tables: SourceTables) -> SourceTables:
    """Upsert the change feed into the source tables. The tables are not shuffled if the change set is small."""

    def load_table(table: str) -> DataFrame:
        if table not in FEED_IDS:
            return tables[table]
        upserts = checkpoint_rows(
            get_latest_versions(tables.source_change, table).drop("change_id")
        )
        return lookup(
            tables[table], upserts.hinted(upserts.frame.select("id")), "id", "anti"
        ).unionByName(upserts.frame)

    return SourceTables(tables.spark, load_table, tables.tree, tables.several_parts)
