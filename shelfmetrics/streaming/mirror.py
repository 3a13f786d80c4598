"""Replicas of the volume, item, loan, hold and patron tables, updated from the change feed."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from shelfmetrics.operators.joins import checkpoint_rows, union_all
from shelfmetrics.operators.versions import get_latest_versions
from shelfmetrics.session import run_concurrently
from shelfmetrics.sources.delimited import format_delimited_line
from shelfmetrics.sources.files import Location
from shelfmetrics.sources.schemas import FEED_IDS, SOURCE_SCHEMAS, SchemaMismatchError
from shelfmetrics.sources.stored_table import StoredTable
from shelfmetrics.sources.tables import SourceTables
from shelfmetrics.streaming.live_table import start_batch_stream


class Mirror:
    """Replicated source tables whose rows are versioned by ``change_id``, which is null for unedited rows.

    A version is upserted only if it is newer than the stored one. Out-of-order changes, duplicates and
    batches replayed after a failure therefore do not affect the result, and the stream is stateless.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: Location,
        names: Iterable[str] = tuple(FEED_IDS),
    ):
        self.spark, self.path = spark, path
        self.tables = {
            name: StoredTable(
                spark,
                f"{path}/{name}",
                f"{SOURCE_SCHEMAS[name]}, change_id bigint",
                key=["id"],
            )
            for name in names
        }

    def seed(self, source: SourceTables) -> None:
        """Load an initial snapshot from ``source`` into each table that has no commits yet."""

        def seed_table(name: str) -> None:
            if self.tables[name].last_commit() < 0:
                self.tables[name].replace(
                    source[name].withColumn("change_id", lit(None))
                )

        for future in run_concurrently(self.spark, seed_table, self.tables).values():
            future.result()

    def apply(self, batch_df: DataFrame) -> None:
        """Upsert the versions in a change feed batch that are newer than the stored ones."""

        def merge_table(name: str) -> None:
            table = self.tables[name]
            incoming = checkpoint_rows(
                get_latest_versions(batch_df, name), earliest=F.min("change_id")
            )
            if incoming.rows:
                # Stored versions older than the batch's minimum change_id cannot win, so the scan can skip those files.
                stored_df = table.read().where(
                    col("change_id") >= incoming.measures["earliest"]
                )
                stored_df = incoming.restrict(stored_df, "id", "id").selectExpr(
                    "id", "change_id AS stored_change"
                )
                table.upsert(
                    incoming.frame.join(stored_df, "id", "left").where(
                        "(stored_change >= change_id) IS NOT TRUE"
                    )
                )

        for future in run_concurrently(self.spark, merge_table, self.tables).values():
            future.result()

    def start(self, feed_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the query, triggering at ``every`` (e.g. ``"5 minutes"``) or with ``availableNow`` if unset."""
        return start_batch_stream(
            feed_df, lambda batch_df, _: self.apply(batch_df), self.path, every
        )

    def over(self, source: SourceTables) -> SourceTables:
        """Return ``source`` with the mirrored tables replaced by their current snapshots, for any export or report."""
        if missing := [
            name for name, table in self.tables.items() if table.last_commit() < 0
        ]:
            raise SchemaMismatchError(
                f"{self.path} holds no copy of {', '.join(missing)} yet"
            )
        return source.replace(
            **{
                name: table.read().drop("change_id")
                for name, table in self.tables.items()
            }
        )

    def lines(self) -> DataFrame:
        """Serialize each stored row as a delimited ``line``, with its ``table_name``, ``id`` and ``change_id``."""

        def serialize_table(name: str) -> DataFrame:
            df = self.tables[name].read()
            line = format_delimited_line(df, df.columns[:-1])
            return df.select(
                lit(name).alias("table_name"), "id", "change_id", line.alias("line")
            )

        return union_all([serialize_table(name) for name in self.tables])
