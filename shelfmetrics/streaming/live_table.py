"""Helpers for reading source tables as streams and upserting streams into stored tables."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shelfmetrics.sources.files import Location
from shelfmetrics.sources.schemas import TABLE_SCHEMAS
from shelfmetrics.sources.stored_table import StoredTable


def read_stream(
    spark: SparkSession, table_name: str, path: Location, files_per_batch: int = 1000
) -> DataFrame:
    """Read a source table's Parquet files under ``path`` as a stream, using its declared schema."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[table_name])
    return reader.options(
        maxFilesPerTrigger=files_per_batch, recursiveFileLookup=True
    ).parquet(str(path))


def start_batch_stream(
    updates_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    folder: Location,
    every: str | None,
) -> StreamingQuery:
    """Start or resume a ``foreachBatch`` query with its checkpoint in ``folder``.

    The query triggers at the interval ``every``. If that is unset, it processes all available input and stops.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = updates_df.writeStream.outputMode("update").option(
        "checkpointLocation", f"{folder}/_checkpoint"
    )
    return writer.foreachBatch(process_batch).trigger(**trigger).start()


@dataclass(frozen=True)
class LiveTable:
    """A stored table updated by a stream with exactly-once semantics.

    Each micro-batch of ``updates`` is transformed by ``prepare``, if given, and committed under its
    batch id, so replaying a batch after a failure is idempotent. The streaming checkpoint is stored
    in the table's directory because the two are only valid together.

    No watermark is set, because loans entered months late must still be counted.
    """

    table: StoredTable
    updates: DataFrame
    prepare: Callable[[DataFrame, int], DataFrame] | None = None

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= self.table.last_commit():
            # The batch is already committed, but Spark's state store only advances if it is executed.
            batch_df.write.format("noop").mode("append").save()
        else:
            self.table.upsert(
                self.prepare(batch_df, batch_id) if self.prepare else batch_df,
                commit=batch_id,
            )

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start or resume the query, triggering at ``every`` (e.g. ``"5 minutes"``) or with ``availableNow`` if unset."""
        return start_batch_stream(self.updates, self._apply, self.table.folder, every)

    def catch_up(self) -> DataFrame:
        """Process all available input, stop, and return the table's contents."""
        self.start().awaitTermination()
        return self.table.read()
