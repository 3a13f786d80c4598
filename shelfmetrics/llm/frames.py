"""Shared DataFrame helpers for materialization, sizing, seeded queue ordering and connected components."""

import threading
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length, shiftright

from shelfmetrics.operators.components import connected_components
from shelfmetrics.operators.joins import lookup, join_null_safe, checkpoint_rows
from shelfmetrics.session import new_scratch_path, get_checkpoint_dir
from shelfmetrics.sources.files import Folder, Location

# Applied while a step is materialized: clean up its shuffle files afterwards and keep Arrow batches small.
_STEP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2**22),
}

# A single row can be several megabytes, so the writer checks the row group size after every row.
_TABLE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.block.size": str(2**24),
    "parquet.page.size.row.check.min": "1",
}

Store = Callable[[DataFrame], DataFrame]

# Per-session stack of saved settings, with one entry for each step currently being materialized.
_active_steps: dict[SparkSession, list[dict[str, str]]] = {}
_steps_lock = threading.Lock()


@contextmanager
def _step_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply ``_STEP_SETTINGS``.

    Settings are session-wide, so when steps overlap, the last to finish restores the values saved by the first.
    """

    def apply_settings(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            spark.conf.set(name, value)

    with _steps_lock:
        _active_steps.setdefault(spark, []).append(
            {name: spark.conf.get(name) for name in _STEP_SETTINGS}
        )
        apply_settings(_STEP_SETTINGS)
    try:
        yield
    finally:
        with _steps_lock:
            apply_settings(_active_steps[spark].pop())
            if not _active_steps[spark]:
                del _active_steps[spark]


def stored(df: DataFrame, path: Location | None = None) -> DataFrame:
    """Materialize a DataFrame as a new Parquet table, by default in the shared directory, and read it back.

    The table survives executor loss. Upstream shuffle files are cleaned up immediately, so a long
    job only needs enough local disk for its largest step.
    """
    spark = df.sparkSession
    path = str(path or new_scratch_path(spark, "table"))
    with _step_settings(spark):
        df.write.options(**_TABLE_OPTIONS).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def interim_tables(spark: SparkSession) -> Iterator[Store]:
    """Yield a function like ``stored`` whose tables are deleted when the context exits."""
    with Folder(spark, get_checkpoint_dir(spark)).staging() as staging_dir:
        yield lambda df: stored(df, staging_dir / uuid.uuid4().hex)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def select_id_and_text(documents_df: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select only ``doc_id``, ``text`` and the given expressions to avoid column name collisions."""
    return documents_df.select(
        col("doc_id").cast("long"), col("text").cast("string"), *extra_cols
    )


def total_text_bytes(documents_df: DataFrame) -> int:
    """Return the total size of the ``text`` column in bytes."""
    return documents_df.agg(F.sum(octet_length("text"))).first()[0] or 0


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small DataFrame, raising ``ValueError`` rather than truncating if it exceeds ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"there are more than {limit} {description}")
    return rows


def unpacked(packed_df: DataFrame, **extra_cols: Column) -> DataFrame:
    """Flatten the ``row`` struct column and append ``extra_cols``, which replace fields of the same name."""
    names = [
        name
        for name in packed_df.schema["row"].dataType.names
        if name.lower() not in extra_cols
    ]
    fields = [col("row")[name].alias(name) for name in names]
    return packed_df.select(
        *fields, *(column.alias(name) for name, column in extra_cols.items())
    )


def assign_queue_positions(
    df: DataFrame, tiebreakers: Sequence[Column | str]
) -> tuple[DataFrame, DataFrame]:
    """Compute a running total of ``size`` per ``queue``, ordered by ``ticket``, a uniform 64-bit hash.

    Returns the rows with their ``position``, the total size of all preceding rows, and each queue's
    ``total``. Sums are computed in ticket range buckets, so queues may be arbitrarily skewed.
    """
    bucket_bits = (8 * get_shuffle_partitions(df.sparkSession)).bit_length()
    df = df.withColumn("stretch", shiftright("ticket", 64 - bucket_bits))

    def sum_preceding(keys: Sequence[str], *order_by: Column | str) -> Column:
        window = (
            Window.partitionBy(*keys)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return coalesce(F.sum("size").over(window), lit(0))

    keys = ["queue", "stretch"]
    bucket_sums = checkpoint_rows(
        df.groupBy(*keys)
        .agg(F.sum("size").alias("size"))
        .withColumn("carry", sum_preceding(["queue"], "stretch"))
    )
    local_positions_df = df.withColumn(
        "position", sum_preceding(keys, "ticket", *tiebreakers)
    )
    joined_df = join_null_safe(
        local_positions_df, bucket_sums.hinted(bucket_sums.frame.drop("size")), keys
    )
    return (
        joined_df.withColumn("position", col("position") + col("carry")).drop(
            "stretch", "carry"
        ),
        bucket_sums.frame.groupBy("queue").agg(F.sum("size").alias("total")),
    )


def add_connected_components(
    nodes_df: DataFrame, edges_df: DataFrame, id_col: str
) -> DataFrame:
    """Add each ``node``'s component ``leader`` and ``component_id``, the smallest ``id_col`` in its component."""
    members = checkpoint_rows(
        nodes_df.select("node", id_col).join(
            checkpoint_rows(connected_components(edges_df)).hinted(), "node"
        )
    )
    min_ids_df = members.frame.groupBy("leader").agg(
        F.min(id_col).alias("component_id")
    )
    components_df = lookup(
        members.frame.drop(id_col), members.hinted(min_ids_df), "leader"
    )
    joined_df = nodes_df.join(members.hinted(components_df), "node", "left")
    singleton_defaults = {"leader": "node", "component_id": id_col}
    return joined_df.withColumns(
        {name: coalesce(name, default) for name, default in singleton_defaults.items()}
    )
