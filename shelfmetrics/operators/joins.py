"""Skew-tolerant join helpers. All broadcast hints are applied in this module."""

import zlib
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import broadcast, col, count, expr, xxhash64

from shelfmetrics.session import get_checkpoint_dir

# Tens of megabytes for rows with a few id columns.
BROADCAST_ROWS = 2_000_000

_ROW_GROUPS_PER_FILE = 4


def _join(
    df: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    conditions: list[str],
    how: str,
) -> DataFrame:
    key_aliases = {key: f"_other_{key}" for key in keys}
    joined = df.join(
        other.withColumnsRenamed(key_aliases), expr(" AND ".join(conditions)), how
    )
    return joined.drop(*key_aliases.values())


def lookup(
    df: DataFrame, other: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on same-named keys, the first of which is an integer id that may be heavily skewed in ``df``.

    Adaptive query execution (AQE) splits a skewed join partition across tasks, but only if both inputs
    come directly from a shuffle and no later step relies on the join's partitioning. An adjacent aggregation
    or join on the same key silently disables the split. To prevent that, both ids are XORed with a
    join-specific constant, which gives the same matches with a partitioning that no other operator shares.
    """
    id_key, *extra_keys = [on] if isinstance(on, str) else on
    mask = zlib.crc32(" ".join([how, *other.columns]).encode())
    conditions = [
        f"{id_key} ^ {mask}L = _other_{id_key} ^ {mask}L",
        *(f"{key} = _other_{key}" for key in extra_keys),
    ]
    return _join(df, other, [id_key, *extra_keys], conditions, how)


def join_small_table(
    df: DataFrame, small_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join a small table on the unmodified key, so that filters on the key are pushed down to both scans."""
    return _join(df, small_df, [key], [f"{key} = _other_{key}"], how)


def join_null_safe(
    df: DataFrame, other: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on keys of any type using null-safe equality. Tolerates skew like ``lookup``."""
    return _join(df, other, on, [f"{key} <=> _other_{key}" for key in on], how)


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def broadcast_if_small(ids: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast a narrow DataFrame if ``max_rows``, a measured upper bound on its row count, is within the limit."""
    return broadcast(ids) if max_rows <= BROADCAST_ROWS else ids


@dataclass(frozen=True)
class Checkpoint:
    """A DataFrame checkpointed to shared storage, with its row count and observed metrics."""

    frame: DataFrame
    rows: int
    measures: dict

    @property
    def small(self) -> bool:
        """Whether the row count is low enough to broadcast the id columns."""
        return self.rows <= BROADCAST_ROWS

    def hinted(self, ids: DataFrame | None = None) -> DataFrame:
        """Return this narrow DataFrame, or ``ids`` derived one-to-one from it, with a broadcast hint if small."""
        return broadcast_if_small(self.frame if ids is None else ids, self.rows)

    def restrict(self, df: DataFrame, key: str, own_key: str) -> DataFrame:
        """Semi-join ``df`` on ``key`` to this checkpoint's ``own_key``. A small checkpoint avoids shuffling ``df``."""
        ids = self.frame.select(col(own_key).alias(key))
        if self.small:
            return join_small_table(df, self.hinted(ids), key, "semi")
        return lookup(df, ids.distinct(), key, "semi")


def checkpoint_rows(df: DataFrame, **metrics: Column) -> Checkpoint:
    """Write a reliable checkpoint that survives executor loss, collecting ``metrics`` in the same pass."""
    get_checkpoint_dir(df.sparkSession)
    observation = Observation()
    aggregates = [metric.alias(name) for name, metric in metrics.items()]
    checkpointed = df.observe(
        observation, count("*").alias("_rows"), *aggregates
    ).checkpoint()
    metric_values = observation.get
    return Checkpoint(checkpointed, metric_values.pop("_rows"), metric_values)


def repartition_if_few_files(df: DataFrame, key: str) -> DataFrame:
    """Repartition across all cores if the input has too few files. Use before work far costlier than a shuffle."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    too_few_files = 0 < _ROW_GROUPS_PER_FILE * len(df.inputFiles()) <= cores
    return df.repartition(cores, xxhash64(key)) if too_few_files else df
