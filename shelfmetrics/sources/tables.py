"""Lazily loaded source tables for one consortium."""

import os
import threading
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import datetime

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from shelfmetrics.functions.times import as_utc
from shelfmetrics.operators.org_tree import OrgTree
from shelfmetrics.sources.schemas import TABLE_SCHEMAS, validate_schema

# Partition column for loans stored by month, with values such as 202509.
MONTH_COLUMN = "start_month"


def _read_parquet_schema(spark: SparkSession, path: str) -> StructType:
    """Read the schema from the Parquet footer, avoiding a Spark job for a single local file."""
    if os.path.isfile(path):
        try:
            return from_arrow_schema(pq.read_schema(path))
        except TypeError:
            pass
    return spark.read.parquet(path).schema


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read ``<folder>/<table>.parquet`` with its declared schema, ignoring undeclared columns."""
    path = f"{folder}/{table}.parquet"
    schema = validate_schema(table, _read_parquet_schema(spark, path))
    df = spark.read.schema(schema).parquet(path)
    return df if df.columns == schema.names else df.select(schema.names)


@dataclass(frozen=True)
class BucketedLoans:
    """Loans bucketed by one key. The few skewed keys (``crowded_keys``) are stored apart to avoid oversized buckets."""

    ordinary: DataFrame
    crowded: DataFrame | None
    crowded_keys: Sequence[int]

    @property
    def parts(self) -> list[DataFrame]:
        """The bucketed loans, followed by the loans of skewed keys if there are any."""
        return [self.ordinary, self.crowded] if self.crowded_keys else [self.ordinary]

    def cut(self, filter_fn: Callable[[DataFrame], DataFrame]) -> "BucketedLoans":
        """Return a copy with ``filter_fn`` applied to both the bucketed and the skewed loans."""
        return BucketedLoans(
            filter_fn(self.ordinary),
            filter_fn(self.crowded) if self.crowded_keys else None,
            self.crowded_keys,
        )


@dataclass(frozen=True)
class LoanAccessPaths:
    """Optimised access paths to the loan history, which operators use when the source provides them.

    ``by_month`` holds all loans, partitioned by ``MONTH_COLUMN``. ``by_key`` holds bucketed loans and ``usage`` holds
    precomputed aggregates, with years in time zone ``usage_zone``. Both are keyed by ``target_copy`` and/or ``usr``.
    """

    by_month: DataFrame | None = None
    by_key: Mapping[str, BucketedLoans] = field(default_factory=dict)
    usage: Mapping[str, DataFrame] = field(default_factory=dict)
    usage_zone: str = "UTC"


class SourceTables:
    """Expose the source tables as attributes (``tables.circulation``), along with their branch hierarchy.

    With ``several_parts``, items are linked to parts through ``item_part_map`` instead of their ``part_id``.
    """

    def __init__(
        self,
        spark: SparkSession,
        load: Callable[[str], DataFrame],
        tree: OrgTree | None = None,
        several_parts: bool = False,
        access_paths: LoanAccessPaths | None = None,
    ):
        self.spark = spark
        self.several_parts = several_parts
        self.shortcuts = access_paths or LoanAccessPaths()
        self.tree = tree or OrgTree(lambda: self.org_unit)
        self._load = load
        self._opened: dict[str, DataFrame] = {}
        self._locks = {table: threading.Lock() for table in TABLE_SCHEMAS}

    def __getattr__(self, table: str) -> DataFrame:
        if table not in TABLE_SCHEMAS:
            raise AttributeError(f"no source table is named {table}")
        return self[table]

    def __getitem__(self, table: str) -> DataFrame:
        with self._locks[table]:
            if table not in self._opened:
                self._opened[table] = self._load(table)
            return self._opened[table]

    def replace(self, **tables: DataFrame) -> "SourceTables":
        """Return a copy with the given tables replaced, invalidating anything derived from the old ones."""
        tree = None if "org_unit" in tables else self.tree
        access_paths = (
            None if tables.keys() & {"circulation", "patron"} else self.shortcuts
        )

        def load(table: str) -> DataFrame:
            return tables[table] if table in tables else self[table]

        return SourceTables(self.spark, load, tree, self.several_parts, access_paths)

    def with_shortcuts(self, **overrides: object) -> "SourceTables":
        """Return a copy with the given ``LoanAccessPaths`` fields set."""
        access_paths = replace(self.shortcuts, **overrides)
        return SourceTables(
            self.spark, self.__getitem__, self.tree, self.several_parts, access_paths
        )

    def cut(
        self, table: str, key: str, filter_fn: Callable[[DataFrame], DataFrame]
    ) -> "SourceTables":
        """Return a copy with ``table`` filtered on ``key`` by ``filter_fn``, preserving access paths for that key."""
        filtered_source = self.replace(**{table: filter_fn(self[table])})
        access_paths = self.shortcuts
        if table != "circulation":
            return filtered_source
        return filtered_source.with_shortcuts(
            by_key=(
                {key: access_paths.by_key[key].cut(filter_fn)}
                if key in access_paths.by_key
                else {}
            ),
            usage=(
                {key: filter_fn(access_paths.usage[key])}
                if key in access_paths.usage
                else {}
            ),
            usage_zone=access_paths.usage_zone,
        )

    def lent_since(self, cutoff: datetime) -> "SourceTables":
        """Prune loan partitions before the month of ``cutoff``, if partitioned by month. Earlier loans may remain."""
        if self.shortcuts.by_month is None:
            return self
        recent_loans = self.shortcuts.by_month.where(
            f"{MONTH_COLUMN} >= {as_utc(cutoff):%Y%m}"
        )
        return self.replace(circulation=recent_loans.drop(MONTH_COLUMN))


def open_tables(spark: SparkSession, folder: str) -> SourceTables:
    """Open the source tables in a folder that contains one Parquet file or directory per table."""
    return SourceTables(spark, lambda table: read_table(spark, folder, table))
