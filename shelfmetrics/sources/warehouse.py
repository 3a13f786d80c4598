"""A copy of the source with physical layouts optimised for the jobs that read it.

=================== ======================================== ===================================================
Layout              Storage                                  Benefit
=================== ======================================== ===================================================
``circulation``     partitioned by checkout month            runs with a cut-off prune earlier months
``loans_by_item``   bucketed by item, like ``item_copy``     no loan shuffle for item usage or the loan dataset
``loans_by_patron`` bucketed by patron, like ``patron``      no loan shuffle for patron usage
all other tables    range-partitioned by lookup key
the ``INDEXES``     column subset, ranged by a secondary key direct lookup of a hold's copies and competing holds
=================== ======================================== ===================================================

Every file is sorted by its key and has a Bloom filter on it, so looking up a few IDs reads only a few row groups.
"""

import hashlib
import json
import uuid
from collections import defaultdict
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, field
from functools import cached_property, partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    expr,
    isnull,
    xxhash64,
    zeroifnull,
)

from shelfmetrics.functions.times import utc_month
from shelfmetrics.operators.joins import lookup, checkpoint_rows, union_all
from shelfmetrics.session import create_local_df, run_concurrently
from shelfmetrics.sources.files import Folder, Location
from shelfmetrics.sources.schemas import SOURCE_SCHEMAS, SchemaMismatchError
from shelfmetrics.sources.tables import MONTH_COLUMN, BucketedLoans, SourceTables


class Index(NamedTuple):
    """A secondary index: the ``schema`` columns of ``table`` rows that have a ``key`` and match ``condition``."""

    table: str
    key: str
    schema: str
    condition: str = "true"

    def rows(self, source: SourceTables) -> DataFrame:
        """Select the index rows from ``source``."""
        columns = [column.split()[0] for column in self.schema.split(",")]
        return (
            source[self.table]
            .where(f"{self.key} IS NOT NULL AND {self.condition}")
            .select(columns)
        )


_ITEM_LINKS = "id bigint, call_number bigint, part_id bigint"

# Reverse foreign-key indexes for hold lookups. Expired holds are included because expiry depends on the lookup time.
INDEXES = {
    "volumes_by_title": Index("bib_volume", "record", "id bigint, record bigint"),
    "items_by_volume": Index("item_copy", "call_number", _ITEM_LINKS),
    "items_by_part": Index("item_copy", "part_id", _ITEM_LINKS),
    "works_by_title": Index(
        "metarecord_map", "source", SOURCE_SCHEMAS["metarecord_map"]
    ),
    "holds_by_target": Index(
        "hold_request",
        "target",
        SOURCE_SCHEMAS["hold_request"],
        "cancel_time IS NULL AND fulfillment_time IS NULL",
    ),
}

# The sort key of each layout.
TABLE_KEYS = {
    **dict.fromkeys(SOURCE_SCHEMAS, "id"),
    "bib_field": "record",
    "metarecord_map": "metarecord",
    "patron_activity": "usr",
    "patron_address": "usr",
    "loans_by_item": "target_copy",
    "loans_by_patron": "usr",
    **{layout: index.key for layout, index in INDEXES.items()},
}

_BUCKETED_LOAN_TABLES = ("loans_by_item", "loans_by_patron")
_BUCKETED_TABLES = ("item_copy", "patron", *_BUCKETED_LOAN_TABLES)

# ``loans_by_item`` includes ``patron_id`` so that checking whether the borrower exists needs no shuffle by patron.
_SCHEMAS = {
    **SOURCE_SCHEMAS,
    "loans_by_item": f"{SOURCE_SCHEMAS['circulation']}, patron_id bigint",
    "loans_by_patron": SOURCE_SCHEMAS["circulation"],
    **{layout: index.schema for layout, index in INDEXES.items()},
}

_MANIFEST_FILE = "contents.json"
_LOANS_PER_BUCKET = 4_000_000
_MAX_BUCKETS = 2**15

# Maximum number of keys inlined as literals in a query plan.
LISTED_KEYS = 1000

# For longer IN lists, only the minimum and maximum values are checked against row group statistics.
_KEYS_PER_IN_LIST = 10


def _in_list_sql(column: str, values: Collection[int]) -> str:
    return f"{column} IN ({', '.join(f'{value:d}L' for value in values)})"


def _in_filter(column: str, values: Collection[int]) -> Column:
    return expr(_in_list_sql(column, values) if values else "false")


def _chunked_in_filter(column: str, keys: Collection[int]) -> Column:
    """Like ``_in_filter``, but with short IN lists. Bloom filters alone yield too many false positives across keys."""
    sorted_keys = sorted(keys)
    chunk_size = _KEYS_PER_IN_LIST * (1 + (len(keys) - 1) // LISTED_KEYS)
    if len(sorted_keys) <= chunk_size:
        return _in_filter(column, sorted_keys)
    predicates = (
        _in_list_sql(column, sorted_keys[start : start + chunk_size])
        for start in range(0, len(sorted_keys), chunk_size)
    )
    return expr(" OR ".join(predicates))


def build_key_filter(*key_dfs: DataFrame) -> Callable[[DataFrame, str], DataFrame]:
    """Return a function that filters a DataFrame on a given column to the values in the single-column ``key_dfs``.

    Up to ``LISTED_KEYS`` values are inlined in the plan so that the scan skips row groups. Larger key sets, such as
    all copies of a bestseller, stay on the executors and are joined. Both strategies return the same rows.
    """
    keys_df = union_all([key_df.toDF("key") for key_df in key_dfs]).where(
        "key IS NOT NULL"
    )
    key_rows = keys_df.limit(LISTED_KEYS + 1).collect()
    if len(key_rows) > LISTED_KEYS:
        distinct_keys = checkpoint_rows(keys_df.distinct())
        if distinct_keys.rows > LISTED_KEYS:
            return partial(distinct_keys.restrict, own_key="key")
        key_rows = distinct_keys.frame.collect()
    return lambda df, column: df.where(
        _chunked_in_filter(column, {key for (key,) in key_rows})
    )


@dataclass(frozen=True)
class WarehouseSnapshot:
    """A committed copy of the source, stored in the subfolder ``name``.

    ``crowded`` lists the skewed keys whose loans are stored outside the buckets. ``months`` maps each loan month to
    its ``fingerprint`` and the snapshot storing its files (``landing``), which is an earlier one if it is unchanged.
    """

    root: Folder
    name: str = ""
    layouts: Sequence[str] = ()
    buckets: int = 0
    crowded: dict[str, list[int]] = field(default_factory=dict)
    months: dict[str, dict] = field(default_factory=dict)

    def _plain(self, layout: str, suffix: str = "") -> DataFrame:
        return self.root.spark.read.schema(_SCHEMAS[layout]).parquet(
            f"{self.root}/{self.name}/{layout}{suffix}"
        )

    def _bucketed(self, layout: str) -> DataFrame:
        """Read a layout as an external table, because Spark only gets bucketing metadata from its catalog."""
        path = f"{self.root}/{self.name}/{layout}"
        key = TABLE_KEYS[layout]
        table = f"{layout}_{hashlib.sha256(f'{path} {self.buckets}'.encode()).hexdigest()[:16]}"
        self.root.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table} ({_SCHEMAS[layout]}) USING parquet "
            f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {self.buckets} BUCKETS LOCATION :path",
            args={"path": path},
        )
        return self.root.spark.table(table)

    def _loans(self, layout: str) -> BucketedLoans:
        skewed_keys = self.crowded[layout]
        return BucketedLoans(
            self._bucketed(layout),
            self._plain(layout, "_crowded") if skewed_keys else None,
            skewed_keys,
        )

    @cached_property
    def _by_month(self) -> DataFrame:
        spark = self.root.spark
        schema = f"{SOURCE_SCHEMAS['circulation']}, {MONTH_COLUMN} int"
        partitions_by_path = defaultdict(list)
        for month, metadata in self.months.items():
            partitions_by_path[f"{self.root}/{metadata['landing']}/circulation"].append(
                f"{MONTH_COLUMN}={month}"
            )
        scans = [
            spark.read.schema(schema)
            .option("basePath", base_path)
            .parquet(*(f"{base_path}/{partition}" for partition in partitions))
            for base_path, partitions in partitions_by_path.items()
        ]
        return union_all(scans or [create_local_df(spark, [], schema)])

    def read(self, layout: str) -> DataFrame:
        """Read all rows of a layout, using the columns of its source table."""
        if layout not in self.layouts:
            raise SchemaMismatchError(
                f"{layout} is not among the layouts that were landed in {self.root}"
            )
        if layout == "circulation":
            return self._by_month.drop(MONTH_COLUMN)
        if layout in _BUCKETED_LOAN_TABLES:
            return union_all(self._loans(layout).parts).drop("patron_id")
        return (
            self._bucketed(layout)
            if layout in _BUCKETED_TABLES
            else self._plain(layout)
        )

    def having(self, layout: str, keys: Collection[int]) -> DataFrame:
        """Read the rows of a layout whose key is in ``keys``, pruning buckets and row groups with no match."""
        return self.read(layout).where(_chunked_in_filter(TABLE_KEYS[layout], keys))

    def matching(self, layout: str, *key_dfs: DataFrame) -> DataFrame:
        """Like ``having``, but take the keys from single-column DataFrames of any size."""
        return build_key_filter(*key_dfs)(self.read(layout), TABLE_KEYS[layout])

    def over(self, source: SourceTables) -> SourceTables:
        """Return ``source`` with its tables replaced by those in this snapshot, for use in any export or report."""
        snapshot_source = source.replace(
            **{name: self.read(name) for name in self.layouts if name in SOURCE_SCHEMAS}
        )
        return snapshot_source.with_shortcuts(
            by_month=self._by_month if "circulation" in self.layouts else None,
            by_key={TABLE_KEYS[layout]: self._loans(layout) for layout in self.crowded},
        )


class Warehouse:
    """A folder of numbered snapshots, of which the latest is current. Each is published by an atomic rename.

    ``rows_per_group`` caps the rows in a Parquet row group, the smallest unit read when looking up one ID.
    """

    def __init__(
        self, spark: SparkSession, path: Location, rows_per_group: int = 250_000
    ):
        self.spark = spark
        self.rows_per_group = rows_per_group
        self.folder = Folder(spark, path).absolute()

    def latest(self) -> WarehouseSnapshot:
        """Return the latest snapshot, or one with no layouts if the warehouse is new."""
        for name in self.folder.names()[-1:]:
            return WarehouseSnapshot(
                self.folder,
                name,
                **json.loads((self.folder / name).read_text(_MANIFEST_FILE)),
            )
        return WarehouseSnapshot(self.folder)

    def _indexed(self, df: DataFrame, key: str) -> DataFrameWriter:
        # Dictionary-encoded columns get no Bloom filter, and the filter is cheaper to read than the dictionary.
        options = {
            "parquet.block.row.count.limit": self.rows_per_group,
            f"parquet.enable.dictionary#{key}": False,
            f"parquet.bloom.filter.enabled#{key}": True,
            f"parquet.bloom.filter.expected.ndv#{key}": self.rows_per_group,
        }
        return df.write.options(**options)

    def _write_ranges(
        self, df: DataFrame, key: str, folder: Folder, *partition_columns: str
    ) -> None:
        """Write range-partitioned files. Keys other than ``id`` are salted with a row hash to spread hot keys."""
        partitioned_df = df.repartitionByRange(
            *partition_columns, key, *([] if key == "id" else [xxhash64(*df.columns)])
        )
        self._indexed(
            partitioned_df.sortWithinPartitions(*partition_columns, key), key
        ).partitionBy(*partition_columns).parquet(str(folder))

    def _write_buckets(
        self, df: DataFrame, key: str, folder: Folder, buckets: int
    ) -> None:
        temp_table = f"landing_{uuid.uuid4().hex}"
        writer = (
            self._indexed(df.repartition(buckets, key), key)
            .bucketBy(buckets, key)
            .sortBy(key)
        )
        writer.saveAsTable(temp_table, "parquet", path=str(folder))
        self.spark.sql(f"DROP TABLE {temp_table}")

    def _write_loans(
        self,
        source: SourceTables,
        layout: str,
        staging_dir: Folder,
        buckets: int,
        loan_count: int,
    ) -> list[int]:
        """Write bucketed loans and return the skewed keys, whose loans are written separately.

        A key is skewed if it has over half an average bucket's loans, so there are at most ``2 * buckets`` of them.
        """
        key = TABLE_KEYS[layout]
        loans = source.circulation.where(col(key).isNotNull())
        skewed_counts = (
            loans.groupBy(key).count().where(col("count") * 2 * buckets > loan_count)
        )
        skewed_keys = sorted(row[key] for row in skewed_counts.collect())
        if layout == "loans_by_item":
            loans = lookup(
                loans,
                source.patron.selectExpr("id AS usr", "id AS patron_id"),
                "usr",
                "left",
            )
        self._write_buckets(
            loans.where(~_in_filter(key, skewed_keys)),
            key,
            staging_dir / layout,
            buckets,
        )
        if skewed_keys:
            self._write_ranges(
                loans.where(_in_filter(key, skewed_keys)),
                key,
                staging_dir / f"{layout}_crowded",
            )
        return skewed_keys

    def _write_months(
        self,
        loans: DataFrame,
        staging_dir: Folder,
        previous_snapshot: WarehouseSnapshot,
    ) -> dict[str, dict]:
        """Write the month partitions whose row count or row hash sum changed. Loans with no start go in month 0."""
        loans_with_month = loans.withColumn(
            MONTH_COLUMN, zeroifnull(utc_month("xact_start"))
        )
        row_hash = xxhash64(*loans.columns, *map(isnull, loans.columns)).cast(
            "decimal(19)"
        )
        fingerprints = (
            loans_with_month.groupBy(MONTH_COLUMN)
            .agg(concat_ws(" ", count("*"), F.sum(row_hash)))
            .collect()
        )
        months = {}
        for month, fingerprint in sorted(fingerprints):
            previous_metadata = previous_snapshot.months.get(str(month), {})
            is_unchanged = previous_metadata.get("fingerprint") == fingerprint
            months[str(month)] = (
                previous_metadata
                if is_unchanged
                else {"fingerprint": fingerprint, "landing": staging_dir.name}
            )
        if changed_months := [
            int(month)
            for month, metadata in months.items()
            if metadata["landing"] == staging_dir.name
        ]:
            self._write_ranges(
                loans_with_month.where(_in_filter(MONTH_COLUMN, changed_months)),
                "id",
                staging_dir / "circulation",
                MONTH_COLUMN,
            )
        return months

    def land(
        self,
        source: SourceTables,
        layouts: Collection[str] = tuple(TABLE_KEYS),
        buckets: int | None = None,
    ) -> WarehouseSnapshot:
        """Write the current source data in the given layouts and return the new snapshot.

        Unchanged month partitions are not rewritten. By default a bucket holds about four million loans.
        """
        if unknown_layouts := sorted(set(layouts) - TABLE_KEYS.keys()):
            raise SchemaMismatchError(f"unknown layouts: {', '.join(unknown_layouts)}")
        if set(layouts) & set(_BUCKETED_LOAN_TABLES):
            # Checkpoint the loans so the source is read once and all loan layouts are consistent.
            checkpointed_loans = checkpoint_rows(source.circulation)
            source, loan_count = (
                source.replace(circulation=checkpointed_loans.frame),
                checkpointed_loans.rows,
            )
        else:
            loan_count = source.circulation.count()
        previous_snapshot = self.latest()
        parallelism = self.spark.sparkContext.defaultParallelism
        buckets = buckets or min(
            max(loan_count // _LOANS_PER_BUCKET, parallelism), _MAX_BUCKETS
        )
        manifest = {
            "layouts": sorted(layouts),
            "buckets": buckets,
            "crowded": {},
            "months": {},
        }
        with self.folder.staging() as staging_root:
            staging_dir = staging_root / f"{int(previous_snapshot.name or 0) + 1:06d}"

            def write_layout(layout: str) -> None:
                if layout == "circulation":
                    manifest["months"] = self._write_months(
                        source.circulation, staging_dir, previous_snapshot
                    )
                elif layout in _BUCKETED_LOAN_TABLES:
                    manifest["crowded"][layout] = self._write_loans(
                        source, layout, staging_dir, buckets, loan_count
                    )
                elif layout in _BUCKETED_TABLES:
                    self._write_buckets(
                        source[layout],
                        TABLE_KEYS[layout],
                        staging_dir / layout,
                        buckets,
                    )
                else:
                    df = (
                        INDEXES[layout].rows(source)
                        if layout in INDEXES
                        else source[layout]
                    )
                    self._write_ranges(df, TABLE_KEYS[layout], staging_dir / layout)

            for future in run_concurrently(
                self.spark, write_layout, set(layouts)
            ).values():
                future.result()
            staging_dir.write_text(_MANIFEST_FILE, json.dumps(manifest, indent=2))
            staging_dir.move_to(self.folder / staging_dir.name)
        return self.latest()

    def superseded_folders(self) -> list[str]:
        """List old snapshot folders that new readers no longer need. Deletion is left to the site's retention policy."""
        latest, superseded = self.latest(), []
        live_partitions = {
            (metadata["landing"], f"{MONTH_COLUMN}={month}")
            for month, metadata in latest.months.items()
        }
        for name in self.folder.names()[:-1]:
            snapshot_dir, circulation_dir = (
                self.folder / name,
                self.folder / name / "circulation",
            )
            superseded += [
                snapshot_dir / layout
                for layout in snapshot_dir.names()
                if layout not in (circulation_dir.name, _MANIFEST_FILE)
            ]
            superseded += [
                circulation_dir / partition
                for partition in circulation_dir.names()
                if (name, partition) not in live_partitions
            ]
        return list(map(str, superseded))
