"""Parallel JDBC reads from the library system's relational database."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime
from functools import partial
from itertools import pairwise, zip_longest

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json
from pyspark.sql.types import (
    ArrayType,
    IntegralType,
    MapType,
    StringType,
    StructField,
    TimestampNTZType,
    TimestampType,
    VarcharType,
)

from shelfmetrics.functions.times import as_utc, instant
from shelfmetrics.session import new_scratch_path
from shelfmetrics.sources.files import Folder, Location
from shelfmetrics.sources.normalized import fold
from shelfmetrics.sources.schemas import validate_schema, get_declared_schema
from shelfmetrics.sources.tables import SourceTables

_RANGES_PER_READER = 8

# No hash function is portable across databases, so each type has its own expression that yields a small integer.
_HASH_SQL_BY_TYPE = {
    IntegralType: "ABS(MOD({column}, 8191))",
    TimestampType
    | TimestampNTZType: "CAST(61 * {{fn MINUTE({column})}} + {{fn SECOND({column})}} AS INTEGER)",
    StringType | VarcharType: "LENGTH({column})",
}

# (min key, max key, row count)
KeyRange = tuple[int, int, int]


def _parse_json_columns(df: DataFrame, table: str) -> DataFrame:
    """Parse array and map columns that the database returns as JSON strings, since JDBC has no map type."""
    declared_types = {
        column.name: column.dataType for column in get_declared_schema(table)
    }
    parsed_columns = {
        name: from_json(name, declared_types[name.lower()], {"mode": "FAILFAST"})
        for name, dtype in df.dtypes
        if dtype == "string"
        and isinstance(declared_types.get(name.lower()), ArrayType | MapType)
    }
    return df.withColumns(parsed_columns)


def _build_range_predicates(
    key: str, key_ranges: Sequence[KeyRange], num_partitions: int
) -> list[str]:
    """Build up to ``num_partitions`` contiguous ranges with similar row counts; the first and last are unbounded."""
    target_rows = math.ceil(
        sum(row_count for _, _, row_count in key_ranges) / num_partitions
    )
    bounds, cumulative_rows = [], 0
    for low, _, row_count in key_ranges:
        if cumulative_rows >= target_rows * (len(bounds) + 1):
            bounds.append(low)
        cumulative_rows += row_count
    if not bounds:
        return ["1 = 1"]
    inner_predicates = [
        f"{key} >= {low} AND {key} < {high}" for low, high in pairwise(bounds)
    ]
    return [f"{key} < {bounds[0]}", *inner_predicates, f"{key} >= {bounds[-1]}"]


def _build_partition_predicates(
    key: str,
    hash_fields: Sequence[StructField],
    key_ranges: Sequence[KeyRange],
    num_partitions: int,
) -> list[str]:
    """Build one predicate per partition: a range of non-skewed keys plus a hash bucket of the hot- and null-key rows."""
    skew_threshold = max(
        1, sum(row_count for _, _, row_count in key_ranges) / num_partitions / 2
    )
    hot_keys = [
        low
        for low, high, row_count in key_ranges
        if low == high and row_count > skew_threshold
    ]
    is_hot_or_null = " OR ".join(
        [f"{key} IS NULL", *(f"{key} = {value}" for value in hot_keys)]
    )
    hash_terms = [
        f"COALESCE({hash_sql}, 0)".format(column=f'"{column.name}"')
        for column in hash_fields
        for data_type, hash_sql in _HASH_SQL_BY_TYPE.items()
        if isinstance(column.dataType, data_type)
    ]
    bucket_sql = f"MOD({' + '.join(hash_terms) or 0}, {num_partitions})"
    range_predicates = _build_range_predicates(
        key, [r for r in key_ranges if r[0] not in hot_keys], num_partitions
    )
    return [
        f"({in_range} AND NOT ({is_hot_or_null})) OR (({is_hot_or_null}) AND {bucket_sql} = {partition_id})"
        for partition_id, in_range in zip_longest(
            range(num_partitions), range_predicates, fillvalue="1 = 0"
        )
    ]


@dataclass(frozen=True)
class Database:
    """A JDBC source reachable from all executors. The URL and properties are never displayed or logged.

    The database holds the twelve source tables or, if ``normalized``, the nineteen underlying relations.
    ``relations`` maps any of these to the database's own table or view name. Maps, and arrays where
    necessary, are exposed as JSON strings. JDBC reads timestamps without a time zone in the JVM's time
    zone, so run Spark in UTC if the database has such columns.
    """

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    relations: Mapping[str, str] = field(default_factory=dict)
    normalized: bool = False
    readers: int = 8
    page_size: int = 500

    def __post_init__(self):
        if self.readers < 1 or self.page_size < 1:
            raise ValueError("readers and page_size must be at least 1")

    def _query(
        self, spark: SparkSession, relation: str, predicates: list[str] | None = None
    ) -> DataFrame:
        properties = {**self.properties, "fetchsize": str(self.page_size)}
        return spark.read.jdbc(
            self.url, relation, predicates=predicates, properties=properties
        )

    def _key_counts(
        self, spark: SparkSession, relation: str, key: str, condition: str
    ) -> list[KeyRange]:
        """Count matching rows in ascending key ranges, each a single key or at most half a partition's rows.

        Equal-width ranges would put nearly all rows in one partition when ids have large gaps. Instead, the
        database computes a coarse histogram, and any oversized range is subdivided and counted again.
        """

        def count_by_bucket(predicate: str, bucket_sql: str) -> list[KeyRange]:
            keys_sql = f"SELECT {key} AS k, {bucket_sql} AS b FROM {relation} WHERE {condition} AND {predicate}"
            counts_sql = f"(SELECT MIN(k) AS lo, MAX(k) AS hi, COUNT(*) AS n FROM ({keys_sql}) t GROUP BY b) c"
            return sorted(
                tuple(map(int, row)) for row in self._query(spark, counts_sql).collect()
            )

        pending = count_by_bucket(f"{key} IS NOT NULL", "0")
        target_rows = math.ceil(
            sum(row_count for _, _, row_count in pending) / self.readers
        )
        key_ranges = []
        while pending:
            low, high, row_count = pending.pop(0)
            if row_count > target_rows / 2 and low < high:
                bucket_width = (high - low) // (self.readers * _RANGES_PER_READER) + 1
                pending[:0] = count_by_bucket(
                    f"{key} BETWEEN {low} AND {high}",
                    f"{key} - MOD({key}, {bucket_width})",
                )
            else:
                key_ranges.append((low, high, row_count))
        return key_ranges

    def read(
        self,
        spark: SparkSession,
        table: str,
        changed: tuple[str, datetime] | None = None,
    ) -> DataFrame:
        """Read a table in its declared schema; ``changed=(column, since)`` keeps only rows where ``column > since``.

        The read is range-partitioned on the table's first column. Rows whose key is null, or frequent enough
        to fill half a partition, are hashed across all partitions by their other columns. Every row is read
        exactly once, unless a column that determines its partition is updated during the read. Filters and
        column pruning are pushed down to the database.
        """
        relation = self.relations.get(table, table)
        db_schema = _parse_json_columns(self._query(spark, relation), table).schema
        schema = validate_schema(table, db_schema)
        quoted_names = {name.lower(): f'"{name}"' for name in db_schema.names}
        key = quoted_names[schema.names[0]]
        condition = "1 = 1"
        if changed:
            column, since = changed
            condition = f"{quoted_names[column]} > '{as_utc(since).replace(tzinfo=None).isoformat(' ')}'"
        predicates = None
        if self.readers > 1:
            hash_fields = [f for f in db_schema if f.name.lower() in schema.names[1:]]
            key_ranges = self._key_counts(spark, relation, key, condition)
            predicates = _build_partition_predicates(
                key, hash_fields, key_ranges, self.readers
            )
        typed_columns = [col(f.name).cast(f.dataType).alias(f.name) for f in schema]
        df = _parse_json_columns(
            self._query(spark, relation, predicates), table
        ).select(typed_columns)
        return df.where(col(column) > instant(since)) if changed else df

    def land(
        self,
        spark: SparkSession,
        table: str,
        folder: Location,
        changed: tuple[str, datetime] | None = None,
    ) -> DataFrame:
        """Copy a table, or its changed rows, to a new ``<folder>/<table>.parquet`` and return the copy."""
        landing_dir = Folder(spark, folder)
        with landing_dir.staging() as staging_dir:
            self.read(spark, table, changed).write.parquet(str(staging_dir / table))
            (staging_dir / table).move_to(landing_dir / f"{table}.parquet")
        return spark.read.schema(get_declared_schema(table)).parquet(
            f"{landing_dir}/{table}.parquet"
        )

    def tables(self, spark: SparkSession) -> SourceTables:
        """Return the source tables, each landed in shared scratch storage on first access.

        A job scans some tables several times. Landing them means each is read from the database only once,
        and all scans and task retries see the same snapshot.
        """
        land_table = partial(
            self.land, spark, folder=new_scratch_path(spark, "landing")
        )
        load_table = partial(fold, read=land_table) if self.normalized else land_table
        return SourceTables(spark, load_table, several_parts=self.normalized)
