"""Helpers for normalizing and comparing Spark and DuckDB results."""

import gzip
from collections import Counter
from collections.abc import Iterator
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from shelfmetrics.sources.delimited import WriteResult
from shelfmetrics.sources.schemas import TABLE_SCHEMAS


def _values(column: pa.ChunkedArray) -> list:
    if pa.types.is_timestamp(column.type):
        return column.cast(pa.timestamp("us", "UTC")).to_pylist()
    if pa.types.is_floating(column.type):
        return [
            None if value is None else float(f"{value:.11g}")
            for value in column.to_pylist()
        ]
    return column.to_pylist()


def rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect all rows as tuples sorted nulls first, optionally selecting ``columns``. Timestamps are in UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    records = zip(
        *(_values(table[name]) for name in columns or table.column_names), strict=True
    )
    return sorted(
        records, key=lambda row: [(value is not None, value) for value in row]
    )


def run_sql(source_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against a directory of source tables."""
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for table in TABLE_SCHEMAS:
            connection.sql(
                f"CREATE VIEW {table} AS FROM '{source_dir}/{table}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def read_source_rows(source_dir: str, table: str) -> list[dict]:
    """Read a source table as a list of dicts."""
    return run_sql(source_dir, f"FROM {table}").to_pylist()


def assert_matches_sql(df: DataFrame, source_dir: str, sql: str) -> None:
    """Assert that ``df`` has the same columns and rows as the DuckDB query result, including duplicates."""
    expected = run_sql(source_dir, sql)
    assert df.columns == expected.column_names
    actual_rows = Counter(rows(df))
    expected_rows = Counter(rows(expected))
    assert expected_rows, "the comparison needs rows"
    assert (
        actual_rows == expected_rows
    ), f"surplus: {list(actual_rows - expected_rows)[:3]}, missing: {list(expected_rows - actual_rows)[:3]}"


def read_part_texts(folder: object) -> list[str]:
    """Return the text of each part file, ordered by file name."""
    part_files = sorted(Path(str(folder).removeprefix("file:")).glob("part-*"))
    return [
        (
            gzip.decompress(p.read_bytes()) if p.suffix == ".gz" else p.read_bytes()
        ).decode()
        for p in part_files
    ]


def read_file_bytes(folder: object) -> dict[str, bytes]:
    """Return the contents of every non-hidden file under ``folder``, keyed by relative path."""
    root = Path(str(folder).removeprefix("file:"))
    visible_files = (path for path in root.rglob("[!._]*") if path.is_file())
    return {str(path.relative_to(root)): path.read_bytes() for path in visible_files}


def total_shuffle_bytes(spark: SparkSession) -> int:
    """Return the total shuffle bytes written by the application so far."""
    sc = spark.sparkContext._jsc.sc()
    sc.listenerBus().waitUntilEmpty()
    return sc.statusStore().executorList(True).head().totalShuffleWrite()


def count_jobs(spark: SparkSession) -> int:
    """Return the number of jobs the application has started so far."""
    return spark.sparkContext._jsc.sc().dagScheduler().numTotalJobs()


def count_split_records(splits: list[WriteResult]) -> list[int]:
    """Return the number of records written for each split."""
    return [split.records for split in splits]


def find_file_scans(
    df: DataFrame, path_substring: str
) -> list[tuple[object, list[str]]]:
    """Return each file scan whose paths contain ``path_substring``, with its ancestor operator names, nearest first."""

    def walk_plan(node, ancestors: list[str]) -> Iterator[tuple[object, list[str]]]:
        node_type = node.getClass().getSimpleName().removesuffix("Exec")
        if node_type == "AdaptiveSparkPlan":
            yield from walk_plan(node.initialPlan(), ancestors)
        elif (
            node_type == "FileSourceScan"
            and path_substring in node.relation().location().rootPaths().toString()
        ):
            yield node, ancestors
        for i in range(node.children().size()):
            yield from walk_plan(node.children().apply(i), [node_type, *ancestors])

    return list(walk_plan(df._jdf.queryExecution().executedPlan(), []))
