"""Read and write the delivery format: sorted, tab-separated, unquoted UTF-8 text with a header in every file."""

import math
import posixpath
import zlib
from collections.abc import Sequence
from dataclasses import dataclass
from urllib.parse import unquote

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    count,
    explode,
    expr,
    get,
    lit,
    min_by,
    monotonically_increasing_id,
    nullif,
    regexp_replace,
    size,
    struct,
    when,
)
from pyspark.sql.types import DataType, LongType, StringType, StructType, TimestampType

from shelfmetrics.functions.times import parse_timestamp, format_timestamp
from shelfmetrics.operators.joins import Checkpoint, checkpoint_rows
from shelfmetrics.session import run_concurrently
from shelfmetrics.sources.files import Folder, Location
from shelfmetrics.sources.part_files import PartWriter
from shelfmetrics.sources.schemas import SchemaMismatchError

# Together these cap the id sample collected to compute range bounds. Past the cap, files get larger instead.
_MAX_RANGES = 2**16
_SAMPLES_PER_RANGE = 32

# When splitting only to increase parallelism, files are no smaller than this fraction of the target size.
_MIN_FILE_FRACTION = 1 / 16

# Extra bytes to read to cover the gzip headers that precede a file's first line.
_GZIP_PREAMBLE_BYTES = 1024


def header(columns: Sequence[str]) -> str:
    """Return the header line, without a line terminator."""
    return "\t".join(columns)


def format_delimited_line(
    df: DataFrame, columns: Sequence[str], keep_breaks: bool = False, zone: str = "UTC"
) -> Column:
    """Serialize the given columns as a line in the delivery format, without a line terminator."""

    def format_field(name: str) -> Column:
        data_type = df.schema[name].dataType
        if isinstance(data_type, TimestampType):
            return format_timestamp(name, zone)
        if isinstance(data_type, StringType) and not keep_breaks:
            return expr(
                rf"replace(replace(replace({name}, '\t', ' '), '\r', ' '), '\n', ' ')"
            )
        return col(name).cast("string")

    return array_join(array(*map(format_field, columns)), "\t", "")


@dataclass(frozen=True)
class WriteResult:
    """An output folder and the ``records``, ``bytes`` and ``sha256`` of each of its files, keyed by file name."""

    folder: Folder
    files: dict[str, dict]

    @property
    def records(self) -> int:
        """Total record count across all files."""
        return sum(file_stats["records"] for file_stats in self.files.values())


def _compute_range_bounds(
    ids: Checkpoint, key: str, records_per_file: int
) -> list[int]:
    """Return the inclusive upper bound of every range but the last, using smaller files if cores would be idle."""
    num_files = ids.rows / records_per_file
    num_cores = ids.frame.sparkSession.sparkContext.defaultParallelism
    num_ranges = math.ceil(
        min(max(num_files, min(num_cores, num_files / _MIN_FILE_FRACTION)), _MAX_RANGES)
    )
    if num_ranges <= 1:
        return []
    sample_df = (
        ids.frame.select(key)
        .dropna()
        .sample(min(1.0, _SAMPLES_PER_RANGE * num_ranges / ids.rows), seed=0)
    )
    sample = np.sort(sample_df.toArrow()[key].to_numpy())
    return (
        np.unique(sample[np.arange(1, num_ranges) * len(sample) // num_ranges]).tolist()
        if len(sample)
        else []
    )


def _range_index(key: str, bounds: list[int]) -> Column:
    """Return the range index of ``key``: the number of bounds below it, found by binary search."""
    if not bounds:
        return lit(0)
    bounds_sql = f"CAST(split('{','.join(map(str, bounds))}', ',') AS array<bigint>)"
    steps_sql = ", ".join(
        str(2**bit) for bit in reversed(range(len(bounds).bit_length()))
    )
    return expr(
        f"aggregate(array({steps_sql}), 0, (n, step) -> if(get({bounds_sql}, n + step - 1) < {key}, n + step, n))"
    )


def write_delimited(
    df: DataFrame,
    path: Location,
    order_by: str,
    columns: Sequence[str] | None = None,
    *,
    ids: Checkpoint | None = None,
    compress: bool = False,
    keep_breaks: bool = False,
    zone: str = "UTC",
    split_by: str | None = None,
    splits: int = 1,
    records_per_file: int = 2_000_000,
) -> list[WriteResult]:
    """Write ``df`` to a new folder, sorted ascending by the id column ``order_by`` across files in name order.

    Nulls are written as empty fields. Tabs and line breaks in values become spaces unless ``keep_breaks`` is set.
    Timestamps are formatted in ``zone``. With ``split_by``, a column with values from 0 to ``splits - 1``, each value
    gets a ``split=N`` subfolder. Returns one result per split; an empty split gets a header-only file.

    Each task sorts and writes its own id range, and each row is computed once. Range bounds are sampled from
    ``ids``, a checkpoint with roughly the same ``order_by`` values; if it is omitted, the output rows are checkpointed.
    """
    folder = Folder(df.sparkSession, path)
    if folder.exists():
        raise FileExistsError(f"{folder} already exists")
    columns = list(columns or [name for name in df.columns if name != split_by])
    line = format_delimited_line(df, columns, keep_breaks, zone)
    lines_df = df.select(
        expr(f"bigint({split_by or 0}) AS split"), order_by, line.alias("line")
    )
    if ids is None:
        ids = checkpoint_rows(lines_df)
        lines_df = ids.frame
    bounds = _compute_range_bounds(ids, order_by, records_per_file)
    num_ranges = len(bounds) + 1
    subfolders = [f"split={split}" if split_by else "" for split in range(splits)]

    def get_part_path(file_index: int) -> str:
        return posixpath.join(
            subfolders[file_index // num_ranges],
            f"part-{file_index % num_ranges:05d}.txt{'.gz' * compress}",
        )

    writer = PartWriter(folder, header(columns), compress)
    partitioned_df = lines_df.withColumn(
        "range", _range_index(order_by, bounds)
    ).repartitionById(num_ranges, "range")
    output_df = partitioned_df.withColumn(
        "file", col("split") * num_ranges + col("range")
    )
    file_stats = writer.write(
        output_df.sortWithinPartitions("file", order_by), get_part_path
    )
    non_empty_dirs = set(map(posixpath.dirname, file_stats))
    if empty_paths := [
        get_part_path(split * num_ranges)
        for split, subfolder in enumerate(subfolders)
        if subfolder not in non_empty_dirs
    ]:
        file_stats |= writer.write_empty(empty_paths)
    results = {
        subfolder: WriteResult(folder / subfolder, {}) for subfolder in subfolders
    }
    for file_path in sorted(file_stats):
        results[posixpath.dirname(file_path)].files[posixpath.basename(file_path)] = (
            file_stats[file_path]
        )
    return list(results.values())


def read_data_lines(
    spark: SparkSession, path: Location, columns: Sequence[str]
) -> DataFrame:
    """Read every non-header ``line`` in a folder, unordered. Lines are terminated by LF, CR or CRLF."""
    return spark.read.text(str(path)).toDF("line").where(col("line") != header(columns))


def read_lines_with_position(
    spark: SparkSession,
    path: Location,
    file_names: Sequence[str] | None = None,
    line_end: str | None = None,
) -> DataFrame:
    """Read each ``line`` of a folder, or only of ``file_names``, with sort keys ``file``, ``block`` and ``position``."""
    paths = [f"{path}/{name}" for name in file_names] if file_names else str(path)
    return spark.read.text(paths, lineSep=line_end).select(
        col("value").alias("line"),
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("position"),
    )


def read_numbered_lines(spark: SparkSession, path: Location) -> DataFrame:
    """Read a folder with its header as ``line_no`` 0 and its records numbered from 1 in file order.

    Positions are consecutive within a block, so a line number is derived from the block's first position and the
    row counts of the preceding blocks. Only one row per block is shuffled or sorted, however large a compressed
    file is. Positions depend on how the scan is split into tasks, so the files are read once and checkpointed.
    """
    lines_df = checkpoint_rows(read_lines_with_position(spark, path)).frame
    header_count = (col("block") == 0).cast("long")
    parent_dir = regexp_replace("file", "[^/]*$", "")
    preceding_blocks = (
        Window.partitionBy(parent_dir)
        .orderBy("file", "block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = checkpoint_rows(
        lines_df.groupBy("file", "block")
        .agg(count("*").alias("count"), F.min("position").alias("first"))
        .select(
            "file",
            "block",
            "first",
            F.sum(col("count") - header_count).over(preceding_blocks).alias("offset"),
        )
    )
    return (
        lines_df.join(offsets.hinted(), ["file", "block"])
        .withColumn("in_block", col("position") - col("first") + 1 - header_count)
        .where("in_block > 0 OR offset IS NULL")
        .selectExpr("coalesce(offset, 0) + in_block AS line_no", "line")
    )


def _starts_with_line(file: Folder, line: bytes) -> bool:
    """Return whether a plain or gzipped file is empty or starts with ``line``, reading only its first bytes."""
    head = file.first_bytes(len(line) + _GZIP_PREAMBLE_BYTES)
    if not head:
        return True
    if file.name.endswith(".gz"):
        try:
            head = zlib.decompressobj(wbits=16 + zlib.MAX_WBITS).decompress(
                head, len(line) + 1
            )
        except zlib.error:
            return False
    return head.startswith((line + b"\n", line + b"\r"))


def check_headers(spark: SparkSession, path: Location, columns: Sequence[str]) -> None:
    """Raise ``SchemaMismatchError`` if a non-empty file does not start with the header for ``columns``.

    A Spark scan cannot stop after each file's first line, so the leading bytes are checked instead. A full scan runs
    only if that check is inconclusive, as with a wrong header, a byte order mark or another compression codec.
    """
    lines_df = read_lines_with_position(spark, path)
    expected = header(columns).encode()
    futures = run_concurrently(
        spark,
        lambda uri: _starts_with_line(Folder(spark, unquote(uri)), expected),
        lines_df.inputFiles(),
    )
    if all(future.result() for future in futures.values()):
        return
    first_block_by_file = lines_df.where("block = 0").groupBy("file")
    mismatch = (
        first_block_by_file.agg(
            min_by(col("line") == header(columns), "position").alias("sound")
        )
        .where("NOT sound")
        .first()
    )
    if mismatch:
        raise SchemaMismatchError(
            f"{mismatch.file} does not start with the header {header(columns)!r}"
        )


def _cast_field(raw_value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, TimestampType):
        return parse_timestamp(raw_value)
    if isinstance(data_type, LongType):
        return when(raw_value.rlike(r"^[+-]?\d+\z"), raw_value.try_cast("long"))
    return nullif(raw_value, lit(""))


def parse_delimited(
    spark: SparkSession, path: Location, schema: str, required: Sequence[str] = ()
) -> DataFrame:
    """Parse a delivered dataset into ``file``, ``line``, a typed ``record`` and, for invalid lines, a ``reason``.

    Empty fields become null. Malformed lines are not repaired: a valid line has the right number of fields, a
    value in every ``required`` field, and parseable numbers and timestamps.
    """
    struct_type = StructType.fromDDL(schema)
    check_headers(spark, path, struct_type.names)
    lines_df = (
        spark.read.text(str(path))
        .where(col("value") != header(struct_type.names))
        .select(
            col("_metadata.file_path").alias("file"),
            col("value").alias("line"),
            # Exploding a one-element array stops the optimizer from re-evaluating the split for every check.
            explode(array(F.split("value", "\t", -1))).alias("fields"),
        )
    )
    reason = when(size("fields") != len(struct_type), "wrong number of fields")
    parsed_values = []
    for index, field in enumerate(struct_type):
        raw_value = get("fields", index)
        parsed_value = _cast_field(raw_value, field.dataType)
        parsed_values.append(parsed_value.alias(field.name))
        if field.name in required:
            reason = reason.when(raw_value == "", f"{field.name} is empty")
        if not isinstance(field.dataType, StringType):
            reason = reason.when(
                (raw_value != "") & parsed_value.isNull(),
                f"{field.name} does not parse",
            )
    return lines_df.select(
        "file", "line", struct(*parsed_values).alias("record"), reason.alias("reason")
    )


def read_delimited(
    spark: SparkSession, path: Location, schema: str, required: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """Return the valid typed rows from ``parse_delimited`` and the ``(file, line, reason)`` of rejected lines."""
    parsed_df = parse_delimited(spark, path, schema, required)
    return parsed_df.where("reason IS NULL").select("record.*"), parsed_df.where(
        "reason IS NOT NULL"
    ).drop("record")
