"""Streaming reader and writer for WARC web archives (ISO 28500), represented as DataFrames of records."""

import io
import re
import zlib
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial
from itertools import chain
from operator import itemgetter
from typing import BinaryIO

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from shelfmetrics.llm.arrays import rows_to_batches, each_row
from shelfmetrics.llm.frames import stored
from shelfmetrics.llm.task_files import create_file, create_output_folder, open_file
from shelfmetrics.sources.files import Folder, Location

# ``headers`` holds the raw header lines, each terminated by CRLF.
RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "headers": pa.string(),
        "block": pa.binary(),
        "error": pa.string(),
        "continued": pa.bool_(),
    }
)

# Larger blocks are split across consecutive rows in one partition; all but the last are marked ``continued``.
PART_BYTES = 2**24

# Maps input batches to record parts: (block, record type, headers without Content-Length, content length, continued).
RecordProducer = Callable[[Iterator[pa.RecordBatch]], Iterable[tuple]]

_FILE_COUNT_SCHEMA = pa.schema({"file": pa.string(), "records": pa.int64()})

# Conventional extensions for metadata (WAT) and plain-text (WET) files.
_FILE_EXTENSIONS = {"metadata": "warc.wat.gz", "conversion": "warc.wet.gz"}

_CONTENT_LENGTH_PATTERN = re.compile(
    r"\n(?i:Content-Length):[ \t]*([0-9]{1,19})[ \t]*\r"
)


@dataclass(frozen=True)
class Fields:
    """The header fields of a WARC record or HTTP message, preserving order and duplicates."""

    pairs: list[tuple[str, str | None]]

    @classmethod
    def parse(cls, text: str) -> "Fields":
        """Parse ``name: value`` lines. An indented line continues the previous one."""
        pairs = []
        for line in text.split("\n"):
            if pairs and line.startswith((" ", "\t")):
                pairs[-1] = pairs[-1][0], f"{pairs[-1][1]} {line.strip()}"
            elif ":" in line:
                name, _, value = line.partition(":")
                pairs.append((name.strip(), value.strip()))
        return cls(pairs)

    def by_name(self) -> dict[str, str]:
        """Return the first value of each field, keyed by lowercase name."""
        return {name.lower(): value for name, value in reversed(self.pairs)}

    def __str__(self) -> str:
        """Format the non-null fields as header lines, replacing embedded line breaks with spaces."""
        lines = [f"{name}: {value}" for name, value in self.pairs if value is not None]
        return "\r\n".join(
            [line.replace("\r", " ").replace("\n", " ") for line in [*lines, ""]]
        )


def header(name: str) -> Column:
    """Extract the first line of a field's value from the ``headers`` column, or null if it is missing or empty."""
    return nullif(
        regexp_extract("headers", rf"(?imd)^\Q{name}\E:[ \t]*([^\r\n]*)", 1), lit("")
    )


class _MultiMemberGzipReader(io.RawIOBase):
    """Decompress concatenated gzip members. The standard library reader is several times slower on small members."""

    def __init__(self, file: BinaryIO):
        self._file = file
        self._member = None
        self._rest = b""

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        while (compressed := self._rest or self._file.read(2**14)) or self._member:
            decompressor = self._member or zlib.decompressobj(16 + zlib.MAX_WBITS)
            content = decompressor.decompress(compressed, len(buffer))
            self._member, self._rest = (
                (None, decompressor.unused_data)
                if decompressor.eof
                else (decompressor, decompressor.unconsumed_tail)
            )
            if content:
                buffer[: len(content)] = content
                return len(content)
            if not compressed:
                raise EOFError("it ends inside a gzip member")
        return 0


def _parse_records(
    stream: BinaryIO, part_bytes: int
) -> Iterator[tuple[str, bytes | None, str | None, bool]]:
    """Yield ``(headers, block, error, continued)`` for each record part, skipping any data between records."""
    for line in stream:
        if line.startswith(b"WARC/"):
            lines = []
            while line := stream.readline().rstrip(b"\r\n"):
                lines.append(line)
            headers = b"\r\n".join([*lines, b""]).decode(errors="replace")
            if not (length_match := _CONTENT_LENGTH_PATTERN.search(f"\n{headers}")):
                yield headers, None, "the length is missing", False
                continue
            remaining = int(length_match[1])
            while (
                len(block := stream.read(min(remaining, part_bytes)))
                == part_bytes
                < remaining
            ):
                yield headers, block, None, True
                remaining -= part_bytes
            yield headers, block, (
                None if len(block) == remaining else "the block is cut off"
            ), False


def list_archive_files(
    spark: SparkSession, folder: Location, pattern: str = "*.warc*"
) -> DataFrame:
    """Return the URI of each archive in a folder, distributed across partitions by file size."""
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", pattern)
        .load(str(folder))
    )
    return files.select("_metadata.file_path")


def iter_records(
    files: Iterator[pa.RecordBatch], part_bytes: int = PART_BYTES
) -> Iterator[tuple]:
    """Yield ``RECORD_SCHEMA`` rows for batches of paths from ``list_archive_files``. Runs within a task."""
    for (uri,) in each_row(files):
        with io.BufferedReader(open_file(uri), 2**20) as file:
            try:
                is_gzipped = file.peek(2).startswith(b"\x1f\x8b")
                for record in _parse_records(
                    (
                        io.BufferedReader(_MultiMemberGzipReader(file), 2**16)
                        if is_gzipped
                        else file
                    ),
                    part_bytes,
                ):
                    yield uri, *record
            except (EOFError, zlib.error) as error:
                yield uri, None, None, f"the rest of the file is unreadable: {error}", False


def _read(files: Iterator[pa.RecordBatch], part_bytes: int) -> Iterator[pa.RecordBatch]:
    return rows_to_batches(iter_records(files, part_bytes), RECORD_SCHEMA)


def read_warc(
    spark: SparkSession,
    folder: Location,
    pattern: str = "*.warc*",
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Read the ``file``, ``headers`` and ``block`` of every record in a folder of plain or gzipped archives.

    Files are streamed. A block larger than ``part_bytes`` is ``continued`` in the next row, which has the same
    headers. Corrupt data produces a row with an ``error`` instead of failing the job.
    """
    read_partition = partial(_read, part_bytes=part_bytes)
    return list_archive_files(spark, folder, pattern).mapInArrow(
        read_partition, from_arrow_schema(RECORD_SCHEMA)
    )


def continued(records: DataFrame) -> Column:
    """Return whether a row's block continues in the next row. Always false without a boolean ``continued`` column."""
    return (
        records["continued"]
        if ("continued", "boolean") in records.dtypes
        else lit(False)
    )


def group_record_parts(rows: Iterable[tuple]) -> Iterator[Iterator[tuple]]:
    """Group rows into records by their last field, ``continued``. Each group must be consumed before the next."""
    rows = iter(rows)

    def iter_parts(row: tuple) -> Iterator[tuple]:
        yield row
        while row[-1] and (row := next(rows, None)):
            yield row

    return map(iter_parts, rows)


def _write_record(
    file: BinaryIO, headers: str, length: int, parts: Iterable[bytes], level: int
) -> None:
    compressor = zlib.compressobj(level, wbits=16 + zlib.MAX_WBITS)
    compressed = compressor.compress(
        f"WARC/1.1\r\n{headers}Content-Length: {length}\r\n\r\n".encode()
    )
    for part in parts:
        file.write(compressed)
        compressed = compressor.compress(part)
        length = length - len(part)
    if length:
        raise ValueError("the parts of a block do not add up to its Content-Length")
    file.write(compressed + compressor.compress(b"\r\n\r\n") + compressor.flush())


def _write_partition(
    batches: Iterator[pa.RecordBatch], produce: RecordProducer, folder: str, level: int
) -> Iterator[pa.RecordBatch]:
    files = {}
    counts = Counter()
    stem = f"part-{TaskContext.get().partitionId():07d}"
    with ExitStack() as open_files:
        for rows in group_record_parts(produce(batches)):
            block, record_type, headers, length, is_continued = next(rows)
            name = f"{stem}.{_FILE_EXTENSIONS.get(record_type, 'warc.gz')}"
            if name not in files:
                files[name] = open_files.enter_context(create_file(f"{folder}/{name}"))
            parts = chain([block], map(itemgetter(0), rows))
            _write_record(
                files[name],
                headers,
                (length or 0) if is_continued else len(block),
                parts,
                level,
            )
            counts[name] += 1
    return rows_to_batches(counts.items(), _FILE_COUNT_SCHEMA)


def write_warc_with_producer(
    df: DataFrame, produce: RecordProducer, folder: Location, level: int = 3
) -> DataFrame:
    """Like ``write_warc``, but each task calls ``produce`` to generate records from its rows as it writes."""
    write_partition = partial(
        _write_partition,
        produce=produce,
        folder=create_output_folder(df.sparkSession, folder),
        level=level,
    )
    return stored(
        df.mapInArrow(write_partition, from_arrow_schema(_FILE_COUNT_SCHEMA)),
        Folder(df.sparkSession, folder) / "manifest",
    )


def write_warc(records: DataFrame, folder: Location, level: int = 3) -> DataFrame:
    """Write ``headers`` and ``block`` to a new folder, one gzip member per record, and return per-file record counts.

    Each task writes up to three files: one for metadata records, one for conversion records and one for the rest.
    ``Content-Length`` is computed from the block, except that ``continued`` records must supply their own.
    Nulls are treated as empty. The ``manifest`` table is committed once all files are written.
    """
    lines = concat(coalesce("headers", lit("")), lit("\r\n"))
    headers = regexp_replace(lines, r"(?imd)^(Content-Length:[^\n]*|\r?)\n", "")
    block = coalesce("block", lit(b""))
    length = when(continued(records), header("Content-Length").try_cast("long"))
    record_parts = records.select(
        block, header("WARC-Type"), headers, length, continued(records)
    )
    return write_warc_with_producer(
        record_parts.toDF("block", "kind", "headers", "length", "continued"),
        each_row,
        folder,
        level,
    )
