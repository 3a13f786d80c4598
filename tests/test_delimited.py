"""Byte-level tests for writing the delimited delivery format and reading it back."""

import bz2
import gzip
import hashlib

import pytest
from pyspark import TaskContext

from shelfmetrics.operators.joins import checkpoint_rows
from shelfmetrics.session import create_local_df
from shelfmetrics.sources.delimited import (
    check_headers,
    read_numbered_lines,
    read_delimited,
    write_delimited,
)
from shelfmetrics.sources.files import Folder
from shelfmetrics.sources.part_files import PartWriter
from shelfmetrics.sources.schemas import SchemaMismatchError
from tests.support.results import (
    read_file_bytes,
    read_part_texts,
    count_jobs,
    count_split_records,
    rows,
    total_shuffle_bytes,
)
from tests.support.tables import at

SCHEMA = "id bigint, note string, seen timestamp"
HEADER = "id\tnote\tseen\n"


def test_values_are_not_quoted_escaped_or_trimmed(spark, tmp_path):
    records = [
        (10, ' ["a"] \\ #é𠮷\0 ', at("2025-01-31 10:20:30.120")),
        (9, "", at("2025-01-31")),
        (-1, None, None),
    ]
    assert count_split_records(
        write_delimited(create_local_df(spark, records, SCHEMA), tmp_path / "out", "id")
    ) == [3]
    assert read_part_texts(tmp_path / "out") == [
        HEADER
        + '-1\t\t\n9\t\t2025-01-31 00:00:00+00\n10\t ["a"] \\ #é𠮷\0 \t2025-01-31 10:20:30.12+00\n'
    ]


@pytest.mark.parametrize(
    ("keep_breaks", "expected"), [(False, "a b  c"), (True, "a\tb\r\nc")]
)
def test_embedded_tabs_and_newlines_are_replaced_unless_keep_breaks(
    spark, tmp_path, keep_breaks, expected
):
    df = create_local_df(spark, [(1, "a\tb\r\nc", None)], SCHEMA)
    write_delimited(df, tmp_path / "out", "id", ["note"], keep_breaks=keep_breaks)
    assert read_part_texts(tmp_path / "out") == [f"note\n{expected}\n"]


def test_empty_dataset_writes_header_only(spark, tmp_path):
    assert count_split_records(
        write_delimited(create_local_df(spark, [], SCHEMA), tmp_path / "out", "id")
    ) == [0]
    assert read_part_texts(tmp_path / "out") == [HEADER]
    assert rows(read_numbered_lines(spark, tmp_path / "out")) == [(0, HEADER[:-1])]


@pytest.mark.parametrize("compress", [False, True])
def test_part_files_have_headers_and_are_globally_sorted(
    spark, tmp_path, configure, compress
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.maxRecordsPerFile": "50",
        }
    )
    unsorted_df = spark.range(5000).selectExpr("id * 7919 % 5000 AS id")
    written = write_delimited(
        unsorted_df, tmp_path / "out", "id", compress=compress, records_per_file=999
    )
    assert count_split_records(written) == [5000]
    files = [text.splitlines() for text in read_part_texts(tmp_path / "out")]
    assert len(files) > 1 and {lines[0] for lines in files} == {"id"}
    assert [line for lines in files for line in lines[1:]] == [
        str(n) for n in range(5000)
    ]
    assert rows(read_numbered_lines(spark, tmp_path / "out")) == [
        (0, "id"),
        *((n + 1, str(n)) for n in range(5000)),
    ]


@pytest.mark.parametrize("compress", [False, True])
def test_line_numbering_does_not_shuffle_rows(spark, tmp_path, compress):
    write_delimited(
        spark.range(50_000),
        tmp_path / "out",
        "id",
        compress=compress,
        records_per_file=20_000,
    )
    before = total_shuffle_bytes(spark)
    assert rows(read_numbered_lines(spark, tmp_path / "out")) == [
        (0, "id"),
        *((n + 1, str(n)) for n in range(50_000)),
    ]
    assert total_shuffle_bytes(spark) - before < 50_000


@pytest.mark.parametrize("block_bytes", ["4", "1m"])
def test_blank_and_duplicate_lines_are_numbered_regardless_of_partitioning(
    spark, tmp_path, configure, block_bytes
):
    for name, text in {
        "a": "",
        "b": "id\n",
        "c": "id\n1\n\n1\r\nid\ra long line\n2",
        "d": "id\n\n",
    }.items():
        (tmp_path / name).write_bytes(text.encode())
    configure(
        {
            "spark.sql.files.maxPartitionBytes": block_bytes,
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    numbered_df = read_numbered_lines(spark, tmp_path)
    configure({"spark.sql.files.minPartitionNum": "1"})
    assert rows(numbered_df) == list(
        enumerate(["id", "1", "", "1", "id", "a long line", "2", ""])
    )


def test_splits_are_written_to_separate_directories_in_one_pass(spark, tmp_path):
    df = (
        spark.range(900)
        .selectExpr("id * 7919 % 900 AS id")
        .selectExpr("id", "id % 2 * 2 AS part")
    )
    written = write_delimited(
        df, tmp_path / "out", "id", split_by="part", splits=4, records_per_file=99
    )
    assert count_split_records(written) == [450, 0, 450, 0]
    for split, expected in enumerate([range(0, 900, 2), [], range(1, 900, 2), []]):
        files = [
            text.splitlines()
            for text in read_part_texts(tmp_path / "out" / f"split={split}")
        ]
        assert {lines[0] for lines in files} == {"id"}
        assert [int(line) for lines in files for line in lines[1:]] == list(expected)


def test_existing_directory_is_not_overwritten(spark, tmp_path):
    write_delimited(spark.range(1), tmp_path / "out", "id")
    with pytest.raises(Exception, match="already exists"):
        write_delimited(spark.range(2), tmp_path / "out", "id")
    assert read_part_texts(tmp_path / "out") == ["id\n0\n"]


def test_write_read_round_trip(spark, tmp_path):
    records = [
        (-(2**63), ' "q" \\N # ', at("2024-11-03 09:30:00.000001")),
        (2**63 - 1, None, None),
    ]
    write_delimited(
        create_local_df(spark, records, SCHEMA), tmp_path / "out", "id", compress=True
    )
    valid_df, rejected_df = read_delimited(
        spark, tmp_path / "out", SCHEMA, required=["id"]
    )
    assert rows(valid_df) == records and rows(rejected_df) == []


def test_malformed_lines_are_rejected_with_reason(spark, tmp_path):
    # Deliberately malformed lines, mapped to their expected rejection reasons.
    malformed_lines = {
        "2\ttoo\tmany\t": "wrong number of fields",
        "": "wrong number of fields",
        "\tno id\t": "id is empty",
        "1.5\t\t": "id does not parse",
        f"{2**63}\t\t": "id does not parse",
        "3\t\t2025": "seen does not parse",
        "4\t\t2025-02-30 00:00:00+00": "seen does not parse",
    }
    text = (
        HEADER
        + "1\t\t2025-01-01 01:00:00-05\r\n5\tx\t\r"
        + "\n".join(malformed_lines)
        + "\n"
    )
    (tmp_path / "old.tsv").write_bytes(text.encode())
    (tmp_path / "empty.tsv").write_bytes(b"")
    valid_df, rejected_df = read_delimited(spark, tmp_path, SCHEMA, required=["id"])
    assert rows(valid_df) == [(1, None, at("2025-01-01 06:00")), (5, "x", None)]
    assert dict(rows(rejected_df, "line", "reason")) == malformed_lines


@pytest.mark.parametrize("text", ["id\tseen\tnote\n", "1\t\t\n" + HEADER])
def test_mismatched_header_raises_schema_error(spark, tmp_path, text):
    (tmp_path / "good.tsv").write_text(HEADER)
    (tmp_path / "other.tsv").write_text(text)
    with pytest.raises(SchemaMismatchError, match="other.tsv"):
        read_delimited(spark, tmp_path, SCHEMA)


@pytest.mark.parametrize("compress", [False, True])
def test_valid_headers_are_checked_without_spark_jobs(spark, tmp_path, compress):
    folder = tmp_path / "é 100%25+"
    write_delimited(
        spark.range(5000), folder, "id", compress=compress, records_per_file=999
    )
    (folder / "empty.txt").write_bytes(b"")
    before = count_jobs(spark)
    check_headers(spark, folder, ["id"])
    assert count_jobs(spark) == before


# Synthetic files as name -> (content, is_valid). Some have a deliberately invalid header.
EDGE_CASE_FILES = {
    "carriage-return.txt": (b"id\r1\r", True),
    "no-line-end.txt": (b"id", True),
    "byte-order-mark.txt": (b"\xef\xbb\xbfid\n1\n", True),
    "other-compression.bz2": (bz2.compress(b"id\n1\n"), True),
    "empty.gz": (gzip.compress(b""), True),
    "two-members.gz": (gzip.compress(b"i") + gzip.compress(b"d\n1\n"), True),
    "longer-header.txt": (b"id\tnote\n", False),
    "longer-header.gz": (gzip.compress(b"idx\nid\n"), False),
    "blank-first-line.txt": (b"\nid\n", False),
    "empty-first-member.gz": (gzip.compress(b"") + gzip.compress(b"1\nid\n"), False),
}


@pytest.mark.parametrize("name", EDGE_CASE_FILES)
def test_header_check_uses_first_line_as_read_by_spark(spark, tmp_path, name):
    content, is_valid = EDGE_CASE_FILES[name]
    (tmp_path / "good.txt").write_text("id\n1\n1\n\n")
    (tmp_path / name).write_bytes(content)
    if is_valid:
        check_headers(spark, tmp_path, ["id"])
    else:
        with pytest.raises(SchemaMismatchError, match=name):
            check_headers(spark, tmp_path, ["id"])


@pytest.mark.parametrize("ids_known", [False, True])
def test_each_row_is_computed_once(spark, tmp_path, ids_known):
    row_counter = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            row_counter.add(len(batch))
            yield batch

    df = spark.range(4000).mapInArrow(count_rows, "id bigint")
    ids = checkpoint_rows(spark.range(5000)) if ids_known else None
    assert count_split_records(
        write_delimited(df, tmp_path / "out", "id", ids=ids, records_per_file=999)
    ) == [4000]
    assert row_counter.value == 4000


@pytest.mark.parametrize("compress", [False, True])
def test_write_tasks_compute_record_counts_and_checksums(spark, tmp_path, compress):
    ids = checkpoint_rows(spark.range(-(2**62), 2**62, 2**51))
    before = count_jobs(spark)
    (written,) = write_delimited(
        ids.frame,
        tmp_path / "out",
        "id",
        ids=ids,
        compress=compress,
        records_per_file=300,
    )
    assert count_jobs(spark) - before == len(["sampling", "shuffling", "writing"])
    contents = sorted(read_file_bytes(written.folder).items())
    assert written.files == {
        name: {
            "records": text.count("\n") - 1,
            "bytes": len(content),
            "sha256": hashlib.sha256(content).hexdigest(),
        }
        for (name, content), text in zip(
            contents, read_part_texts(written.folder), strict=True
        )
    }
    assert max(stats["records"] for stats in written.files.values()) < 600


def test_failed_task_attempt_output_is_discarded_and_not_counted(
    spark, tmp_path, configure
):
    def fail_at_end_of_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("executor lost")

    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "1000"})
    lines_df = spark.range(0, 60_000, 1, 2).selectExpr(
        "id DIV 10000 AS file", "string(id) AS line"
    )
    flaky_df = lines_df.mapInArrow(fail_at_end_of_first_attempt, lines_df.schema)
    file_stats = PartWriter(Folder(spark, tmp_path), "id").write(
        flaky_df, "part-{}".format
    )
    assert (
        sorted(path.name for path in tmp_path.iterdir())
        == sorted(file_stats)
        == [f"part-{n}" for n in range(6)]
    )
    assert [stats["records"] for stats in file_stats.values()] == [10_000] * 6
    assert "".join(
        text.removeprefix("id\n") for text in read_part_texts(tmp_path)
    ).split() == list(map(str, range(60_000)))
