"""Patron erasure for archived runs: patron records are deleted and their loans are anonymized.

Only files that reference an erased patron are rewritten. Each is replaced under its existing name by an
atomic rename, so no old copy remains and no other line can be lost. A run's manifest is updated just before
its files. If the job is interrupted between the two, ``verify`` reports the pending files, and rerunning
the same erasure completes them.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    last,
    lit,
    regexp_extract,
    regexp_replace,
    substring_index,
    when,
)

from shelfmetrics.operators.joins import (
    Checkpoint,
    broadcast_if_small,
    lookup,
    checkpoint_rows,
)
from shelfmetrics.plans.archive import Archive, ManifestEntry, ArchivedRun
from shelfmetrics.session import create_local_df, run_concurrently
from shelfmetrics.sources.delimited import read_lines_with_position
from shelfmetrics.sources.files import Folder
from shelfmetrics.sources.part_files import PartWriter

# In a literal run, values keep their tabs and line breaks, so records are identified by fields that cannot contain
# either: the leading fields of a patron's first line and the trailing fields of a loan's last line.
_TIMESTAMP_PATTERN = r"(?:[-+]?\d{4,}-\d\d-\d\d [-+\d:.]+)?"
_PATRON_START_PATTERN = (
    r"(?s)^(-?\d+)\t.*?\t(?:barred|deleted|active|inactive)(?:\t\d+){3}\t"
)
_LOAN_END_PATTERN = rf"\t(-?\d*)(\t{_TIMESTAMP_PATTERN}\t{_TIMESTAMP_PATTERN})\z"
_ERASURE_PATTERNS = {"patrons": _PATRON_START_PATTERN, "circs": _LOAN_END_PATTERN}

_LINE_ORDER_COLUMNS = ["file", "block", "position"]


def _flag_erased_lines(
    run: ArchivedRun,
    dataset: str,
    patron_ids: Checkpoint,
    filenames: list[str] | None = None,
) -> DataFrame:
    """Read a dataset's lines, optionally only from ``filenames``, and add ``erased`` (null for continuation lines)."""
    pattern = _ERASURE_PATTERNS[dataset]
    lines_df = read_lines_with_position(
        run.folder.spark, run.files(dataset), filenames, line_end="\n"
    )
    lines_df = lines_df.where(col("line") != run.entry(dataset).header).withColumns(
        {
            "name": substring_index("file", "/", -1),
            "id": regexp_extract("line", pattern, 1).try_cast("long"),
        }
    )
    joined_df = lookup(
        lines_df,
        patron_ids.hinted(patron_ids.frame.withColumn("listed", lit(True))),
        "id",
        "left",
    )
    return joined_df.withColumn(
        "erased", when(col("line").rlike(pattern), col("listed").isNotNull())
    )


def _partition_and_sort_by_file(
    lines_df: DataFrame, filenames: list[str], patron_ids: Checkpoint
) -> DataFrame:
    """Colocate each file's lines in a single partition, in their original order.

    Gzip files are not splittable, so their lines need no repartitioning unless the join with the patron ids shuffled them.
    """
    if patron_ids.small and all(filename.endswith(".gz") for filename in filenames):
        return lines_df
    return lines_df.repartitionById(len(filenames), "file").sortWithinPartitions(
        _LINE_ORDER_COLUMNS
    )


def _drop_erased_records(lines_df: DataFrame, num_files: int) -> DataFrame:
    """Drop erased lines and their continuation lines, then sort the remaining lines within each file."""
    record_erased = last("erased", ignorenulls=True).over(
        Window.partitionBy("file").orderBy(_LINE_ORDER_COLUMNS[1:])
    )
    flagged_df = lines_df.repartitionById(num_files, "file").withColumn(
        "erased", record_erased
    )
    return flagged_df.where("erased IS NOT TRUE").sortWithinPartitions(
        _LINE_ORDER_COLUMNS
    )


def _rewrite_dataset(
    run: ArchivedRun, dataset: str, patron_ids: Checkpoint, staging_dir: Folder
) -> tuple[ManifestEntry, int]:
    """Rewrite a dataset's affected files to ``staging_dir``; return the updated entry and the affected record count."""
    entry = run.entry(dataset)
    erased_or_continuation_df = _flag_erased_lines(run, dataset, patron_ids).where(
        "erased IS NOT FALSE"
    )
    line_counts = erased_or_continuation_df.groupBy("name", "erased").count().collect()
    erased_counts = {
        filename: count for filename, erased, count in line_counts if erased
    }
    if not erased_counts:
        return entry, 0
    filenames = sorted(erased_counts)
    file_ids_df = broadcast_if_small(
        create_local_df(
            staging_dir.spark, enumerate(filenames), "file int, name string"
        ),
        len(filenames),
    )
    lines_df = (
        _flag_erased_lines(run, dataset, patron_ids, filenames)
        .drop("file")
        .join(file_ids_df, "name")
    )
    if dataset == "circs":
        anonymized_line = when(
            col("erased"), regexp_replace("line", _LOAN_END_PATTERN, "\t$2")
        ).otherwise(col("line"))
        lines_df = _partition_and_sort_by_file(
            lines_df.withColumn("line", anonymized_line), filenames, patron_ids
        )
    elif any(
        erased is None and filename in erased_counts
        for filename, erased, _ in line_counts
    ):
        lines_df = _drop_erased_records(lines_df, len(filenames))
    else:
        lines_df = _partition_and_sort_by_file(
            lines_df.where("NOT erased"), filenames, patron_ids
        )
    writer = PartWriter(
        staging_dir / dataset, entry.header, compress=filenames[0].endswith(".gz")
    )
    file_stats = writer.write(lines_df, filenames.__getitem__)
    file_stats |= writer.write_empty(erased_counts.keys() - file_stats.keys())
    removed_count = sum(erased_counts.values()) if dataset == "patrons" else 0
    return replace(
        entry, records=entry.records - removed_count, files=entry.files | file_stats
    ), sum(erased_counts.values())


def _erase_from_run(run: ArchivedRun, patron_ids: Checkpoint) -> dict[str, int]:
    with run.archive.folder.staging() as staging_dir:
        futures = run_concurrently(
            staging_dir.spark,
            lambda dataset: _rewrite_dataset(run, dataset, patron_ids, staging_dir),
            _ERASURE_PATTERNS,
        )
        entries, affected_counts = zip(
            *(future.result() for future in futures.values()), strict=True
        )
        if any(affected_counts):
            run.amend(entries)
            for dataset in _ERASURE_PATTERNS:
                for filename in (staging_dir / dataset).names():
                    (staging_dir / dataset / filename).move_to(
                        run.files(dataset) / filename, overwrite=True
                    )
    return dict(zip(_ERASURE_PATTERNS, affected_counts, strict=True))


def erase_patrons(archive: Archive, patrons_df: DataFrame) -> dict[str, dict[str, int]]:
    """Erase the patrons listed in the ``id`` column of ``patrons_df`` from every run in an archive.

    Returns per-run counts of ``patrons`` removed and ``circs`` anonymized. The counts are also written to a report,
    which contains no patron identifiers. File names, headers, line order and compression are preserved, and other
    datasets are untouched. The operation is idempotent.

    Copies that were already delivered belong to the recipient; the same erasure can be run on the recipient's folder.
    """
    patron_ids = checkpoint_rows(patrons_df.select(col("id").cast("long")).distinct())
    runs_by_name = {run.name: run for run in archive.runs()}
    futures = run_concurrently(
        archive.folder.spark,
        lambda name: _erase_from_run(runs_by_name[name], patron_ids),
        runs_by_name,
    )
    counts_by_run = {name: future.result() for name, future in futures.items()}
    if any(sum(counts.values()) for counts in counts_by_run.values()):
        archive.report("erasure", "done", runs=counts_by_run)
    return counts_by_run
