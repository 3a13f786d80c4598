"""Change history that exports overwrite: item state over time and differences between full export snapshots."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, count_if, expr, lit, struct, when

from shelfmetrics.operators.changes import Selection
from shelfmetrics.operators.datasets import (
    BIBS,
    CIRCS,
    DATASETS,
    ITEMS,
    PATRONS,
    Dataset,
)
from shelfmetrics.operators.joins import Checkpoint, checkpoint_rows, union_all
from shelfmetrics.operators.ordered import with_row_number, with_previous_max
from shelfmetrics.operators.versions import get_versions
from shelfmetrics.session import run_concurrently
from shelfmetrics.sources.tables import SourceTables

ITEM_STATE_COLUMNS = ["status", "circ_lib", "location", "deleted"]


def build_item_state_history(tables: SourceTables) -> DataFrame:
    """Build an SCD Type 2 history of ``ITEM_STATE_COLUMNS`` from each item's source row and subsequent changes.

    Periods are numbered per item. The source row's period has a null ``valid_from``, and the last period a
    null ``valid_to``. To handle skew, frequently updated items are range-partitioned across multiple tasks.
    """
    changes = get_versions(tables.source_change, "item_copy").select(
        "id", *ITEM_STATE_COLUMNS, "change_id", "changed_at"
    )
    # The source row has a null change_id, so it sorts first.
    versions = checkpoint_rows(
        union_all(
            [tables.item_copy.select("id", *ITEM_STATE_COLUMNS), changes.distinct()]
        )
    ).frame
    versions = versions.withColumn(
        "version", struct("change_id", struct(*ITEM_STATE_COLUMNS).alias("state"))
    )
    with_previous = with_previous_max(
        versions, ["id"], ["change_id"], "version", "before"
    )
    period_starts = checkpoint_rows(
        with_previous.where("NOT version.state <=> before.state").drop(
            "version", "before"
        )
    ).frame
    periods = checkpoint_rows(
        with_row_number(period_starts, ["id"], ["change_id"])
    ).frame
    period_ends = periods.selectExpr(
        "id", "position - 1 AS position", "changed_at AS valid_to"
    )
    return periods.join(
        period_ends.where("position > 0"), ["id", "position"], "left"
    ).selectExpr(
        "id AS copyid",
        "position AS period_no",
        *ITEM_STATE_COLUMNS,
        "changed_at AS valid_from",
        "valid_to",
    )


@dataclass(frozen=True)
class _RunRecords:
    """A dataset's records in the earlier full run (``old``), the later one (``new``) and the diff (``carried``)."""

    old: Checkpoint
    new: Checkpoint
    carried: DataFrame

    def ids(self, column: str) -> DataFrame:
        """Union the values of ``column`` from both full runs, aliased as ``id``."""
        return union_all(
            [
                checkpoint.frame.select(col(column).alias("id"))
                for checkpoint in (self.old, self.new)
            ]
        )


def _select_run_records(
    dataset: Dataset,
    old_tables: SourceTables,
    full_run: Selection,
    new_tables: SourceTables,
    diff_run: Selection,
) -> _RunRecords:
    """Checkpoint the records of all three runs. One scan of ``new_tables`` serves the later full run and the diff."""
    combined = Selection(
        [*full_run.scopes, *diff_run.scopes],
        [*full_run.cutoffs, *diff_run.cutoffs],
        diff_run.as_of,
    )
    in_full_run = col("scope") < len(full_run.scopes)
    selected = checkpoint_rows(
        dataset.changed(new_tables, combined), in_full_run=count_if(in_full_run)
    )
    new_records = Checkpoint(
        selected.frame.where(in_full_run), selected.measures["in_full_run"], {}
    )
    return _RunRecords(
        checkpoint_rows(dataset.changed(old_tables, full_run)),
        new_records,
        selected.frame.where(~in_full_run),
    )


def _extract_records(
    dataset: Dataset,
    tables: SourceTables,
    selection: Selection,
    records: Checkpoint,
    shared_ids: dict[str, Checkpoint],
) -> DataFrame:
    """Extract preselected records. Tables in ``shared_ids`` are filtered by those ids instead of the records' keys."""
    for table, key, _ in dataset.links:
        if table in shared_ids:
            tables = replace(dataset, links=((table, key, "id"),)).narrowed(
                tables, shared_ids[table]
            )
    remaining_links = tuple(link for link in dataset.links if link[0] not in shared_ids)
    return replace(dataset, changed=lambda *_: records, links=remaining_links).extract(
        tables, selection
    )


def compare_snapshots(
    old_tables: SourceTables,
    full_run: Selection,
    new_tables: SourceTables,
    diff_run: Selection,
) -> DataFrame:
    """Return the rows added, removed or changed when a full run is repeated as of a later diff run.

    ``changed_columns`` lists the columns that differ, ignoring ``report_time``, and ``in_diff`` indicates
    whether the diff export includes the row.

    The catalog, patron activity and address tables are filtered by the same ids for both runs. When both sources
    share a table, as when one is the other with its change feed applied, Spark scans, parses and aggregates it once.
    """
    spark = old_tables.spark
    next_run = replace(full_run, as_of=diff_run.as_of)
    # Skip loans: checkpointing them would cost more than the diff's own scan, which is filtered by its cutoff.
    datasets_to_checkpoint = [
        dataset for dataset in DATASETS.values() if dataset is not CIRCS
    ]
    futures = run_concurrently(
        spark,
        lambda dataset: _select_run_records(
            dataset, old_tables, full_run, new_tables, diff_run
        ),
        datasets_to_checkpoint,
    )
    run_records = {dataset: future.result() for dataset, future in futures.items()}
    bib_ids = checkpoint_rows(
        run_records[BIBS].ids("id").union(run_records[ITEMS].ids("bibid")).distinct()
    )
    patron_ids = checkpoint_rows(run_records[PATRONS].ids("patronid").distinct())
    shared_ids = {
        "bib_record": bib_ids,
        "bib_field": bib_ids,
        "patron_activity": patron_ids,
        "patron_address": patron_ids,
    }

    def compare_dataset(name: str) -> DataFrame:
        dataset = DATASETS[name]
        if records := run_records.get(dataset):
            old_df = _extract_records(
                dataset, old_tables, full_run, records.old, shared_ids
            )
            new_df = _extract_records(
                dataset, new_tables, next_run, records.new, shared_ids
            )
            diff_df = records.carried
        else:
            old_df = dataset.extract(old_tables, full_run)
            new_df = dataset.extract(new_tables, next_run)
            diff_df = dataset.changed(new_tables, diff_run)
        columns = [column for column in dataset.columns if column != "report_time"]
        key = col(dataset.key).alias("id")
        old_df = old_df.select(key, struct(*columns).alias("old"))
        new_df = new_df.select(key, struct(*columns).alias("new"))
        changed_columns = concat_ws(
            ",",
            *(
                expr(f"if(old.{column} <=> new.{column}, NULL, '{column}')")
                for column in columns
            ),
        )
        return (
            old_df.join(new_df, "id", "full")
            .where("NOT old <=> new")
            .select(
                "id",
                expr(
                    "if(old IS NULL, 'added', if(new IS NULL, 'removed', 'changed')) AS change"
                ),
                when(
                    expr("old IS NOT NULL AND new IS NOT NULL"), changed_columns
                ).alias("changed_columns"),
            )
            .join(diff_df.select(key, lit(True).alias("carried")), "id", "left")
            .selectExpr(
                f"'{name}' AS dataset",
                "* EXCEPT (carried)",
                "carried IS TRUE AND change != 'removed' AS in_diff",
            )
        )

    return union_all(
        [
            future.result()
            for future in run_concurrently(spark, compare_dataset, DATASETS).values()
        ]
    )
