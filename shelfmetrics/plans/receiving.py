"""Recipient-side ingestion: verify and load delivered files, and merge diffs into stored tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, substring_index, unix_micros

from shelfmetrics.functions.times import from_micros, instant
from shelfmetrics.operators.changes import Selection
from shelfmetrics.operators.datasets import CIRCS, HOLDS, ITEMS, PATRONS, Dataset
from shelfmetrics.operators.joins import join_null_safe, checkpoint_rows, union_all
from shelfmetrics.operators.usage import compute_item_metrics
from shelfmetrics.plans.archive import ArchivedRun
from shelfmetrics.reports.quality import find_missed_changes
from shelfmetrics.session import create_local_df, run_concurrently
from shelfmetrics.sources.delimited import format_delimited_line, read_delimited
from shelfmetrics.sources.file_copy import compute_checksums
from shelfmetrics.sources.files import Location
from shelfmetrics.sources.stored_table import StoredTable
from shelfmetrics.sources.tables import SourceTables

REJECTED_LINES_SCHEMA = "file string, line string, reason string"

# Delivered loans have no ID, so these columns identify a checkout.
LOAN_NATURAL_KEY = ["copyid", "checkout_date", "checkout_branch", "patron_id"]

# The columns a correction overwrites in each dataset, and the predicate for corrections that delete a row.
_CORRECTED_COLUMNS = {
    ITEMS: [
        "last_checkout",
        "last_checkin_date",
        "due_date",
        "ytd_circ_count",
        "circ_count",
    ],
    CIRCS: ["checkin_date"],
    PATRONS: [],
    HOLDS: [],
}
_REMOVED_PREDICATE = "change IN ('deleted', 'closed')"


def verify_run(run: ArchivedRun) -> DataFrame:
    """Verify a run's files against the sizes and checksums in its manifest, on the executors.

    Returns one row per dataset with the manifest's ``records``, counts of missing (or empty), corrupt and
    unlisted files, and a ``sound`` flag that is true when all three counts are zero.
    """
    spark = run.folder.spark
    expected_files = [
        (f"{entry.name}/{name}", file["bytes"], file["sha256"])
        for entry in run.entries
        for name, file in entry.files.items()
    ]
    failure_conditions = {
        "missing_files": "sha256 IS NULL AND listed_sha256 IS NOT NULL",
        "damaged_files": "sha256 != listed_sha256 OR bytes != listed_bytes",
        "unlisted_files": "sha256 IS NOT NULL AND listed_sha256 IS NULL",
    }
    return (
        create_local_df(
            spark,
            expected_files,
            "path string, listed_bytes bigint, listed_sha256 string",
        )
        .join(compute_checksums(run.folder), "path", "full")
        .withColumn("name", substring_index("path", "/", 1))
        .join(run.manifest(), "name", "right")
        .groupBy("dataset", "records")
        .agg(
            *(
                expr(f"count_if({condition}) AS {name}")
                for name, condition in failure_conditions.items()
            )
        )
        .withColumn("sound", expr(" + ".join(failure_conditions)) == 0)
    )


def load_files(
    spark: SparkSession,
    dataset: Dataset,
    input_path: Location,
    table_path: Location,
    quarantine_path: Location,
) -> DataFrame:
    """Load a dataset's files into a typed table and return it. Malformed lines go to ``quarantine_path``."""
    valid_df, rejected_df = read_delimited(
        spark, input_path, dataset.schema, required=[dataset.key]
    )
    StoredTable(spark, quarantine_path, REJECTED_LINES_SCHEMA).replace(rejected_df)
    table = StoredTable(spark, table_path, dataset.schema)
    table.replace(valid_df)
    return table.read()


class ItemTable:
    """The recipient's inventory. ``loaded_by`` records whether a row came from a full run or a diff."""

    def __init__(self, spark: SparkSession, path: Location):
        self.table = StoredTable(
            spark, path, f"{ITEMS.schema}, loaded_by string", key=[ITEMS.key]
        )

    def load_full(self, items_df: DataFrame) -> None:
        """Overwrite the table with the items of a full run."""
        self.table.replace(items_df.withColumn("loaded_by", lit("full")))

    def merge_diff(self, items_df: DataFrame) -> None:
        """Upsert the diff's items, replacing entire rows. Merging the same diff again is idempotent."""
        self.table.upsert(items_df.withColumn("loaded_by", lit("diff")))

    def read(self) -> DataFrame:
        """Return one row per item."""
        return self.table.read()


class LoanHistory:
    """Loan history consolidated from overlapping diffs that have no loan ID.

    Row-level deduplication would also drop genuine double scans. Instead, each checkout keeps all its rows
    from the latest delivery that contains it, and none from earlier deliveries.
    """

    def __init__(self, spark: SparkSession, path: Location):
        self.table = StoredTable(
            spark, path, f"{CIRCS.schema}, delivered_at timestamp", key=LOAN_NATURAL_KEY
        )

    def merge(self, deliveries_df: DataFrame) -> None:
        """Merge complete deliveries, identified by ``delivered_at``. Idempotent and order-independent."""
        incoming = checkpoint_rows(
            deliveries_df, earliest=F.min(unix_micros("checkout_date"))
        )
        # History before the earliest incoming checkout cannot match, so prune it from the scan.
        min_checkout_date = instant(from_micros(incoming.measures["earliest"] or 0))
        existing_df = (
            self.read()
            .where(
                col("checkout_date").isNull()
                | (col("checkout_date") >= min_checkout_date)
            )
            .select(*LOAN_NATURAL_KEY, col("delivered_at").alias("known_at"))
        )
        upsert_keys_df = (
            incoming.frame.unionByName(existing_df, allowMissingColumns=True)
            .groupBy(LOAN_NATURAL_KEY)
            .agg(
                F.max("delivered_at").alias("delivered_at"),
                F.max("known_at").alias("known_at"),
            )
            .where("known_at IS NULL OR delivered_at > known_at")
        )
        self.table.upsert(
            join_null_safe(
                incoming.frame,
                upsert_keys_df,
                [*LOAN_NATURAL_KEY, "delivered_at"],
                "semi",
            )
        )

    def read(self) -> DataFrame:
        """Return one row per loan, with the timestamp of the delivery it came from."""
        return self.table.read()


def build_corrections(tables: SourceTables, diff: Selection) -> DataFrame:
    """Enrich ``find_missed_changes`` with check-in dates for returned loans and current metrics for used items."""
    missed_changes = checkpoint_rows(find_missed_changes(tables, diff))

    def get_affected_loans(change_type: str, join_key: str) -> DataFrame:
        ids_df = missed_changes.frame.where(col("change") == change_type).selectExpr(
            f"id AS {join_key}"
        )
        return tables.circulation.join(missed_changes.hinted(ids_df), join_key, "semi")

    returned_df = get_affected_loans("returned", "id").selectExpr(
        "id", "checkin_time AS checkin_date"
    )
    used_df = compute_item_metrics(
        get_affected_loans("used", "target_copy"), diff.as_of
    ).withColumnRenamed("copyid", "id")
    return union_all(
        [
            missed_changes.frame.where(_REMOVED_PREDICATE),
            returned_df.selectExpr("*", "'circs' AS dataset", "'returned' AS change"),
            used_df.selectExpr("*", "'items' AS dataset", "'used' AS change"),
        ]
    )


class CorrectedTables:
    """The recipient's items, loans, patrons and holds, keyed by source ID. ``change`` is a row's last correction type."""

    def __init__(self, spark: SparkSession, path: Location):
        self.spark = spark
        self.tables = {
            dataset: StoredTable(
                spark,
                f"{path}/{dataset.name}",
                f"{dataset.keyed_schema}, change string",
                [dataset.key],
                _REMOVED_PREDICATE,
            )
            for dataset in _CORRECTED_COLUMNS
        }

    def _for_each(self, func: Callable[[Dataset], None]) -> None:
        for future in run_concurrently(self.spark, func, self.tables).values():
            future.result()

    def load_full(self, extract: Callable[[Dataset], DataFrame]) -> None:
        """Overwrite the tables with the datasets of a full run."""
        self._for_each(
            lambda dataset: self.tables[dataset].replace(
                extract(dataset).withColumn("change", lit(None))
            )
        )

    def correct(self, corrections: DataFrame) -> None:
        """Apply the output of ``build_corrections`` to the stored rows. Idempotent, and atomic per table."""
        corrections = checkpoint_rows(corrections)

        def apply_corrections(dataset: Dataset) -> None:
            table = self.tables[dataset]
            columns = _CORRECTED_COLUMNS[dataset]
            updates_df = corrections.frame.where(col("dataset") == dataset.name)
            updates_df = updates_df.selectExpr(
                f"id AS {dataset.key}", "change", *columns
            )
            affected_df = table.read().join(
                corrections.hinted(updates_df.select(dataset.key)), dataset.key, "semi"
            )
            table.upsert(
                affected_df.drop("change", *columns).join(updates_df, dataset.key)
            )

        self._for_each(apply_corrections)

    def lines(self) -> DataFrame:
        """Return every stored row as a ``line`` in the delivery format, with its ``dataset``, ``id`` and ``change``."""
        dfs_by_dataset = {
            dataset: table.read() for dataset, table in self.tables.items()
        }
        return union_all(
            [
                df.select(
                    lit(dataset.name),
                    dataset.key,
                    "change",
                    format_delimited_line(df, dataset.columns),
                ).toDF("dataset", "id", "change", "line")
                for dataset, df in dfs_by_dataset.items()
            ]
        )
