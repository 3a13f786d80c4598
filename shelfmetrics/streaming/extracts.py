"""Streaming exports of loans and catalogue records."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from shelfmetrics.operators import catalog
from shelfmetrics.operators.datasets import CIRCS, enrich_loans
from shelfmetrics.operators.holdings import live_loans
from shelfmetrics.operators.joins import checkpoint_rows
from shelfmetrics.operators.ordered import top_n_per_group
from shelfmetrics.operators.org_tree import Scope
from shelfmetrics.reports.quality import MALFORMED_RECORDS_SCHEMA
from shelfmetrics.sources.files import Location
from shelfmetrics.sources.stored_table import StoredTable
from shelfmetrics.sources.tables import SourceTables
from shelfmetrics.streaming.live_table import LiveTable

BIB_FIELDS_SCHEMA = (
    "id bigint, well_formed boolean, upc string, mat_type string, title string, author string, "
    "publication_date string, publisher string"
)


def build_loan_export(
    tables: SourceTables, circulation: DataFrame, scope: Scope, path: Location
) -> LiveTable:
    """Build an append-only export of incoming loans of items owned within ``scope``, using the circs schema.

    Items and patrons are filtered by the batch's join keys at scan time, before any shuffle.
    """

    def prepare(batch_df: DataFrame, batch_id: int) -> DataFrame:
        new_loans = checkpoint_rows(batch_df)
        filtered_tables = tables.replace(
            circulation=new_loans.frame,
            bib_volume=tables.tree.with_scope(tables.bib_volume, "owning_lib", [scope]),
            item_copy=new_loans.restrict(tables.item_copy, "id", "target_copy"),
            patron=new_loans.restrict(tables.patron, "id", "usr"),
        )
        return enrich_loans(filtered_tables, live_loans(filtered_tables))

    return LiveTable(
        StoredTable(tables.spark, path, CIRCS.keyed_schema), circulation, prepare
    )


def build_bib_fields(
    bib_record: DataFrame, path: Location, quarantine_path: Location
) -> LiveTable:
    """Build a live table that upserts the exported fields of each incoming record by id.

    Later batches overwrite earlier ones; within a batch, the most recently edited version wins. Malformed
    records are still upserted, and their raw MARC is also appended to ``quarantine_path``.
    """
    spark = bib_record.sparkSession
    quarantine_table = StoredTable(spark, quarantine_path, MALFORMED_RECORDS_SCHEMA)
    table = StoredTable(spark, path, BIB_FIELDS_SCHEMA, key=["id"])

    def prepare(batch_df: DataFrame, batch_id: int) -> DataFrame:
        latest_df = top_n_per_group(
            batch_df, ["id"], [desc("edit_date"), "marc", "title", "author"], 1
        )
        records_df = catalog.with_marc_fields(latest_df).selectExpr(
            *table.columns, "if(well_formed, NULL, marc) AS marc"
        )
        records_df = checkpoint_rows(records_df).frame
        quarantine_table.upsert(records_df.where("NOT well_formed"), commit=batch_id)
        return records_df

    return LiveTable(table, bib_record, prepare)
