"""The five exported datasets: bibs, items, circs, patrons and holds.

The scope and cut-off determine which rows are exported. Their usage and demand metrics always
cover all loans and holds.

``literal`` preserves four legacy export behaviours for recipients who depend on them: ISBNs never
come from the record summary, a missing format is null, only the first gap in a call number is
collapsed, and the previous year's loan count duplicates the current year's.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shelfmetrics.functions.times import instant
from shelfmetrics.operators import catalog, changes, usage
from shelfmetrics.operators.changes import Selection
from shelfmetrics.operators.holdings import live_items, live_loans
from shelfmetrics.operators.holds import with_demand
from shelfmetrics.operators.joins import Checkpoint, lookup, checkpoint_rows, union_all
from shelfmetrics.operators.labels import with_branch, with_call_number, with_label
from shelfmetrics.sources.tables import SourceTables


def _enrich_bibs(
    tables: SourceTables, bibs: DataFrame, as_of: datetime, literal: bool
) -> DataFrame:
    titles = catalog.with_isbn(
        catalog.with_marc_fields(tables.bib_record), tables.bib_field, not literal
    )
    if literal:
        titles = titles.withColumn("mat_type", catalog.known_format())
    return bibs.join(titles, "id")


def _enrich_items(
    tables: SourceTables, items: DataFrame, as_of: datetime, literal: bool
) -> DataFrame:
    titles = catalog.with_isbn(
        catalog.with_upc(tables.bib_record), tables.bib_field, not literal
    )
    items = usage.with_item_usage(items, tables, as_of)
    items = lookup(
        items, titles.selectExpr("id AS bibid", "isbn", "upc"), "bibid", "left"
    )
    # Join labels last, so that the shuffles above move codes rather than text.
    items = with_branch(tables, items, "circ_lib", "branch_location")
    items = with_branch(tables, items, "owning_lib", "owning_branch")
    items = with_label(tables, with_label(tables, items, "status"), "location", "left")
    location = col("location_label")
    return with_call_number(tables, items, literal).withColumns(
        {
            "collection_code": location,
            "shelf_location": location,
            "mat_type": col("circ_modifier"),
            "status": col("status_label"),
        }
    )


def enrich_loans(tables: SourceTables, loans: DataFrame) -> DataFrame:
    """Add the export columns to loans of live items. These depend on neither ``as_of`` nor literal mode."""
    if "patron_id" not in loans.columns:
        loans = lookup(
            loans,
            tables.patron.selectExpr("id AS usr", "id AS patron_id"),
            "usr",
            "left",
        )
    loans = with_branch(tables, loans, "circ_lib", "checkout_branch")
    return loans.withColumnsRenamed(
        {"xact_start": "checkout_date", "checkin_time": "checkin_date"}
    )


def _enrich_patrons(
    tables: SourceTables, patrons: DataFrame, as_of: datetime, literal: bool
) -> DataFrame:
    patrons = (
        usage.with_patron_usage(patrons, tables, as_of)
        .join(usage.get_last_activity(tables.patron_activity), "patronid", "left")
        .join(usage.get_latest_addresses(tables.patron_address), "patronid", "left")
        .withColumn("patron_status", usage.patron_status())
        .withColumnsRenamed(
            {"expire_date": "exiration_date", "create_date": "patron_create_date"}
        )
    )
    if literal:
        patrons = patrons.withColumn(
            "patron_prev_year_circ_count", col("patron_circ_ytd")
        )
    return with_branch(tables, patrons, "home_ou", "patron_branch")


def _enrich_holds(
    tables: SourceTables, holds: DataFrame, as_of: datetime, literal: bool
) -> DataFrame:
    holds = with_branch(
        tables, with_demand(tables, holds, as_of), "pickup_lib", "branch"
    )
    return holds.withColumn("report_time", instant(as_of))


@dataclass(frozen=True)
class Dataset:
    """Definition of an exported dataset.

    ``schema`` is the output file schema and ``key`` the source id used as the sort key. ``records``
    returns all source records, ``changed`` returns those matching a selection, and ``describe`` enriches
    either with the export columns. ``links`` lists the tables that enrichment reads, as
    ``(table, join key in the table, join key in the record)``.
    """

    name: str
    key: str
    schema: str
    records: Callable[[SourceTables], DataFrame]
    changed: Callable[[SourceTables, Selection], DataFrame]
    describe: Callable[[SourceTables, DataFrame, datetime, bool], DataFrame]
    links: tuple[tuple[str, str, str], ...] = ()

    @property
    def columns(self) -> list[str]:
        """The output column names."""
        return [column.split()[0] for column in self.schema.split(",")]

    @property
    def keyed_columns(self) -> list[str]:
        """The output column names, with the source id prepended if the schema omits it."""
        return self.columns if self.key in self.columns else [self.key, *self.columns]

    @property
    def keyed_schema(self) -> str:
        """The schema of ``keyed_columns``."""
        return (
            self.schema
            if self.key in self.columns
            else f"{self.key} bigint, {self.schema}"
        )

    def narrowed(self, tables: SourceTables, records: Checkpoint) -> SourceTables:
        """Filter the linked tables to the rows that ``records`` reference.

        A typical incremental export has few ids, which filter the tables at scan time and avoid shuffling the
        loan history. For many ids, aggregating a whole table is cheaper than semi-joining it first. Catalogue
        records are always filtered first, because parsing them costs more than either.
        """
        for table, key, own_key in self.links:
            if records.small or table == "bib_record":
                tables = tables.cut(
                    table, key, partial(records.restrict, key=key, own_key=own_key)
                )
        return tables

    def describe_some(
        self,
        tables: SourceTables,
        records: DataFrame | Checkpoint,
        as_of: datetime,
        literal: bool = False,
    ) -> DataFrame:
        """Add the export columns to a subset of records, pre-filtering the linked tables where worthwhile."""
        if isinstance(records, DataFrame):
            if not self.links:
                return self.describe(tables, records, as_of, literal)
            records = checkpoint_rows(records)
        return self.describe(
            self.narrowed(tables, records), records.frame, as_of, literal
        )

    def extract_scopes(
        self, tables: SourceTables, selection: Selection, literal: bool = False
    ) -> DataFrame:
        """Return the selected rows as typed columns, including ``scope`` and the source id."""
        enriched = self.describe_some(
            tables, self.changed(tables, selection), selection.as_of, literal
        )
        return enriched.select("scope", *self.keyed_columns)

    def extract(
        self, tables: SourceTables, selection: Selection, literal: bool = False
    ) -> DataFrame:
        """Return the selected rows of a single scope as typed columns, including the source id."""
        return self.extract_scopes(tables, selection, literal).drop("scope")

    def everything(
        self, tables: SourceTables, as_of: datetime, literal: bool = False
    ) -> DataFrame:
        """Return all records that can be enriched, with no scope or cut-off filter."""
        return self.describe(tables, self.records(tables), as_of, literal).select(
            self.keyed_columns
        )

    def by_ids(
        self, tables: SourceTables, ids: DataFrame, id_col: str, as_of: datetime
    ) -> DataFrame:
        """Return one row per row of ``ids``, including duplicates; unmatched ids get null detail columns."""
        distinct_ids = checkpoint_rows(ids.select(id_col).distinct())
        enriched = self.describe_some(
            tables, distinct_ids.restrict(self.records(tables), self.key, id_col), as_of
        )
        detail_cols = [name for name in self.keyed_columns if name != id_col]
        return lookup(
            ids,
            enriched.select(col(self.key).alias(id_col), *detail_cols),
            id_col,
            "left",
        )


# The schemas match the recipient's file layouts, including the misspelling "exiration_date".
BIBS = Dataset(
    name="bibs",
    key="id",
    schema=(
        "id bigint, isbn string, upc string, mat_type string, title string, author string, "
        "publication_date string, publisher string"
    ),
    records=lambda tables: tables.bib_record.select("id"),
    changed=changes.changed_bibs,
    describe=_enrich_bibs,
    links=(("bib_record", "id", "id"), ("bib_field", "record", "id")),
)
ITEMS = Dataset(
    name="items",
    key="copyid",
    schema=(
        "copyid bigint, barcode string, bibid bigint, isbn string, upc string, collection_code string, "
        "mat_type string, branch_location string, owning_branch string, call_number string, "
        "shelf_location string, create_date timestamp, status string, last_checkout timestamp, "
        "last_checkin_date timestamp, due_date timestamp, ytd_circ_count bigint, circ_count bigint"
    ),
    records=live_items,
    changed=changes.changed_items,
    describe=_enrich_items,
    links=(
        ("bib_record", "id", "bibid"),
        ("bib_field", "record", "bibid"),
        ("circulation", "target_copy", "copyid"),
    ),
)
CIRCS = Dataset(
    name="circs",
    key="circ_id",
    schema=(
        "copyid bigint, barcode string, bibid bigint, checkout_date timestamp, checkout_branch string, "
        "patron_id bigint, due_date timestamp, checkin_date timestamp"
    ),
    records=live_loans,
    changed=changes.changed_loans,
    describe=lambda tables, loans, as_of, literal: enrich_loans(tables, loans),
)
PATRONS = Dataset(
    name="patrons",
    key="patronid",
    schema=(
        "patronid bigint, exiration_date timestamp, patron_branch string, patron_status string, "
        "patron_circ_ytd bigint, patron_prev_year_circ_count bigint, patron_circ_count bigint, "
        "patron_last_active timestamp, patron_last_checkout_date timestamp, patron_create_date timestamp, "
        "street1 string, street2 string, city string, state string, zip string"
    ),
    records=lambda tables: tables.patron.withColumnRenamed("id", "patronid"),
    changed=changes.changed_patrons,
    describe=_enrich_patrons,
    links=tuple(
        (table, "usr", "patronid")
        for table in ("circulation", "patron_activity", "patron_address")
    ),
)
HOLDS = Dataset(
    name="holds",
    key="hold_id",
    schema="bibid bigint, branch string, current_request_count bigint, report_time timestamp",
    records=lambda tables: tables.hold_request.withColumnRenamed("id", "hold_id"),
    changed=changes.changed_holds,
    describe=_enrich_holds,
)

DATASETS = {dataset.name: dataset for dataset in (BIBS, ITEMS, CIRCS, PATRONS, HOLDS)}

# The columns that literal mode can change.
LITERAL_COLUMNS = {
    "bibs": ["isbn", "mat_type"],
    "items": ["isbn", "call_number"],
    "patrons": ["patron_prev_year_circ_count"],
}


def get_changed_ids(tables: SourceTables, selection: Selection) -> DataFrame:
    """Return the ``scope``, ``dataset`` and source ``id`` of every selected record."""
    return union_all(
        [
            dataset.changed(tables, selection).selectExpr(
                "scope", f"'{name}' AS dataset", f"{dataset.key} AS id"
            )
            for name, dataset in DATASETS.items()
        ]
    )
