"""Joins from items to volumes, which link a physical copy to its title and owning library."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shelfmetrics.operators.joins import join_small_table, broadcast_if_small, lookup
from shelfmetrics.sources.tables import SourceTables

LIVE_ITEM_PREDICATE = "NOT item_deleted AND NOT volume_deleted"

_LOAN_COLUMN_RENAMES = {"id": "circ_id", "target_copy": "copyid"}


def join_items_to_volumes(tables: SourceTables) -> DataFrame:
    """Inner-join items to their volumes, including soft-deleted rows."""
    items = tables.item_copy.withColumnsRenamed(
        {
            "id": "copyid",
            "call_number": "volume_id",
            "edit_date": "item_edited",
            "deleted": "item_deleted",
        }
    )
    volumes = tables.bib_volume.withColumnsRenamed(
        {
            "id": "volume_id",
            "record": "bibid",
            "edit_date": "volume_edited",
            "deleted": "volume_deleted",
        }
    )
    return lookup(items, volumes, "volume_id")


def live_items(tables: SourceTables) -> DataFrame:
    """Return items where neither the item nor its volume is deleted."""
    return join_items_to_volumes(tables).where(LIVE_ITEM_PREDICATE)


def loans(tables: SourceTables) -> DataFrame:
    """Return all loans, with the loan id renamed to ``circ_id`` and the item id to ``copyid``."""
    return tables.circulation.withColumnsRenamed(_LOAN_COLUMN_RENAMES)


def title_loans(tables: SourceTables) -> DataFrame:
    """Return loans of known items, including deleted ones, with the item's ``bibid`` and ``owning_lib``."""
    return lookup(
        loans(tables),
        join_items_to_volumes(tables).select("copyid", "bibid", "owning_lib"),
        "copyid",
    )


def live_loans(tables: SourceTables, *item_columns: str) -> DataFrame:
    """Return loans of live items, with the item's ``barcode``, ``bibid`` and any extra ``item_columns``.

    If the loans are bucketed by item, only the item side of the join is shuffled or broadcast.
    """
    items = live_items(tables).select("copyid", "barcode", "bibid", *item_columns)
    bucketed = tables.shortcuts.by_key.get("target_copy")
    if bucketed is None:
        return lookup(loans(tables), items, "copyid")
    non_skewed = join_small_table(
        bucketed.ordinary.withColumnsRenamed(_LOAN_COLUMN_RENAMES), items, "copyid"
    )
    if not bucketed.crowded_keys:
        return non_skewed
    hot_items = broadcast_if_small(
        items.where(col("copyid").isin(bucketed.crowded_keys)),
        len(bucketed.crowded_keys),
    )
    return non_skewed.union(
        join_small_table(
            bucketed.crowded.withColumnsRenamed(_LOAN_COLUMN_RENAMES),
            hot_items,
            "copyid",
        )
    )
