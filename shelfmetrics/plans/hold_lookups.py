"""Indexed warehouse lookups for holds: resolve holds to titles, then find the competing holds on those titles.

Each step reads only the row groups for the keys returned by the previous step. Lookup cost therefore scales
with the number of copies and holds on the matched titles, not with the size of the consortium.
"""

from collections import defaultdict
from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shelfmetrics.operators.holds import get_primary_metarecords
from shelfmetrics.operators.joins import union_all
from shelfmetrics.sources.tables import SourceTables
from shelfmetrics.sources.warehouse import INDEXES, WarehouseSnapshot, build_key_filter

HOLD_LAYOUTS = (
    "hold_request",
    "item_copy",
    "bib_volume",
    "bib_record",
    "metarecord_map",
    *INDEXES,
)

# Prune the wide tables to the columns needed to compute hold demand.
_LOOKUP_COLUMNS = {
    "item_copy": ["id", "call_number", "part_id"],
    "bib_volume": ["id", "record"],
    "bib_record": ["id"],
}


class _TableTraversal:
    """Follows keys across tables and accumulates the rows read from each."""

    def __init__(self, landing: WarehouseSnapshot, source: SourceTables):
        self._landing, self._source = landing, source
        self._read: dict[str, list[DataFrame]] = defaultdict(list)

    def keep(self, table: str, df: DataFrame) -> DataFrame:
        """Record ``df`` as rows read from ``table`` and return it unchanged."""
        self._read[table].append(df.select(_LOOKUP_COLUMNS.get(table, "*")))
        return df

    def _step(self, layout: str, *keys: DataFrame) -> DataFrame:
        return self.keep(
            INDEXES[layout].table if layout in INDEXES else layout,
            self._landing.matching(layout, *keys),
        )

    def _filed(self, column: str, keys: DataFrame) -> DataFrame:
        return self.keep(
            "item_part_map", build_key_filter(keys)(self._source.item_part_map, column)
        )

    def _items_of(self, part_ids: DataFrame) -> DataFrame:
        if self._source.several_parts:
            return self._step(
                "item_copy", self._filed("part", part_ids).select("target_copy")
            )
        return self._step("items_by_part", part_ids)

    def _parts_of(self, items: DataFrame) -> DataFrame:
        if self._source.several_parts:
            return self._filed("target_copy", items.select("id")).select("part")
        return items.select("part_id")

    def to_titles(self, holds: DataFrame) -> list[DataFrame]:
        """Read the rows reachable from the holds' targets and return the candidate title IDs."""

        def get_targets(hold_type: str) -> DataFrame:
            return holds.where(col("hold_type") == hold_type).select("target")

        item_dfs = self._step("item_copy", get_targets("C")), self._step(
            "items_by_volume", get_targets("V")
        )
        volume_ids = (
            df.select("call_number")
            for df in (*item_dfs, self._items_of(get_targets("P")))
        )
        volumes = self._step("bib_volume", *volume_ids)
        metarecords = self._step("metarecord_map", get_targets("M"))
        return [
            get_targets("T"),
            volumes.select("record"),
            metarecords.select("master_record"),
        ]

    def to_rivals(self, title_ids: list[DataFrame]) -> None:
        """Read every hold target that can count toward these titles, and the unclosed holds on those targets."""
        records = self._step("bib_record", *title_ids)
        volumes = self._step("volumes_by_title", *title_ids)
        items = self._step("items_by_volume", volumes.select("id"))
        # Only the third lookup is recorded. It covers the first two, as a title is an edition of its primary metarecord.
        primary_metarecords = get_primary_metarecords(
            self._landing.matching("works_by_title", *title_ids)
        )
        editions = self._landing.matching(
            "metarecord_map", primary_metarecords.select("metarecord")
        )
        metarecords = self._step("works_by_title", editions.select("source"))
        target_ids = (df.select("id") for df in (records, volumes, items))
        self._step(
            "holds_by_target",
            *target_ids,
            self._parts_of(items),
            metarecords.select("metarecord")
        )

    def tables(self) -> dict[str, DataFrame]:
        """Return the deduplicated rows read so far, keyed by source table."""
        return {table: union_all(dfs).distinct() for table, dfs in self._read.items()}


def fetch_hold_source_rows(
    landing: WarehouseSnapshot, source: SourceTables, hold_ids: Collection[int]
) -> dict[str, DataFrame]:
    """Return a subset of each source table that yields the same title and demand for these holds as a full scan.

    If items can belong to multiple parts, the item-to-part mappings are read from ``source``.
    """
    traversal = _TableTraversal(landing, source)
    traversal.to_rivals(
        traversal.to_titles(
            traversal.keep("hold_request", landing.having("hold_request", hold_ids))
        )
    )
    return traversal.tables()
