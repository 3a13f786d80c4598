"""Point lookups against the warehouse that read only the row groups containing the requested records."""

from collections.abc import Sequence
from datetime import datetime
from functools import cache

from pyspark.sql import DataFrame

from shelfmetrics.operators.datasets import HOLDS, Dataset
from shelfmetrics.operators.joins import checkpoint_rows
from shelfmetrics.plans.hold_lookups import HOLD_LAYOUTS, fetch_hold_source_rows
from shelfmetrics.session import create_local_df, run_concurrently
from shelfmetrics.sources.tables import SourceTables
from shelfmetrics.sources.warehouse import WarehouseSnapshot

_REQUESTED_IDS = None

# For each dataset except holds, maps the layouts it reads to the column that supplies their lookup keys.
# Each such column comes from a table with one row per key, so no step has more keys than there are requested IDs.
LOOKUP_PATHS = {
    "bibs": {"bib_record": _REQUESTED_IDS, "bib_field": _REQUESTED_IDS},
    "items": {
        "item_copy": _REQUESTED_IDS,
        "loans_by_item": _REQUESTED_IDS,
        "bib_volume": "item_copy.call_number",
        "bib_record": "bib_volume.record",
        "bib_field": "bib_volume.record",
    },
    "circs": {
        "circulation": _REQUESTED_IDS,
        "patron": "circulation.usr",
        "item_copy": "circulation.target_copy",
        "bib_volume": "item_copy.call_number",
    },
    "patrons": dict.fromkeys(
        ["patron", "loans_by_patron", "patron_activity", "patron_address"],
        _REQUESTED_IDS,
    ),
}


def fetch_source_rows(
    snapshot: WarehouseSnapshot, dataset: Dataset, ids: Sequence[int]
) -> dict[str, DataFrame]:
    """Follow the dataset's lookup path and return the rows needed for these IDs, keyed by source table."""
    dfs_by_table = {}

    @cache
    def collect_keys(foreign_key: str | None) -> set[int]:
        if foreign_key is _REQUESTED_IDS:
            return set(ids) - {None}
        table, column = foreign_key.split(".")
        return {key for (key,) in dfs_by_table[table].select(column).collect()} - {None}

    for layout, foreign_key in LOOKUP_PATHS[dataset.name].items():
        dfs_by_table["circulation" if layout.startswith("loans_by_") else layout] = (
            snapshot.having(layout, collect_keys(foreign_key))
        )
    return dfs_by_table


def lookup_by_ids(
    snapshot: WarehouseSnapshot,
    source: SourceTables,
    dataset: Dataset,
    ids: Sequence[int],
    as_of: datetime,
) -> DataFrame:
    """Return one row per ``requested_id``, like ``Dataset.by_ids``, for a list small enough to inline in a query plan.

    Tables outside the lookup path, such as the branch tree, are read from ``source``. Hold lookups fall back
    to ``source`` entirely if the snapshot lacks any of the layouts needed to find competing holds.
    """
    if dataset is not HOLDS:
        source = source.replace(**fetch_source_rows(snapshot, dataset, ids))
    elif set(HOLD_LAYOUTS) <= set(snapshot.layouts):
        # Computing demand scans each table several times, so checkpoint the index lookup results first.
        dfs_by_table = fetch_hold_source_rows(snapshot, source, set(ids) - {None})
        futures = run_concurrently(
            source.spark,
            lambda table: checkpoint_rows(dfs_by_table[table]).frame,
            dfs_by_table,
        )
        source = source.replace(
            **{table: future.result() for table, future in futures.items()}
        )
    requested_df = create_local_df(
        source.spark, [(record_id,) for record_id in ids], "requested_id bigint"
    )
    return dataset.by_ids(source, requested_df, "requested_id", as_of)
