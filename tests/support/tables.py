"""Helpers for writing small source tables from Python rows."""

from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from shelfmetrics.sources.schemas import TABLE_SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
    "map<string,string>": pa.map_(pa.string(), pa.string()),
}


def at(text: str) -> datetime:
    """Parse an ISO 8601 string as a UTC timestamp."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


DEFAULT_TIMESTAMP = at("2020-01-01")

# Default values for columns that a test omits. Columns without a default are null.
DEFAULTS = {
    "bib_record": {"marc": "<record/>", "edit_date": DEFAULT_TIMESTAMP},
    "bib_field": {"tag": "020", "subfield": "a"},
    "bib_volume": {
        "owning_lib": 10,
        "prefix": 0,
        "suffix": 0,
        "edit_date": DEFAULT_TIMESTAMP,
        "deleted": False,
    },
    "item_copy": {
        "circ_lib": 10,
        "status": 0,
        "edit_date": DEFAULT_TIMESTAMP,
        "deleted": False,
    },
    "circulation": {"circ_lib": 10, "target_copy": 1, "xact_start": DEFAULT_TIMESTAMP},
    "hold_request": {
        "hold_type": "T",
        "pickup_lib": 10,
        "request_time": DEFAULT_TIMESTAMP,
    },
    "patron": {
        "home_ou": 10,
        "last_update_time": DEFAULT_TIMESTAMP,
        "barred": False,
        "deleted": False,
        "active": True,
    },
}

# Lookup rows used unless a test overrides them: a root org unit, systems 2 and 3, their branches, and one code per kind.
FIXED_ROWS = {
    "org_unit": [
        (1, "NETWORK", None),
        (2, "ARVEN", 1),
        (3, "Dunek", 1),
        (10, "ARVEN-01", 2),
        (11, "ARVEN-02", 2),
        (12, "DUNEK-01", 3),
    ],
    "code_label": [
        (0, "prefix", ""),
        (0, "suffix", ""),
        (0, "status", "Available"),
        (0, "location", "Stacks"),
    ],
}


def build_arrow_table(table: str, rows: list) -> pa.Table:
    """Build a source table from rows given as tuples of all columns or dicts of a subset of columns."""
    schema = pa.schema(
        (name, _ARROW_TYPES[dtype])
        for name, dtype in map(str.split, TABLE_SCHEMAS[table].split(", "))
    )
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(
        [DEFAULTS.get(table, {}) | row for row in row_dicts], schema
    )


def write_tables(folder: Path, **rows_by_table: list) -> str:
    """Write all source tables as Parquet. Omitted tables use ``FIXED_ROWS`` if available and are otherwise empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for table in TABLE_SCHEMAS:
        pq.write_table(
            build_arrow_table(table, (FIXED_ROWS | rows_by_table).get(table, [])),
            folder / f"{table}.parquet",
        )
    return str(folder)


def marc(*fields: tuple[str, str, str]) -> str:
    """Build a MARCXML record with one data field for each ``(tag, code, XML text)`` tuple."""
    body = "".join(
        f'<datafield tag="{tag}"><subfield code="{code}">{text}</subfield></datafield>'
        for tag, code, text in fields
    )
    return f"<record>{body}</record>"
