"""Declared schemas of the twelve source tables, and schema validation for stored data."""

from pyspark.sql.types import (
    ArrayType,
    ByteType,
    CharType,
    DataType,
    IntegerType,
    LongType,
    MapType,
    ShortType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
    VarcharType,
)

SOURCE_SCHEMAS = {
    "org_unit": "id bigint, shortname string, parent_ou bigint",
    "code_label": "id bigint, kind string, label string",
    "bib_record": (
        "id bigint, marc string, edit_date timestamp, title string, author string, "
        "summary_isbn array<string>, attrs map<string,string>"
    ),
    "bib_field": "record bigint, tag string, subfield string, value string",
    "metarecord_map": "metarecord bigint, source bigint, master_record bigint",
    "bib_volume": (
        "id bigint, record bigint, owning_lib bigint, label string, prefix bigint, suffix bigint, "
        "edit_date timestamp, deleted boolean"
    ),
    "item_copy": (
        "id bigint, barcode string, call_number bigint, location bigint, circ_lib bigint, "
        "circ_modifier string, status bigint, create_date timestamp, edit_date timestamp, "
        "deleted boolean, part_id bigint"
    ),
    "circulation": (
        "id bigint, usr bigint, target_copy bigint, circ_lib bigint, xact_start timestamp, "
        "xact_finish timestamp, due_date timestamp, checkin_time timestamp"
    ),
    "hold_request": (
        "id bigint, hold_type string, target bigint, pickup_lib bigint, request_time timestamp, "
        "cancel_time timestamp, expire_time timestamp, fulfillment_time timestamp"
    ),
    "patron": (
        "id bigint, home_ou bigint, expire_date timestamp, create_date timestamp, "
        "last_update_time timestamp, barred boolean, deleted boolean, active boolean"
    ),
    "patron_activity": "usr bigint, event_time timestamp",
    "patron_address": (
        "id bigint, usr bigint, street1 string, street2 string, city string, state string, post_code string"
    ),
}

# Relations that replace four of the source tables in a normalised source; see ``normalized``.
RELATION_SCHEMAS = {
    "bib": "id bigint, marc string, edit_date timestamp",
    "bib_summary": "id bigint, title string, author string, isbn array<string>",
    "bib_attr": "id bigint, attrs map<string,string>",
    "item": SOURCE_SCHEMAS["item_copy"].removesuffix(", part_id bigint"),
    "item_part": "target_copy bigint, part bigint",
    "metarecord": "id bigint, master_record bigint",
    "metarecord_source": "metarecord bigint, source bigint",
    "item_status": "id bigint, name string",
    "item_location": "id bigint, name string",
    "volume_prefix": "id bigint, label string",
    "volume_suffix": "id bigint, label string",
}

# Tables captured in the ``source_change`` change feed, mapped to the name of their ID column in the feed.
FEED_IDS = {
    "bib_volume": "volume_id",
    "item_copy": "copy_id",
    "circulation": "circ_id",
    "hold_request": "hold_id",
    "patron": "patron_id",
}

_CHANGE_FEED_COLUMNS = dict.fromkeys(
    column
    for table, id_column in FEED_IDS.items()
    for column in SOURCE_SCHEMAS[table].replace("id", id_column, 1).split(", ")
)

# Optional source tables that only some jobs read.
ADDITIONAL_SCHEMAS = {
    "circulation_entry": "circ_id bigint, entered_at timestamp",
    "item_part_map": "part bigint, target_copy bigint",
    "source_change": ", ".join(
        [
            "change_id bigint, changed_at timestamp, table_name string",
            *_CHANGE_FEED_COLUMNS,
        ]
    ),
}

TABLE_SCHEMAS = SOURCE_SCHEMAS | ADDITIONAL_SCHEMAS

# Stored types that convert losslessly to each declared type. Timestamps without a time zone are read as UTC.
_COMPATIBLE_TYPES = {
    LongType: (ByteType, ShortType, IntegerType, LongType),
    TimestampType: (TimestampType, TimestampNTZType),
    StringType: (StringType, VarcharType, CharType),
}


class SchemaMismatchError(ValueError):
    """Raised when stored data does not match the declared schema."""


def _is_compatible_type(stored: DataType, declared: DataType) -> bool:
    if not isinstance(stored, _COMPATIBLE_TYPES.get(type(declared), type(declared))):
        return False
    if isinstance(declared, ArrayType):
        return _is_compatible_type(stored.elementType, declared.elementType)
    if isinstance(declared, MapType):
        return _is_compatible_type(
            stored.keyType, declared.keyType
        ) and _is_compatible_type(stored.valueType, declared.valueType)
    return True


def get_declared_schema(table: str) -> StructType:
    """Return the declared schema of a source table or relation."""
    return StructType.fromDDL((TABLE_SCHEMAS | RELATION_SCHEMAS)[table])


def validate_schema(table: str, stored_schema: StructType) -> StructType:
    """Check that ``stored_schema`` is compatible with the table's declared schema, and return the latter.

    Spark reads a missing column as nulls, which would silently produce an empty export.
    """
    declared_schema = get_declared_schema(table)
    stored_types = {field.name.lower(): field.dataType for field in stored_schema}
    errors = []
    for field in declared_schema:
        actual_type = stored_types.get(field.name)
        if actual_type is None:
            errors.append(f"{table}.{field.name} is missing")
        elif not _is_compatible_type(actual_type, field.dataType):
            expected_type = field.dataType.simpleString()
            errors.append(
                f"{table}.{field.name} is {actual_type.simpleString()}, not {expected_type}"
            )
    if errors:
        raise SchemaMismatchError("; ".join(errors))
    return declared_schema
