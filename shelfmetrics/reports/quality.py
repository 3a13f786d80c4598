"""Data quality checks on source tables and exports: completeness, referential integrity and omitted rows."""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    bit_or,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    when,
)
from pyspark.sql.types import ArrayType, MapType, StringType, StructField

from shelfmetrics.functions.text import strip_whitespace_sql
from shelfmetrics.functions.times import MICROS_PER_DAY, instant, micros_between
from shelfmetrics.operators import catalog
from shelfmetrics.operators.changes import MIN_TIMESTAMP, Selection
from shelfmetrics.operators.holdings import (
    LIVE_ITEM_PREDICATE,
    live_items,
    live_loans,
    loans,
    join_items_to_volumes,
)
from shelfmetrics.operators.joins import lookup, checkpoint_rows, union_all
from shelfmetrics.operators.labels import get_code_labels
from shelfmetrics.session import create_local_df
from shelfmetrics.sources.files import Location
from shelfmetrics.sources.schemas import SOURCE_SCHEMAS
from shelfmetrics.sources.stored_table import StoredTable
from shelfmetrics.sources.tables import SourceTables

LABEL_KINDS = ("prefix", "suffix", "location", "status")

# For each source table, its foreign key columns and the table or label kind that each references.
SOURCE_FOREIGN_KEYS = {
    "org_unit": {"parent_ou": "org_unit"},
    "bib_field": {"record": "bib_record"},
    "metarecord_map": {"source": "bib_record", "master_record": "bib_record"},
    "bib_volume": {
        "record": "bib_record",
        "owning_lib": "org_unit",
        "prefix": "prefix",
        "suffix": "suffix",
    },
    "item_copy": {
        "call_number": "bib_volume",
        "circ_lib": "org_unit",
        "location": "location",
        "status": "status",
    },
    "circulation": {
        "target_copy": "item_copy",
        "circ_lib": "org_unit",
        "usr": "patron",
    },
    "hold_request": {"pickup_lib": "org_unit"},
    "patron": {"home_ou": "org_unit"},
    "patron_activity": {"usr": "patron"},
    "patron_address": {"usr": "patron"},
}
DATASET_FOREIGN_KEYS = {
    "items": {"bibid": "bibs"},
    "circs": {"bibid": "bibs", "copyid": "items", "patron_id": "patrons"},
    "holds": {"bibid": "bibs"},
}

MALFORMED_RECORDS_SCHEMA = "id bigint, marc string"
REJECTED_ROWS_SCHEMA = "dataset string, id bigint, reason string"


def profile_columns(tables: SourceTables) -> DataFrame:
    """Count the rows, nulls and empty values of every source column, scanning each table once."""

    def build_stats_sql(field: StructField) -> str:
        size_functions = {
            StringType: "octet_length",
            ArrayType: "cardinality",
            MapType: "cardinality",
        }
        size_function = size_functions.get(type(field.dataType))
        empty_count_sql = (
            f"count_if({size_function}({field.name}) = 0)" if size_function else "0L"
        )
        return (
            f"struct('{field.name}' AS column_name, count(*) AS row_count, "
            f"count(*) - count({field.name}) AS null_count, {empty_count_sql} AS empty_count)"
        )

    def profile_table(table: str) -> DataFrame:
        stats_df = tables[table].selectExpr(
            f"array({', '.join(map(build_stats_sql, tables[table].schema))}) AS found"
        )
        return stats_df.selectExpr(f"'{table}' AS table_name", "inline(found)")

    return union_all([profile_table(table) for table in SOURCE_SCHEMAS])


def audit_foreign_keys(
    dfs: Mapping[str, DataFrame],
    foreign_keys: Mapping[str, Mapping[str, str]],
    targets: Mapping[str, DataFrame],
) -> DataFrame:
    """Count the total rows, null rows, dangling rows and distinct dangling values of each foreign key.

    ``targets`` holds a single column of unique ids for each referenced table. Every table is scanned once
    for all its foreign keys, and values are aggregated before the join.
    """
    fk_names = [
        f"{table}.{column}"
        for table, columns in foreign_keys.items()
        for column in columns
    ]
    target_indexes = {target: index for index, target in enumerate(targets)}

    def unpivot_keys(table: str) -> DataFrame:
        stack_args = [
            f"{fk_names.index(f'{table}.{column}')}, {target_indexes[target]}, {column}"
            for column, target in foreign_keys[table].items()
        ]
        return dfs[table].selectExpr(
            f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (link, target, id)"
        )

    key_counts_df = (
        union_all([unpivot_keys(table) for table in foreign_keys])
        .groupBy("link", "target", "id")
        .count()
    )
    target_ids_df = union_all(
        [
            df.toDF("id").selectExpr(
                f"{target_indexes[name]} AS target", "id", "1 AS found"
            )
            for name, df in targets.items()
        ]
    )
    all_fks_df = create_local_df(
        key_counts_df.sparkSession,
        [(index,) for index in range(len(fk_names))],
        "link int",
    )
    is_dangling = "id IS NOT NULL AND found IS NULL"
    return (
        union_all(
            [key_counts_df.join(target_ids_df, ["target", "id"], "left"), all_fks_df]
        )
        .groupBy("link")
        .agg(
            expr("zeroifnull(sum(count)) AS row_count"),
            expr("zeroifnull(sum(count) FILTER (WHERE id IS NULL)) AS null_rows"),
            expr(
                f"zeroifnull(sum(count) FILTER (WHERE {is_dangling})) AS dangling_rows"
            ),
            expr(f"count_if({is_dangling}) AS dangling_keys"),
        )
        .withColumn("link", lit(fk_names)[col("link")])
    )


def audit_source_foreign_keys(tables: SourceTables) -> DataFrame:
    """Count null and dangling foreign keys in the source tables, which silently drop or blank exported rows."""
    target_names = dict.fromkeys(
        target
        for columns in SOURCE_FOREIGN_KEYS.values()
        for target in columns.values()
    )
    targets = {
        name: (
            get_code_labels(tables, name).select(name)
            if name in LABEL_KINDS
            else tables[name].select("id")
        )
        for name in target_names
    }
    return audit_foreign_keys(
        {name: tables[name] for name in SOURCE_FOREIGN_KEYS},
        SOURCE_FOREIGN_KEYS,
        targets,
    )


def audit_dataset_foreign_keys(datasets: Mapping[str, DataFrame]) -> DataFrame:
    """Count foreign keys in the five exported datasets that have no match in the dataset they reference."""
    primary_keys = {"bibs": "id", "items": "copyid", "patrons": "patronid"}
    targets = {name: datasets[name].select(key) for name, key in primary_keys.items()}
    audit_df = audit_foreign_keys(datasets, DATASET_FOREIGN_KEYS, targets)
    return audit_df.withColumnsRenamed(
        {"dangling_rows": "missing_rows", "dangling_keys": "missing_keys"}
    )


def _explode_violations(conditions: Mapping[str, Column]) -> Column:
    """Emit one row for each condition that is true, containing the condition's name."""
    return explode(
        array_compact(
            array(*(when(condition, name) for name, condition in conditions.items()))
        )
    )


def find_rejected_rows(tables: SourceTables, selection: Selection) -> DataFrame:
    """Return in-scope items, loans and patrons that even an initial full export omits, one row per reason."""

    def find_violations(
        dataset: str,
        df: DataFrame,
        key: str,
        changed_at: Column,
        lookup_names: list[str],
    ) -> DataFrame:
        conditions = {
            "no_change_time": changed_at.isNull()
            | (changed_at <= instant(MIN_TIMESTAMP))
        }
        for name in lookup_names:
            lookup_df = (
                tables.org_unit.selectExpr("id AS circ_lib")
                if name == "branch"
                else get_code_labels(tables, name)
            )
            join_key = lookup_df.columns[0]
            df = lookup(
                df,
                lookup_df.selectExpr(join_key, f"true AS {name}_known"),
                join_key,
                "left",
            )
            conditions[f"unknown_{name}"] = col(f"{name}_known").isNull()
        return df.select(lit(dataset), key, _explode_violations(conditions)).toDF(
            "dataset", "id", "reason"
        )

    owned_tables = selection.owned(tables)
    edited_at = greatest("item_edited", "volume_edited")
    patrons_df = selection.in_scope(
        tables, tables.patron.where("NOT deleted"), "home_ou"
    )
    return union_all(
        [
            find_violations(
                "items",
                live_items(owned_tables),
                "copyid",
                edited_at,
                ["branch", "status", "prefix", "suffix"],
            ),
            find_violations(
                "circs",
                live_loans(owned_tables),
                "circ_id",
                col("xact_start"),
                ["branch"],
            ),
            find_violations("patrons", patrons_df, "id", col("last_update_time"), []),
        ]
    )


def quarantine_rejected_rows(
    tables: SourceTables, selection: Selection, quarantine_path: Location
) -> DataFrame:
    """Overwrite the quarantine table with ``find_rejected_rows``, for staff to correct, and return it."""
    table = StoredTable(tables.spark, quarantine_path, REJECTED_ROWS_SCHEMA)
    table.replace(find_rejected_rows(tables, selection))
    return table.read()


def find_missed_changes(tables: SourceTables, selection: Selection) -> DataFrame:
    """Return changes since the cutoff that an incremental export misses: deletions, usage, returns and closed holds."""

    def is_recent(timestamp: Column | str) -> Column:
        return selection.recent(timestamp).eqNullSafe(True)

    owned_tables = selection.owned(tables)
    items_df = join_items_to_volumes(owned_tables)
    is_deleted = [
        col(f"{level}_deleted") & is_recent(f"{level}_edited")
        for level in ("item", "volume")
    ]
    unedited_df = items_df.where(LIVE_ITEM_PREDICATE).where(
        ~is_recent(greatest("item_edited", "volume_edited"))
    )
    recent_loans_df = loans(tables).where(
        selection.recent("xact_start") | selection.recent("xact_finish")
    )
    is_returned = ~selection.recent("xact_start") & selection.recent("checkin_time")
    deleted_patrons_df = selection.in_scope(
        tables, tables.patron.where("deleted"), "home_ou"
    )
    holds_df = selection.in_scope(tables, tables.hold_request, "pickup_lib").where(
        ~is_recent("request_time")
    )
    closed_at = least("cancel_time", "fulfillment_time", "expire_time")
    missed_changes = [
        ("items", "deleted", "copyid", items_df.where(is_deleted[0] | is_deleted[1])),
        (
            "items",
            "used",
            "copyid",
            unedited_df.join(
                recent_loans_df.select("copyid").distinct(), "copyid", "semi"
            ),
        ),
        ("circs", "returned", "circ_id", live_loans(owned_tables).where(is_returned)),
        (
            "patrons",
            "deleted",
            "id",
            deleted_patrons_df.where(selection.recent("last_update_time")),
        ),
        (
            "holds",
            "closed",
            "id",
            holds_df.where(
                is_recent(closed_at) & (closed_at <= instant(selection.as_of))
            ),
        ),
    ]
    return union_all(
        [
            df.select(lit(dataset), key, lit(change_type)).toDF(
                "dataset", "id", "change"
            )
            for dataset, change_type, key, df in missed_changes
        ]
    )


def find_late_arriving_loans(tables: SourceTables, overlap: timedelta) -> DataFrame:
    """Return loans entered more than ``overlap`` after checkout, which a run in between would miss permanently.

    The entry time comes from the loan's own row in ``circulation_entry``. Loans missing either timestamp are excluded.
    """
    loans_df = loans(tables).select("circ_id", "circ_lib", "xact_start")
    delay_micros = micros_between("xact_start", "entered_at")
    return (
        loans_df.join(tables.circulation_entry, "circ_id")
        .where(delay_micros > overlap // timedelta(microseconds=1))
        .withColumn("days_late", delay_micros / MICROS_PER_DAY)
        .withColumnRenamed("xact_start", "checkout_date")
    )


def find_catalog_problems(tables: SourceTables) -> DataFrame:
    """Return one row per record and ``problem``: malformed XML, no title or format, or a missing or stale index.

    Subfields from the records and from the index are unioned and grouped, so the index is stale exactly
    when a group has rows from only one side.
    """
    record_bit, index_bit = 1, 2
    subfields_df = union_all(
        [
            catalog.explode_subfields_outer(tables.bib_record).selectExpr(
                "bibid",
                "tag",
                "code",
                "value",
                f"if(well_formed, {record_bit}, 0) AS side",
            ),
            tables.bib_field.selectExpr(
                "record AS bibid",
                "tag",
                "subfield AS code",
                f"{strip_whitespace_sql('value')} AS value",
                f"{index_bit} AS side",
            ),
        ]
    )
    is_complete = "tag IS NOT NULL AND code IS NOT NULL AND value IS NOT NULL"
    comparison_df = (
        subfields_df.groupBy("bibid", "tag", "code", "value")
        .agg(bit_or("side").alias("sides"))
        .groupBy("bibid")
        .agg(
            expr(f"bit_or(sides) & {record_bit} > 0 AS well_formed"),
            expr(f"bit_or(sides) & {index_bit} > 0 AS indexed"),
            expr(
                f"bool_or({is_complete} AND sides != {record_bit | index_bit}) AS one_sided"
            ),
        )
    )
    records_df = tables.bib_record.select(
        col("id").alias("bibid"),
        expr(strip_whitespace_sql("title")).isNull().alias("no_title"),
        catalog.known_format().isNull().alias("no_format"),
    )
    conditions = {
        "malformed_marc": ~col("well_formed"),
        "no_title": col("no_title"),
        "no_format": col("no_format"),
        "not_indexed": ~col("indexed"),
        "index_differs": expr("well_formed AND indexed AND one_sided"),
    }
    return records_df.join(comparison_df, "bibid").select(
        "bibid", _explode_violations(conditions).alias("problem")
    )


def check_catalog(tables: SourceTables, quarantine_path: Location) -> DataFrame:
    """Return ``find_catalog_problems`` and overwrite the quarantine table with malformed records and their MARC text."""
    problems_df = checkpoint_rows(find_catalog_problems(tables)).frame
    malformed_df = checkpoint_rows(
        problems_df.where("problem = 'malformed_marc'")
    ).restrict(tables.bib_record, "id", "bibid")
    StoredTable(tables.spark, quarantine_path, MALFORMED_RECORDS_SCHEMA).replace(
        malformed_df
    )
    return problems_df
