"""SQL view definitions over the source tables, and the SQL fragments they share with the lookup functions."""

from collections.abc import Mapping

from shelfmetrics.functions import marc, text
from shelfmetrics.operators import catalog, usage
from shelfmetrics.operators.datasets import BIBS, CIRCS, HOLDS, ITEMS, PATRONS, Dataset
from shelfmetrics.operators.holds import DEMAND_BY_TYPE_SQL, resolved_bib_id_sql

# Placeholders substituted at install time: the as-of timestamp, predicates for a loan starting in that year or
# the previous one, and whether the source maps items to parts through a separate table.
CLOCK = "${clock}"
THIS_YEAR = "${lent_this_year}"
LAST_YEAR = "${lent_last_year}"
SEVERAL_PARTS = "${several_parts}"

# These views are small, expensive and referenced repeatedly, so they are materialized once per statement.
MATERIALIZED_VIEWS = {"org_systems"}

# Column expressions for item i in volume v, and the joins they require.
ITEM_COLUMNS = {
    "copyid": "i.id",
    "barcode": "i.barcode",
    "bibid": "v.record",
    "create_date": "i.create_date",
    "mat_type": "i.circ_modifier",
    "collection_code": "l.label",
    "shelf_location": "l.label",
    "branch_location": "shelved.shortname",
    "owning_branch": "owning.shortname",
    "call_number": text.shelf_mark_sql("p.label", "v.label", "x.label"),
    "status": "s.label",
}
ITEM_JOINS = """JOIN org_unit shelved ON shelved.id = i.circ_lib
    JOIN org_unit owning ON owning.id = v.owning_lib
    JOIN code_label s ON s.kind = 'status' AND s.id = i.status
    JOIN code_label p ON p.kind = 'prefix' AND p.id = v.prefix
    JOIN code_label x ON x.kind = 'suffix' AND x.id = v.suffix
    LEFT JOIN code_label l ON l.kind = 'location' AND l.id = i.location"""

# Column expressions for loan c (item i, volume v, lending org unit o) and for patron p (home org unit o).
LOAN_COLUMNS = {
    "circ_id": "c.id",
    "copyid": "i.id",
    "barcode": "i.barcode",
    "bibid": "v.record",
    "checkout_date": "c.xact_start",
    "checkout_branch": "o.shortname",
    "due_date": "c.due_date",
    "checkin_date": "c.checkin_time",
}
PATRON_COLUMNS = {
    "patronid": "p.id",
    "exiration_date": "p.expire_date",
    "patron_branch": "o.shortname",
    "patron_status": usage.PATRON_STATUS_SQL,
    "patron_create_date": "p.create_date",
}
ADDRESS_STRUCT_SQL = "struct(a.id, street1, street2, city, state, post_code AS zip)"

ISBN_TOKEN_SQL = text.isbn_token_sql("f.value")
USABLE_ISBN_PREDICATE = f"{catalog.ISBN_ENTRY_PREDICATE} AND length({ISBN_TOKEN_SQL}) <= {text.ISBN_MAX_LENGTH}"

# The recursion terminates because a cycle of org units is never reachable from a root.
_ORG_SYSTEMS_SQL = """
WITH RECURSIVE rooted (id, depth, system_id) MAX RECURSION LEVEL 1000000 AS (
    SELECT id, 0, bigint(NULL) FROM org_unit WHERE parent_ou IS NULL
    UNION ALL
    SELECT u.id, depth + 1, coalesce(system_id, u.id) FROM rooted JOIN org_unit u ON u.parent_ou = rooted.id
)
SELECT id, depth, system_id FROM org_unit LEFT JOIN rooted USING (id)"""

_ITEM_TARGETS_SQL = f"""
SELECT * FROM (
    SELECT stack(3, 'C', id, 'V', call_number, 'P', if({SEVERAL_PARTS}, NULL, part_id)) AS (hold_type, target),
           call_number AS volume_id
    FROM item_copy
) WHERE target IS NOT NULL
UNION ALL
SELECT 'P', m.part, i.call_number FROM item_part_map m JOIN item_copy i ON i.id = m.target_copy WHERE {SEVERAL_PARTS}"""

_WAITING_HOLDS_SQL = f"""
SELECT h.id, hold_type, target, request_time, system_id
FROM hold_request h JOIN org_systems u ON u.id = h.pickup_lib AND u.system_id IS NOT NULL
WHERE cancel_time IS NULL AND fulfillment_time IS NULL AND (expire_time IS NULL OR expire_time > {CLOCK})"""

# Each work reuses the pre-aggregated totals of its edition that belongs to the most works on hold, and adds only
# the holds those totals miss. This avoids join fan-out when one title is mapped to very many works.
_HOLD_DEMAND_SQL = f"""
WITH asked AS (
    SELECT hold_type, target, system_id, count(*) AS waiting, min(request_time) AS oldest
    FROM waiting_holds GROUP BY ALL
),
links AS (
    SELECT 'T' AS hold_type, id AS target, id AS bibid FROM bib_record
    UNION ALL SELECT 'V', id, record FROM bib_volume
    UNION ALL SELECT DISTINCT hold_type, target, v.record
              FROM item_targets SEMI JOIN asked USING (hold_type, target) JOIN bib_volume v ON v.id = volume_id
              WHERE hold_type != 'V'
),
filed AS (SELECT DISTINCT metarecord AS work, source FROM metarecord_map),
offered AS (SELECT source, asked.* FROM filed JOIN asked ON hold_type = 'M' AND target = work),
sized AS (SELECT source, count(*) AS size FROM offered GROUP BY ALL),
main AS (SELECT work, max(struct(size, source)).source AS main FROM filed JOIN sized USING (source) GROUP BY work),
of_editions AS (SELECT source, system_id, sum(waiting) AS waiting, min(oldest) AS oldest FROM offered GROUP BY ALL),
outside AS (
    SELECT DISTINCT f.work, target, system_id, waiting, oldest
    FROM filed f JOIN main m ON m.work = f.work AND m.main != f.source JOIN offered o ON o.source = f.source
    ANTI JOIN filed shared ON shared.source = m.main AND shared.work = o.target
),
pooled AS (
    SELECT work, system_id, waiting, oldest FROM main JOIN of_editions ON source = main
    UNION ALL SELECT work, system_id, waiting, oldest FROM outside
),
homes AS (SELECT source AS bibid, min(metarecord) AS work FROM metarecord_map GROUP BY ALL)
SELECT bibid, system_id, {", ".join(DEMAND_BY_TYPE_SQL)},
       sum(waiting) AS current_request_count, min(oldest) AS oldest_request
FROM (
    SELECT bibid, hold_type, system_id, waiting, oldest FROM links JOIN asked USING (hold_type, target)
    UNION ALL SELECT bibid, 'M', system_id, waiting, oldest FROM homes JOIN pooled USING (work)
)
GROUP BY bibid, system_id"""


def live_item_joins_sql(copy_id_expr: str) -> str:
    """Build the join clauses to a non-deleted item ``i`` and its non-deleted volume ``v``."""
    return (
        f"JOIN item_copy i ON i.id = {copy_id_expr} AND NOT i.deleted "
        "JOIN bib_volume v ON v.id = i.call_number AND NOT v.deleted"
    )


def with_list_columns_sql(subquery: str) -> str:
    """Add the four formatted list columns to a subquery of catalogue record columns and indexed ISBN ``tokens``."""
    pruned_xml = marc.prune_record_sql("marc", [marc.UPC_TAG, *marc.IMPRINT_TAGS])
    parsed_sql = f"SELECT *, {marc.datafields_sql('xml')} AS fields FROM (SELECT *, {pruned_xml} AS xml FROM ({subquery}))"
    isbns_expr = text.ranked_isbns_sql(
        "if(id IS NOT NULL AND size(tokens) > 0, tokens, NULL)", "summary_isbn"
    )
    array_exprs = {"isbn": isbns_expr, **marc.export_lists_sql("fields")}
    arrays_sql = f"SELECT *, {', '.join(f'{expr} AS {name}_values' for name, expr in array_exprs.items())} FROM ({parsed_sql})"
    formatted_exprs = (
        f"{text.format_list_sql(f'{name}_values', if_empty='NULL')} AS {name}"
        for name in array_exprs
    )
    return f"SELECT *, {', '.join(formatted_exprs)}\nFROM ({arrays_sql})"


def _select_sql(dataset: Dataset, columns: Mapping[str, str], from_clause: str) -> str:
    select_list = ", ".join(
        f"{columns.get(name, name)} AS {name}" for name in dataset.keyed_columns
    )
    return f"SELECT {select_list}\nFROM {from_clause}"


def _bibs_view_sql() -> str:
    isbn_tokens_sql = f"SELECT record AS id, collect_list({ISBN_TOKEN_SQL}) AS tokens FROM bib_field f WHERE {USABLE_ISBN_PREDICATE}"
    titles_sql = with_list_columns_sql(
        f"SELECT * FROM bib_record LEFT JOIN ({isbn_tokens_sql} GROUP BY record) USING (id)"
    )
    return _select_sql(
        BIBS,
        {"mat_type": catalog.MATERIAL_TYPE_SQL, **catalog.HEADING_EXPRESSIONS},
        f"({titles_sql})",
    )


def _items_view_sql() -> str:
    usage_sql = f"SELECT target_copy, {', '.join(usage.item_aggregates_sql(THIS_YEAR))} FROM circulation GROUP BY ALL"
    from_clause = f"""item_copy i LEFT JOIN ({usage_sql}) ON target_copy = i.id
        JOIN bib_volume v ON v.id = i.call_number AND NOT v.deleted AND NOT i.deleted
        LEFT JOIN bibs b ON b.id = v.record {ITEM_JOINS}"""
    return _select_sql(
        ITEMS,
        ITEM_COLUMNS
        | {name: f"zeroifnull({name})" for name in usage.ITEM_COUNT_COLUMNS},
        from_clause,
    )


def _circs_view_sql() -> str:
    joins = f"{live_item_joins_sql('c.target_copy')} LEFT JOIN patron p ON p.id = c.usr JOIN org_unit o ON o.id = c.circ_lib"
    return _select_sql(
        CIRCS, LOAN_COLUMNS | {"patron_id": "p.id"}, f"circulation c {joins}"
    )


def _patrons_view_sql() -> str:
    aggregates_by_table = {
        "circulation": ", ".join(usage.patron_aggregates_sql(THIS_YEAR, LAST_YEAR)),
        "patron_activity": "max(event_time) AS patron_last_active",
        "patron_address": f"max({ADDRESS_STRUCT_SQL}) AS address",
    }
    joins = (
        f"LEFT JOIN (SELECT usr, {aggregates} FROM {table} a GROUP BY usr) {table} ON {table}.usr = p.id"
        for table, aggregates in aggregates_by_table.items()
    )
    columns = {
        **PATRON_COLUMNS,
        **{name: f"zeroifnull({name})" for name in usage.PATRON_COUNT_COLUMNS},
        **{name: f"address.{name}" for name in usage.ADDRESS_COLUMNS},
    }
    return _select_sql(
        PATRONS,
        columns,
        f"patron p {' '.join(joins)} JOIN org_unit o ON o.id = p.home_ou",
    )


def _holds() -> str:
    from_clause = f"""(
        SELECT h.id AS hold_id, o.shortname AS branch, system_id, {resolved_bib_id_sql("reached")} AS bibid
        FROM hold_request h JOIN org_unit o ON o.id = h.pickup_lib JOIN org_systems u ON u.id = h.pickup_lib
        LEFT JOIN (
            SELECT hold_type, target, min(record) AS reached
            FROM (
                SELECT hold_type, target, record FROM item_targets JOIN bib_volume v ON v.id = volume_id
                UNION ALL SELECT 'M', metarecord, master_record FROM metarecord_map
            ) GROUP BY ALL
        ) USING (hold_type, target)
    ) LEFT JOIN hold_demand USING (bibid, system_id)"""
    return _select_sql(
        HOLDS,
        {
            "current_request_count": "zeroifnull(current_request_count)",
            "report_time": CLOCK,
        },
        from_clause,
    )


def build_view_definitions() -> dict[str, str]:
    """Return each view's CREATE statement, in dependency order."""
    views = {
        "org_systems": _ORG_SYSTEMS_SQL,
        "item_targets": _ITEM_TARGETS_SQL,
        "waiting_holds": _WAITING_HOLDS_SQL,
        "hold_demand": _HOLD_DEMAND_SQL,
        "bibs": _bibs_view_sql(),
        "items": _items_view_sql(),
        "circs": _circs_view_sql(),
        "patrons": _patrons_view_sql(),
        "holds": _holds(),
    }
    return {
        name: f"CREATE OR REPLACE TEMPORARY VIEW {name} AS {query}"
        for name, query in views.items()
    }
