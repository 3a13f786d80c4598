"""SQL functions that look up records by id, computing only the requested rows.

Each lookup starts from an array of ids. Inner joins fetch the source rows for each id and a single aggregation
combines them before any parsing or formatting. When called with ``LATERAL`` on a column of ids,
Spark runs the lookup once for all distinct values, as ordinary distributed joins.
"""

from collections.abc import Mapping, Sequence

from shelfmetrics.functions import text
from shelfmetrics.operators import catalog, usage
from shelfmetrics.operators.datasets import BIBS, CIRCS, HOLDS, ITEMS, PATRONS, Dataset
from shelfmetrics.operators.holds import resolved_bib_id_sql
from shelfmetrics.plans import sql_views
from shelfmetrics.plans.sql_views import (
    CLOCK,
    LAST_YEAR,
    THIS_YEAR,
    live_item_joins_sql,
)

CATALOG_FUNCTIONS = {
    "bib_isbn": "isbn",
    "bib_upc": "upc",
    "bib_years": "publication_date",
    "bib_publisher": "publisher",
    "bib_format": "mat_type",
}

# Column expressions keyed by alias, and the join clauses that reach them from ``requested_id``.
_SubquerySpec = tuple[Mapping[str, str], str]

# Count the open holds in the system of a ``seed`` row, which is a title or its primary metarecord. Two joins expand
# the seed to every hold target that counts towards the title, via its volumes or the metarecord's editions.
_SEED_DEMAND_SQL = """
SELECT count(*) AS waiting
FROM (
    SELECT DISTINCT system_id, hold_type, target
    FROM (SELECT inline(array(named_struct('kind', seed.kind, 'id', seed.id, 'system_id', seed.system_id))))
    JOIN (
        SELECT 'title' AS kind, id, 'title' AS next_kind, id AS next_id FROM bib_record
        UNION ALL SELECT 'title', record, 'volume', id FROM bib_volume
        UNION ALL SELECT 'work', metarecord, 'edition', source FROM metarecord_map
    ) USING (kind, id)
    JOIN (
        SELECT 'title' AS next_kind, id AS next_id, 'T' AS hold_type, id AS target FROM bib_record
        UNION ALL SELECT 'volume', id, 'V', id FROM bib_volume
        UNION ALL SELECT 'volume', volume_id, hold_type, target FROM item_targets WHERE hold_type != 'V'
        UNION ALL SELECT 'edition', source, 'M', metarecord FROM metarecord_map
    ) USING (next_kind, next_id)
)
JOIN waiting_holds USING (target, hold_type, system_id)
GROUP BY system_id"""


def _qualify_columns(alias: str, *columns: str) -> dict[str, str]:
    return {column: f"{alias}.{column}" for column in columns}


def _aggregate_by_id_sql(
    record_specs: Sequence[_SubquerySpec],
    fact_specs: Sequence[_SubquerySpec] = (),
    aggregates: Sequence[str] = (),
    ids_expr: str = "ids",
) -> str:
    """Build a query with one row per element of ``ids_expr``: its record columns, if any, and its fact aggregates."""
    specs = [*record_specs, *fact_specs]
    column_names = dict.fromkeys(name for columns, _ in specs for name in columns)
    subqueries = [
        f"SELECT place, requested_id, {', '.join(columns.get(name, 'NULL') + ' AS ' + name for name in column_names)}\n"
        f"FROM (SELECT posexplode({ids_expr}) AS (place, requested_id)) {joins}"
        for columns, joins in [*specs, ({}, "")]
    ]
    record_exprs = [
        f"any_value({name}, true) AS {name}"
        for columns, _ in record_specs
        for name in columns
    ]
    union_sql = "\nUNION ALL\n".join(subqueries)
    select_list = ", ".join(["place", "requested_id", *record_exprs, *aggregates])
    return f"SELECT {select_list}\nFROM ({union_sql})\nGROUP BY place, requested_id"


def _select_dataset_sql(dataset: Dataset, subquery: str, **columns: str) -> str:
    """Build a SELECT of the dataset's columns, setting them all to null where its key is null."""
    select_exprs = (
        f"if({dataset.key} IS NULL, NULL, {columns.get(name, name)}) AS {name}"
        for name in dataset.keyed_columns
    )
    return f"SELECT requested_id, {', '.join(select_exprs)}\nFROM ({subquery})"


def _titles_lookup_sql(ids_expr: str) -> str:
    """Build a query for the catalogue record and four formatted list columns of each id in an array."""
    bib_columns = _qualify_columns(
        "b", "id", "marc", "title", "author", "summary_isbn", "attrs"
    )
    bib_spec = bib_columns, "JOIN bib_record b ON b.id = requested_id"
    isbn_spec = (
        {"token": sql_views.ISBN_TOKEN_SQL},
        f"JOIN bib_field f ON f.record = requested_id AND {sql_views.USABLE_ISBN_PREDICATE}",
    )
    return sql_views.with_list_columns_sql(
        _aggregate_by_id_sql(
            [bib_spec], [isbn_spec], ["collect_list(token) AS tokens"], ids_expr
        )
    )


def _bibs_lookup_sql() -> str:
    return _select_dataset_sql(
        BIBS,
        _titles_lookup_sql("ids"),
        mat_type=catalog.MATERIAL_TYPE_SQL,
        **catalog.HEADING_EXPRESSIONS,
    )


def _items_lookup_sql() -> str:
    """Build the item lookup. The inner ``LATERAL`` computes list columns once per title rather than per item."""
    item_joins = live_item_joins_sql("requested_id")
    loan_columns = _qualify_columns(
        "c", "target_copy", "xact_start", "xact_finish", "due_date"
    )
    aggregated_sql = _aggregate_by_id_sql(
        [
            (sql_views.ITEM_COLUMNS, f"{item_joins} {sql_views.ITEM_JOINS}"),
            (
                _qualify_columns("t", "isbn", "upc"),
                f"{item_joins} JOIN LATERAL (SELECT isbn, upc FROM ({_titles_lookup_sql('array(v.record)')})) t",
            ),
        ],
        [(loan_columns, "JOIN circulation c ON c.target_copy = requested_id")],
        usage.item_aggregates_sql(THIS_YEAR),
    )
    return _select_dataset_sql(ITEMS, aggregated_sql)


def _circs_lookup_sql() -> str:
    loan_join = "JOIN circulation c ON c.id = requested_id"
    loan_spec = (
        sql_views.LOAN_COLUMNS,
        f"{loan_join} {live_item_joins_sql('c.target_copy')} JOIN org_unit o ON o.id = c.circ_lib",
    )
    return _select_dataset_sql(
        CIRCS,
        _aggregate_by_id_sql(
            [
                loan_spec,
                ({"patron_id": "p.id"}, f"{loan_join} JOIN patron p ON p.id = c.usr"),
            ]
        ),
    )


def _patrons_lookup_sql() -> str:
    aggregated_sql = _aggregate_by_id_sql(
        [
            (
                sql_views.PATRON_COLUMNS,
                "JOIN patron p ON p.id = requested_id JOIN org_unit o ON o.id = p.home_ou",
            )
        ],
        [
            (
                _qualify_columns("c", "usr", "xact_start"),
                "JOIN circulation c ON c.usr = requested_id",
            ),
            (
                _qualify_columns("e", "event_time"),
                "JOIN patron_activity e ON e.usr = requested_id",
            ),
            (
                {"address": sql_views.ADDRESS_STRUCT_SQL},
                "JOIN patron_address a ON a.usr = requested_id",
            ),
        ],
        [
            *usage.patron_aggregates_sql(THIS_YEAR, LAST_YEAR),
            "max(event_time) AS patron_last_active",
            "max(address) AS address",
        ],
    )
    return _select_dataset_sql(
        PATRONS, aggregated_sql, **_qualify_columns("address", *usage.ADDRESS_COLUMNS)
    )


def _holds() -> str:
    """Build the hold lookup, which resolves each hold to its title and counts the open holds on that title.

    The inner ``LATERAL`` runs once per distinct title and system, however many requested holds share them.
    """
    hold_join = "JOIN hold_request h ON h.id = requested_id"
    columns = {
        "hold_id": "h.id",
        "branch": "o.shortname",
        **_qualify_columns("h", "hold_type", "target"),
        **_qualify_columns("u", "system_id"),
    }
    pickup_joins = "LEFT JOIN org_unit o ON o.id = h.pickup_lib LEFT JOIN org_systems u ON u.id = o.id"
    item_joins = "JOIN item_targets t USING (target, hold_type) JOIN bib_volume v ON v.id = t.volume_id"
    metarecord_join = (
        "JOIN metarecord_map m ON m.metarecord = h.target AND h.hold_type = 'M'"
    )
    aggregated_sql = _aggregate_by_id_sql(
        [(columns, f"{hold_join} {pickup_joins}")],
        [
            ({"reached": "v.record"}, f"{hold_join} {item_joins}"),
            ({"reached": "m.master_record"}, f"{hold_join} {metarecord_join}"),
        ],
        ["min(reached) AS reached"],
    )
    group_keys = "place, requested_id, hold_id, branch, bibid"
    demand_sql = f"""SELECT {group_keys}, zeroifnull(sum(waiting)) AS current_request_count
        FROM (
            SELECT *, stack(2, 'title', bibid, 'work', home) AS (kind, id)
            FROM (
                SELECT {group_keys}, system_id, min(m.metarecord) AS home
                FROM (SELECT *, {resolved_bib_id_sql("reached")} AS bibid FROM ({aggregated_sql}))
                LEFT JOIN metarecord_map m ON m.source = bibid
                GROUP BY ALL
            )
        ) seed
        LEFT JOIN LATERAL ({_SEED_DEMAND_SQL})
        GROUP BY {group_keys}"""
    return _select_dataset_sql(
        HOLDS, demand_sql, report_time=f"if(branch IS NULL, NULL, {CLOCK})"
    )


def build_function_definitions() -> dict[str, str]:
    """Return each function's CREATE statement. None calls another, as Spark cannot do so under ``LATERAL``."""
    lookups = {
        "bibs": _bibs_lookup_sql(),
        "items": _items_lookup_sql(),
        "circs": _circs_lookup_sql(),
        "patrons": _patrons_lookup_sql(),
        "holds": _holds(),
    }
    functions = {
        "report_clock": ("", "TIMESTAMP", CLOCK),
        "normalize_text": ("raw STRING", "STRING", text.normalize_text_sql("raw")),
        "render_list": ("raw ARRAY<STRING>", "STRING", text.format_list_sql("raw")),
        **{
            f"{name}_by_id": ("ids ARRAY<BIGINT>", "TABLE", body)
            for name, body in lookups.items()
        },
        **{
            name: (
                "wanted BIGINT",
                "STRING",
                f"SELECT max({column}) FROM bibs WHERE id = wanted",
            )
            for name, column in CATALOG_FUNCTIONS.items()
        },
    }
    template = "CREATE OR REPLACE TEMPORARY FUNCTION {}({}) RETURNS {}\nRETURN {}"
    return {name: template.format(name, *parts) for name, parts in functions.items()}
