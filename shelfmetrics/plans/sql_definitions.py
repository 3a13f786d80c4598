"""SQL views and functions that expose the datasets and catalogue fields to analysts.

Views: the twelve source tables under their own names; ``bibs``, ``items``, ``circs``, ``patrons``
and ``holds``, with their source ids and no scope or cut-off filter; ``hold_demand``; ``waiting_holds``;
``org_systems``; and ``item_targets``, the (hold type, target) pairs through which a hold can reference an item.

Table functions: ``bibs_by_id(ids)`` through ``holds_by_id(ids)`` return one row per array element and
compute only the requested records. For a column of ids, write ``FROM t, LATERAL items_by_id(array(t.id))``.

Scalar functions: ``bib_isbn``, ``bib_upc``, ``bib_years``, ``bib_publisher`` and ``bib_format`` take
a bib id; for a column of ids, ``bibs_by_id`` is cheaper. ``normalize_text`` takes a string and ``render_list``
an array. ``report_clock()`` returns the as-of timestamp used to compute metrics.

All definitions are plain SQL text. A session supplies only the source tables and the as-of timestamp.
"""

import itertools
import json
import re
from collections.abc import Mapping, Sequence
from contextlib import suppress
from dataclasses import asdict, dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from shelfmetrics.functions.times import in_year_sql, to_micros
from shelfmetrics.operators.joins import checkpoint_rows
from shelfmetrics.plans.sql_lookups import build_function_definitions
from shelfmetrics.plans.sql_views import (
    CLOCK,
    LAST_YEAR,
    MATERIALIZED_VIEWS,
    SEVERAL_PARTS,
    THIS_YEAR,
    build_view_definitions,
)
from shelfmetrics.session import create_local_df
from shelfmetrics.sources.files import Folder, Location
from shelfmetrics.sources.schemas import (
    SOURCE_SCHEMAS,
    TABLE_SCHEMAS,
    SchemaMismatchError,
)
from shelfmetrics.sources.tables import SourceTables


@dataclass(frozen=True)
class SqlDefinition:
    """A SQL view or function definition. A ``materialized`` view is computed eagerly when it is installed."""

    name: str
    statement: str
    materialized: bool = False


def current_definitions() -> list[SqlDefinition]:
    """Return this version's definitions in dependency order."""
    statements = build_view_definitions() | build_function_definitions()
    return [
        SqlDefinition(name, statement, name in MATERIALIZED_VIEWS)
        for name, statement in statements.items()
    ]


def _collect_referenced_names(
    statement: str, definitions: Sequence[SqlDefinition]
) -> set[str]:
    """Return all tokens in a statement and its transitive dependencies, a superset of the names it references."""
    tokens = set(re.findall(r"\w+", statement.lower()))
    for definition in reversed(definitions):
        if definition.name in tokens:
            tokens.update(re.findall(r"\w+", definition.statement))
    return tokens


def install_definitions(
    tables: SourceTables,
    as_of: datetime,
    definitions: Sequence[SqlDefinition] | None = None,
    used_by: str | None = None,
) -> None:
    """Register the views and functions in the tables' session, replacing any existing ones.

    Spark analyses each definition on creation. Pass a statement as ``used_by`` to install only its dependencies.
    """
    spark, definitions = tables.spark, definitions or current_definitions()
    referenced_names = _collect_referenced_names(
        used_by or " ".join(definition.name for definition in definitions), definitions
    )
    if not tables.several_parts:
        tables = tables.replace(
            item_part_map=create_local_df(spark, [], TABLE_SCHEMAS["item_part_map"])
        )
    for name in referenced_names & {*SOURCE_SCHEMAS, "item_part_map"}:
        tables[name].createOrReplaceTempView(name)
    substitutions = {
        CLOCK: f"timestamp_micros({to_micros(as_of)})",
        THIS_YEAR: in_year_sql("xact_start", as_of),
        LAST_YEAR: in_year_sql("xact_start", as_of, years_back=1),
        SEVERAL_PARTS: str(tables.several_parts),
    }
    for definition in definitions:
        if definition.name in referenced_names:
            spark.sql(
                re.sub(
                    "|".join(map(re.escape, substitutions)),
                    lambda match: substitutions[match[0]],
                    definition.statement,
                )
            )
            if definition.materialized:
                checkpoint_rows(
                    spark.table(definition.name)
                ).hinted().createOrReplaceTempView(definition.name)


class StoredDefinitions:
    """File-based store of view and function definitions, so later jobs can load them without a metastore.

    Each save writes a new numbered file, and reads use the latest one.
    """

    def __init__(self, spark: SparkSession, path: Location):
        self.folder = Folder(spark, path)

    def store(self, renew: bool = False) -> None:
        """Save this version's definitions if the store is empty or ``renew`` is set."""
        file_names = self.folder.names()
        if renew or not file_names:
            payload = json.dumps(
                [asdict(definition) for definition in current_definitions()],
                indent=2,
                ensure_ascii=False,
            )
            for version in itertools.count(
                int(file_names[-1].partition(".")[0]) + 1 if file_names else 1
            ):
                with suppress(FileExistsError):
                    self.folder.write_text(f"{version:06d}.json", payload)
                    return

    def read(self) -> list[SqlDefinition]:
        """Return the latest stored definitions, first saving this version's if the store is empty."""
        self.store()
        try:
            return [
                SqlDefinition(**entry)
                for entry in json.loads(self.folder.read_text(self.folder.names()[-1]))
            ]
        except TypeError:
            raise SchemaMismatchError(
                f"the definitions in {self.folder} lack their views; a reset renews them"
            ) from None

    def query(
        self,
        tables: SourceTables,
        as_of: datetime,
        statement: str,
        parameters: Mapping[str, object] | None = None,
    ) -> DataFrame:
        """Run a statement against the stored definitions and the current table contents.

        ``parameters`` binds the statement's parameter markers, such as the list for ``holds_by_id(:ids)``.
        """
        install_definitions(tables, as_of, self.read(), used_by=statement)
        return tables.spark.sql(statement, args=parameters)
