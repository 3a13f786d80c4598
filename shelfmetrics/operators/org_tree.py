"""Org unit hierarchy: ancestors, library systems and export scopes."""

import json
import threading
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, count, expr, from_json, lit, posexplode, size

from shelfmetrics.operators.joins import (
    Checkpoint,
    join_small_table,
    broadcast_if_small,
    lookup,
    checkpoint_rows,
)

_PATHS_PER_PASS = 6


@dataclass(frozen=True)
class Scope:
    """A set of org units, selected by a comma-separated list of short names and by id.

    Name matching ignores case and whitespace in the list. Unknown names are skipped.
    """

    branches: str = ""
    include_descendants: bool = True
    unit_ids: tuple[int, ...] = ()

    @property
    def names(self) -> list[str]:
        """The short names in ``branches``, normalized for matching."""
        return [
            name for name in "".join(self.branches.lower().split()).split(",") if name
        ]


def _scopes_to_literal(scopes: Sequence[Scope]) -> Column:
    """Encode the scopes as a single literal, so the query plan does not grow with the number of scopes."""
    scope_dicts = [
        {"names": scope.names, "ids": scope.unit_ids, "deep": scope.include_descendants}
        for scope in scopes
    ]
    schema = "array<struct<names: array<string>, ids: array<bigint>, deep: boolean>>"
    return from_json(lit(json.dumps(scope_dicts)), schema)


def _extend_paths(paths_df: DataFrame) -> DataFrame:
    """Extend ancestor paths with self-joins. A path terminates at a root, an unknown parent or a cycle."""
    aliases = [f"p{i}" for i in range(_PATHS_PER_PASS)]
    joins_sql = " ".join(
        f"LEFT JOIN {{paths}} {right} ON {right}.id = {left}.next"
        for left, right in pairwise(aliases)
    )

    def concat_arrays_sql(column: str) -> str:
        arrays_sql = ", ".join(f"{alias}.{column}" for alias in aliases)
        return (
            f"array_distinct(flatten(array_compact(array({arrays_sql})))) AS {column}"
        )

    rooted_sql = " OR ".join(f"{alias}.rooted" for alias in aliases)
    return paths_df.sparkSession.sql(
        f"""
        SELECT id, ids, names, rooted, if(array_contains(ids, next), NULL, next) AS next
        FROM (
            SELECT p0.id, {concat_arrays_sql("ids")}, {concat_arrays_sql("names")}, ({rooted_sql}) IS TRUE AS rooted, {aliases[-1]}.next
            FROM {{paths}} p0 {joins_sql}
        )
        """,
        paths=paths_df,
    )


def _build_ancestor_paths(org_unit: DataFrame) -> Checkpoint:
    """Build each unit's ancestor ``ids`` and ``names``, starting with itself, and flag paths that reach a root."""
    paths_df = org_unit.selectExpr(
        "id",
        "array(id) AS ids",
        "array(lower(shortname)) AS names",
        "parent_ou IS NULL AS rooted",
        "parent_ou AS next",
    )
    while True:
        extended_paths = checkpoint_rows(
            _extend_paths(paths_df), unfinished=count("next"), pairs=F.sum(size("ids"))
        )
        if not extended_paths.measures["unfinished"]:
            return extended_paths
        paths_df = extended_paths.frame


class OrgTree:
    """Hierarchy queries over org units, backed by ancestor paths that are computed once and cached.

    Each pass multiplies the path length by six, so a typical tree needs one pass and deep trees need
    only a few. Multiple roots, unknown parents and cycles are all supported.
    """

    def __init__(self, org_unit: Callable[[], DataFrame]):
        self._org_unit = org_unit
        self._found: Checkpoint | None = None
        self._lock = threading.Lock()

    @property
    def _paths(self) -> Checkpoint:
        with self._lock:
            if self._found is None:
                self._found = _build_ancestor_paths(self._org_unit())
            return self._found

    def closure(self) -> DataFrame:
        """Return the ``(ancestor, descendant, distance)`` closure table, including self-pairs at distance 0."""
        pairs_df = self._paths.frame.selectExpr(
            "id AS descendant", "posexplode(ids) AS (distance, ancestor)"
        )
        return pairs_df.select("ancestor", "descendant", "distance")

    def units(self) -> DataFrame:
        """Return each unit's ``id``, ``depth`` below its root and ``system_id`` (its ancestor at depth 1)."""
        return self._paths.frame.selectExpr(
            "id",
            "if(rooted, size(ids) - 1, NULL) AS depth",
            "if(rooted, try_element_at(ids, -2), NULL) AS system_id",
        )

    def systems(self) -> DataFrame:
        """Return the ``system_id`` of every library system."""
        return self.units().where("depth = 1").select("system_id")

    def system_members(self) -> DataFrame:
        """Return each unit with the comma-separated ``members`` of its system, which pool their hold demand."""
        units_df = self.units()
        members_df = (
            units_df.where("system_id IS NOT NULL")
            .groupBy("system_id")
            .agg(expr("array_join(sort_array(collect_list(id)), ',')").alias("members"))
        )
        return lookup(units_df, members_df, "system_id", "left")

    def with_system(
        self,
        df: DataFrame,
        unit_col: str,
        output_col: str = "system_id",
        how: str = "inner",
    ) -> DataFrame:
        """Add the system id for ``unit_col``. Rows without a system are dropped unless ``how`` is ``left``."""
        systems_df = (
            self.units()
            .where("system_id IS NOT NULL")
            .selectExpr(f"id AS {unit_col}", f"system_id AS {output_col}")
        )
        return join_small_table(
            df, broadcast_if_small(systems_df, self._paths.rows), unit_col, how
        )

    def in_systems_of(
        self, df: DataFrame, other_df: DataFrame, unit_col: str
    ) -> DataFrame:
        """Keep rows whose ``system_id`` matches the system of any ``unit_col`` value in ``other_df``."""
        systems_df = (
            self.with_system(other_df.select(unit_col), unit_col)
            .select("system_id")
            .distinct()
        )
        return join_small_table(
            df, broadcast_if_small(systems_df, self._paths.rows), "system_id", "semi"
        )

    def with_ancestors(self, df: DataFrame, unit_col: str) -> DataFrame:
        """Repeat each row for its unit and every ancestor, as ``unit_id``. Aggregate first to limit the fan-out."""
        ancestors_df = self.closure().selectExpr(
            f"descendant AS {unit_col}", "ancestor AS unit_id"
        )
        return join_small_table(
            df,
            broadcast_if_small(ancestors_df, self._paths.measures["pairs"] or 0),
            unit_col,
        )

    def scope_units(self, scopes: Sequence[Scope]) -> DataFrame:
        """Return the distinct ``(unit, scope)`` pairs, where ``scope`` is the index into ``scopes``."""
        match_conditions = (
            f"arrays_overlap(wanted.{column}, if(wanted.deep, {column}, slice({column}, 1, 1)))"
            for column in ("names", "ids")
        )
        pairs_df = self._paths.frame.select(
            "*", posexplode(_scopes_to_literal(scopes)).alias("scope", "wanted")
        )
        return pairs_df.where(" OR ".join(match_conditions)).selectExpr(
            "id AS unit", "scope"
        )

    def with_scope(
        self, df: DataFrame, unit_col: str, scopes: Sequence[Scope]
    ) -> DataFrame:
        """Emit each row once per scope that contains its ``unit_col``, adding the scope's index as ``scope``."""
        units_df = self.scope_units(scopes).withColumnRenamed("unit", unit_col)
        return join_small_table(
            df, broadcast_if_small(units_df, self._paths.rows * len(scopes)), unit_col
        )

    def state_keys(self, scopes: Sequence[Scope], prefix: str) -> DataFrame:
        """Return each ``scope`` with its number of ``units`` and the ``state_key`` of its watermark.

        The key lists the unit ids, sorted as strings, so equivalent scopes share a watermark however they are written.
        """
        all_scopes_df = self._paths.frame.sparkSession.range(
            0, len(scopes), 1, 1
        ).selectExpr("int(id) AS scope")
        unit_ids = expr(
            "coalesce(nullif(array_join(sort_array(collect_list(string(unit))), ','), ''), '-1')"
        )
        return (
            self.scope_units(scopes)
            .unionByName(all_scopes_df, allowMissingColumns=True)
            .groupBy("scope")
            .agg(
                count("unit").alias("units"),
                concat(lit(f"{prefix}_"), unit_ids).alias("state_key"),
            )
        )
