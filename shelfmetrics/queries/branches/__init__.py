"""Queries on the branch hierarchy."""

from pyspark.sql import DataFrame, SparkSession

from shelfmetrics.operators.org_tree import Scope
from shelfmetrics.queries.defaults import PREFIX, SCOPE
from shelfmetrics.sources.tables import open_tables

BRANCH_LISTS = (
    SCOPE.branches,
    " ARVEN ,arven-02,arven",
    "network",
    "Dunek Annex, nosuch",
    "de pot, bolta-03",
)


def org_closure(spark: SparkSession, source: str) -> DataFrame:
    """Return the transitive closure of the branch hierarchy: each ancestor-descendant pair and its distance."""
    return open_tables(spark, source).tree.closure()


def org_systems(spark: SparkSession, source: str) -> DataFrame:
    """Return each org unit's depth, its library system and the units it shares hold demand with."""
    return open_tables(spark, source).tree.system_members()


def org_scopes(
    spark: SparkSession, source: str, branch_lists: tuple[str, ...] = BRANCH_LISTS
) -> DataFrame:
    """Return the scope size and state key for each branch list, with and without descendants."""
    scopes = [
        Scope(branches, include_descendants)
        for branches in branch_lists
        for include_descendants in (False, True)
    ]
    state_keys_df = open_tables(spark, source).tree.state_keys(scopes, PREFIX)
    return state_keys_df.selectExpr(
        "int(scope / 2) + 1 AS list_no",
        "scope % 2 = 1 AS include_descendants",
        "units",
        "state_key",
    )
