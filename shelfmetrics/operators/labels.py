"""Label lookups for coded columns: branch short names, item labels and call numbers."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shelfmetrics.functions.text import shelf_mark
from shelfmetrics.operators.joins import join_small_table
from shelfmetrics.sources.tables import SourceTables

UNKNOWN_LABEL = "unknown"


def with_branch(
    tables: SourceTables,
    df: DataFrame,
    unit_col: str,
    output_col: str,
    how: str = "inner",
) -> DataFrame:
    """Add the short name of the org unit in ``unit_col``. Unmatched rows are dropped unless ``how`` is "left"."""
    return join_small_table(
        df,
        tables.org_unit.selectExpr(f"id AS {unit_col}", f"shortname AS {output_col}"),
        unit_col,
        how,
    )


def get_code_labels(tables: SourceTables, kind: str) -> DataFrame:
    """Return the lookup table for one kind of code, with columns ``<kind>`` and ``<kind>_label``."""
    return tables.code_label.where(col("kind") == kind).selectExpr(
        f"id AS {kind}", f"label AS {kind}_label"
    )


def with_label(
    tables: SourceTables, df: DataFrame, kind: str, how: str = "inner"
) -> DataFrame:
    """Add ``<kind>_label`` for the column ``kind``. Unmatched rows are dropped unless ``how`` is "left"."""
    return join_small_table(df, get_code_labels(tables, kind), kind, how)


def with_call_number(
    tables: SourceTables, df: DataFrame, literal: bool = False
) -> DataFrame:
    """Add the full ``call_number`` from a volume's prefix, label and suffix, dropping rows with unknown codes."""
    labelled = with_label(tables, with_label(tables, df, "prefix"), "suffix")
    call_number = shelf_mark(
        "prefix_label", "label", "suffix_label", first_gap_only=literal
    )
    return labelled.withColumn("call_number", call_number)
