"""Extract subfields, identifiers and export fields from catalog records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_list, expr, length, struct

from shelfmetrics.functions import marc
from shelfmetrics.functions.text import (
    ISBN_MAX_LENGTH,
    truncate_text_sql,
    isbn_token_sql,
    ranked_isbns_sql,
    format_list_or_null,
    strip_whitespace_sql,
)
from shelfmetrics.operators.joins import repartition_if_few_files
from shelfmetrics.operators.labels import UNKNOWN_LABEL

# Maximum lengths of the exported title and author, in characters.
TITLE_WIDTH = 100
AUTHOR_WIDTH = 50

ISBN_ENTRY_PREDICATE = "tag = '020' AND subfield IN ('a', 'z') AND value IS NOT NULL"
FORMAT_SQL = "try_element_at(attrs, 'icon_format')"
MATERIAL_TYPE_SQL = f"coalesce({FORMAT_SQL}, '{UNKNOWN_LABEL}')"
HEADING_EXPRESSIONS = {
    "title": truncate_text_sql("title", TITLE_WIDTH),
    "author": truncate_text_sql("author", AUTHOR_WIDTH),
}


def known_format() -> Column:
    """Return the format from a record's attributes, or null if it is missing."""
    return expr(FORMAT_SQL)


def material_type_column() -> Column:
    """Return the format for export, defaulting to ``UNKNOWN_LABEL``."""
    return expr(MATERIAL_TYPE_SQL)


def heading_columns() -> dict[str, Column]:
    """Return the ``title`` and ``author`` columns, truncated for export."""
    return {name: expr(sql) for name, sql in HEADING_EXPRESSIONS.items()}


def parsed(bib_record: DataFrame, tags: Sequence[str] = ()) -> DataFrame:
    """Parse each record's MARC XML into ``fields``, which is null for malformed records.

    If ``tags`` is given, fields with other tags may be omitted.
    """
    records = repartition_if_few_files(bib_record, "id").withColumn(
        "xml", expr(marc.prune_record_sql("marc", tags) if tags else "marc")
    )
    return records.withColumn("fields", expr(marc.datafields_sql("xml"))).drop("xml")


def explode_subfields_outer(bib_record: DataFrame) -> DataFrame:
    """Return one row per subfield and at least one row per record. Blank subfields have a null value."""
    return (
        parsed(bib_record)
        .selectExpr(
            "id",
            "fields IS NOT NULL AS well_formed",
            "posexplode_outer(fields) AS (f, field)",
        )
        .selectExpr(
            "id",
            "well_formed",
            "f",
            "field._tag AS tag",
            "posexplode_outer(field.subfield) AS (s, sub)",
        )
        .selectExpr(
            "id AS bibid",
            "well_formed",
            "f + 1 AS field_no",
            "s + 1 AS subfield_no",
            "tag",
            "sub._code AS code",
            f"{strip_whitespace_sql('sub._VALUE')} AS value",
        )
    )


def explode_subfields(bib_record: DataFrame) -> DataFrame:
    """Return one row per non-blank subfield of every well-formed record, with its position in the record."""
    return (
        explode_subfields_outer(bib_record)
        .where("value IS NOT NULL")
        .drop("well_formed")
    )


def with_marc_fields(bib_record: DataFrame) -> DataFrame:
    """Add ``well_formed`` and every export field derivable from the record alone, parsing it only once."""
    list_columns = {
        name: expr(sql) for name, sql in marc.export_lists_sql("fields").items()
    }
    return (
        parsed(bib_record, [marc.UPC_TAG, *marc.IMPRINT_TAGS])
        .withColumns({"well_formed": col("fields").isNotNull(), **list_columns})
        .withColumns({name: format_list_or_null(name) for name in list_columns})
        .withColumns({"mat_type": material_type_column(), **heading_columns()})
        .drop("fields")
    )


def with_upc(bib_record: DataFrame) -> DataFrame:
    """Add only the ``upc`` list, which requires almost no parsing for most records."""
    records = parsed(bib_record, [marc.UPC_TAG]).withColumn(
        "upc", expr(marc.export_lists_sql("fields")["upc"])
    )
    return records.withColumn("upc", format_list_or_null("upc")).drop("fields")


def extract_isbn_tokens(bib_field: DataFrame) -> DataFrame:
    """Return the record ``id`` and ``token`` of every indexed ISBN, valid (subfield a) or canceled (subfield z)."""
    isbns = bib_field.where(ISBN_ENTRY_PREDICATE)
    return isbns.selectExpr("record AS id", f"{isbn_token_sql('value')} AS token")


def with_isbn(
    bib_record: DataFrame, bib_field: DataFrame, use_summary: bool = True
) -> DataFrame:
    """Add each record's ``isbn`` list, longest first, from the index with the record's summary as a fallback.

    Duplicates are preserved, but are shuffled as counts and only expanded when the list is formatted.
    """
    token_counts = (
        extract_isbn_tokens(bib_field)
        .where(length("token") <= ISBN_MAX_LENGTH)
        .groupBy("id", "token")
        .count()
        .groupBy("id")
        .agg(collect_list(struct("token", "count")).alias("counted"))
    )
    tokens_sql = (
        "flatten(transform(counted, each -> array_repeat(each.token, int(each.count))))"
    )
    return (
        bib_record.join(token_counts, "id", "left")
        .withColumn(
            "isbn",
            expr(ranked_isbns_sql(tokens_sql, "summary_isbn" if use_summary else None)),
        )
        .withColumn("isbn", format_list_or_null("isbn"))
        .drop("counted")
    )
