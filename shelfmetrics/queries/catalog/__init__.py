"""Queries on catalogue records and their text fields."""

from pyspark.sql import DataFrame, SparkSession

from shelfmetrics.functions.text import ISBN_MAX_LENGTH, normalized, format_list
from shelfmetrics.operators import catalog
from shelfmetrics.operators.holds import get_primary_metarecords
from shelfmetrics.operators.labels import with_call_number
from shelfmetrics.reports.collection import find_duplicate_clusters
from shelfmetrics.sources.tables import open_tables


def marc_subfields(spark: SparkSession, source: str) -> DataFrame:
    """Return one row per MARC subfield of every well-formed catalogue record."""
    return catalog.explode_subfields(open_tables(spark, source).bib_record)


def normalize_catalog_text(spark: SparkSession, source: str) -> DataFrame:
    """Return the search index with each value normalised as in the exported lists."""
    return open_tables(spark, source).bib_field.withColumn(
        "normalized", normalized("value")
    )


def render_value_lists(spark: SparkSession, source: str) -> DataFrame:
    """Format each record's summary ISBNs as the bracketed, normalised list used in export files."""
    return open_tables(spark, source).bib_record.select(
        "id", format_list("summary_isbn").alias("rendered")
    )


def isbn_tokens(spark: SparkSession, source: str) -> DataFrame:
    """Return one row per indexed ISBN, stripped of qualifiers, for matching against other catalogues."""
    tokens_df = catalog.extract_isbn_tokens(open_tables(spark, source).bib_field)
    return tokens_df.where(f"length(token) <= {ISBN_MAX_LENGTH}").withColumnRenamed(
        "id", "bibid"
    )


def bib_isbns(spark: SparkSession, source: str) -> DataFrame:
    """Return each title's cleaned ISBNs, longest first."""
    tables = open_tables(spark, source)
    return catalog.with_isbn(tables.bib_record, tables.bib_field).select("id", "isbn")


def bib_upcs(spark: SparkSession, source: str) -> DataFrame:
    """Return each title's UPCs."""
    return catalog.with_upc(open_tables(spark, source).bib_record).select("id", "upc")


def bib_publication_years(spark: SparkSession, source: str) -> DataFrame:
    """Return each title's four-digit publication years."""
    return catalog.with_marc_fields(open_tables(spark, source).bib_record).select(
        "id", "publication_date"
    )


def bib_publishers(spark: SparkSession, source: str) -> DataFrame:
    """Return each title's normalised publishers."""
    return catalog.with_marc_fields(open_tables(spark, source).bib_record).select(
        "id", "publisher"
    )


def bib_format(spark: SparkSession, source: str) -> DataFrame:
    """Return each title's material type as exported."""
    return open_tables(spark, source).bib_record.select(
        "id", catalog.material_type_column().alias("mat_type")
    )


def bib_title_author(spark: SparkSession, source: str) -> DataFrame:
    """Return each record's title and author, truncated to the export column widths."""
    return (
        open_tables(spark, source)
        .bib_record.withColumns(catalog.heading_columns())
        .select("id", "title", "author")
    )


def bib_metarecord(spark: SparkSession, source: str) -> DataFrame:
    """Return each title's primary metarecord, under which its work-level holds are counted."""
    return get_primary_metarecords(open_tables(spark, source).metarecord_map)


def call_number_labels(spark: SparkSession, source: str) -> DataFrame:
    """Return each volume's full call number."""
    tables = open_tables(spark, source)
    return with_call_number(tables, tables.bib_volume).select("id", "call_number")


def duplicate_bib_clusters(spark: SparkSession, source: str) -> DataFrame:
    """Return clusters of records that share ISBNs or works, as candidates for deduplication."""
    return find_duplicate_clusters(open_tables(spark, source))
