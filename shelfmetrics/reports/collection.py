"""Collection reports: turnover, age profile, weeding candidates, overlap and duplicate records."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    expr,
    lit,
    lower,
    replace,
    sort_array,
    zeroifnull,
)

from shelfmetrics.functions import marc
from shelfmetrics.functions.times import as_utc, in_year_sql, instant, subtract_years
from shelfmetrics.operators import catalog
from shelfmetrics.operators.components import connected_components
from shelfmetrics.operators.holdings import live_items, loans, title_loans
from shelfmetrics.operators.holds import compute_hold_demand
from shelfmetrics.operators.joins import lookup, checkpoint_rows, union_all
from shelfmetrics.operators.labels import UNKNOWN_LABEL, with_branch, with_label
from shelfmetrics.operators.pools import aggregate_distinct_by_pool
from shelfmetrics.operators.usage import join_metrics, with_item_usage
from shelfmetrics.sources.tables import SourceTables


def compute_turnover(tables: SourceTables, as_of: datetime) -> DataFrame:
    """Compute live item counts, usage and year-to-date loans per item, by owning branch and shelving location."""
    item_usage = (
        loans(tables)
        .groupBy("copyid")
        .agg(
            count("*").alias("loans"),
            count_if(expr(in_year_sql("xact_start", as_of))).alias("ytd_loans"),
            expr("bool_or(checkin_time IS NULL AND xact_finish IS NULL) AS is_out"),
        )
    )
    items = join_metrics(
        live_items(tables), item_usage, "copyid", ["loans", "ytd_loans"]
    )
    collection_stats = (
        with_label(tables, items, "location", "left")
        .groupBy(
            "owning_lib",
            coalesce("location_label", lit(UNKNOWN_LABEL)).alias("collection_code"),
        )
        .agg(
            count("*").alias("item_count"),
            count_if(col("loans") == 0).alias("never_lent"),
            count_if("is_out").alias("on_loan"),
            F.sum("loans").alias("circ_count"),
            F.sum("ytd_loans").alias("ytd_circ_count"),
        )
    )
    return with_branch(
        tables, collection_stats, "owning_lib", "owning_branch", "left"
    ).selectExpr(
        "owning_lib",
        "collection_code",
        "owning_branch",
        "item_count",
        "never_lent",
        "on_loan",
        "circ_count",
        "ytd_circ_count",
        "ytd_circ_count / item_count AS turnover",
    )


def weeding_candidates(
    tables: SourceTables, as_of: datetime, idle_years: int = 3
) -> DataFrame:
    """Find live items that have no open loans and were not created or checked out in the last ``idle_years`` years.

    ``last_copy`` and ``has_demand`` warn against discarding the consortium's only copy of a title,
    or a copy of a title with open holds.
    """
    cutoff = instant(subtract_years(as_of, idle_years))
    item_usage = (
        loans(tables)
        .groupBy("copyid")
        .agg(
            F.max("xact_start").alias("last_checkout"),
            count("*").alias("circ_count"),
            count("xact_finish").alias("closed"),
        )
    )
    items = live_items(tables)
    idle_items = (
        join_metrics(
            items.where(col("create_date") <= cutoff),
            item_usage,
            "copyid",
            ["circ_count", "closed"],
        )
        .where("closed = circ_count")
        .where(col("last_checkout").isNull() | (col("last_checkout") <= cutoff))
    )
    hold_demand = compute_hold_demand(tables, as_of).select(
        "bibid", "current_request_count"
    )
    title_flags = (
        union_all([items.select("bibid", "copyid"), hold_demand])
        .groupBy("bibid")
        .agg(
            expr("count(copyid) = 1 AS last_copy"),
            expr("count(current_request_count) > 0 AS has_demand"),
        )
    )
    return lookup(
        idle_items.select(
            "copyid", "bibid", "owning_lib", "last_checkout", "circ_count"
        ),
        title_flags,
        "bibid",
    )


def compute_age_profile(tables: SourceTables, as_of: datetime) -> DataFrame:
    """Count live items and year-to-date loans by system, format and publication decade (-1 if unknown or future)."""
    year = expr(marc.export_lists_sql("fields")["publication_date"])[0].cast("int")
    titles = (
        catalog.parsed(tables.bib_record, marc.IMPRINT_TAGS)
        .select(
            col("id").alias("bibid"),
            catalog.material_type_column().alias("mat_type"),
            year.alias("year"),
        )
        .selectExpr(
            "bibid",
            "mat_type",
            f"if(year <= {as_utc(as_of).year}, year - year % 10, -1) AS decade",
        )
    )
    items = tables.tree.with_system(live_items(tables), "owning_lib")
    holdings = (
        with_item_usage(items, tables, as_of)
        .groupBy("bibid", "system_id")
        .agg(
            count("*").alias("item_count"),
            F.sum("ytd_circ_count").alias("ytd_circ_count"),
        )
    )
    format_total = F.sum("item_count").over(Window.partitionBy("system_id", "mat_type"))
    return (
        holdings.join(titles, "bibid")
        .groupBy("system_id", "mat_type", "decade")
        .agg(
            F.sum("item_count").alias("item_count"),
            count("*").alias("titles"),
            F.sum("ytd_circ_count").alias("ytd_circ_count"),
        )
        .withColumn("item_share", col("item_count") / format_total)
    )


def compute_system_overlap(tables: SourceTables) -> DataFrame:
    """Compute title counts, shared titles and Jaccard similarity for each pair of systems with holdings.

    Titles are pre-aggregated by the set of systems that hold them, so pairs are generated only for
    distinct sets, each bounded in size by the number of systems.
    """
    system_sets = (
        tables.tree.with_system(live_items(tables), "owning_lib")
        .groupBy("bibid")
        .agg(sort_array(collect_set("system_id")).alias("systems"))
        .groupBy("systems")
        .agg(count("*").alias("titles"))
    )
    system_sets = checkpoint_rows(system_sets).frame
    title_counts = (
        system_sets.selectExpr("explode(systems) AS system", "titles")
        .groupBy("system")
        .sum("titles")
    )
    # Add the set of all systems with a zero count so that pairs with no shared titles still get a row.
    all_systems = title_counts.selectExpr(
        "sort_array(collect_list(system)) AS systems", "0L AS titles"
    )
    pairs = (
        system_sets.unionByName(all_systems)
        .selectExpr("*", "explode(systems) AS system_a")
        .selectExpr(
            "system_a",
            "explode(filter(systems, other -> other > system_a)) AS system_b",
            "titles",
        )
        .groupBy("system_a", "system_b")
        .agg(F.sum("titles").alias("shared_titles"))
    )
    return (
        pairs.join(title_counts.toDF("system_a", "titles_a"), "system_a")
        .join(title_counts.toDF("system_b", "titles_b"), "system_b")
        .select("system_a", "system_b", "titles_a", "titles_b", "shared_titles")
        .withColumn(
            "jaccard", expr("shared_titles / (titles_a + titles_b - shared_titles)")
        )
    )


def work_usage(tables: SourceTables) -> DataFrame:
    """Count copies, loans and distinct borrowers per work, across all its editions."""
    editions = tables.metarecord_map.selectExpr(
        "metarecord AS pool", "source AS part"
    ).distinct()
    patron_title_loans = checkpoint_rows(
        title_loans(tables)
        .groupBy(col("bibid").alias("part"), col("usr").alias("element"))
        .agg(count("*").alias("loans"), F.max("xact_start").alias("last_checkout"))
    ).frame
    borrower_counts = aggregate_distinct_by_pool(
        editions,
        patron_title_loans.where("element IS NOT NULL").select("part", "element"),
        lambda patrons: patrons.groupBy("pool").agg(count("*").alias("borrowers")),
    )
    copies = live_items(tables).selectExpr("bibid AS part", "1L AS live_items")

    def build_agg_exprs(*columns: str) -> list:
        sums = [zeroifnull(F.sum(column)).alias(column) for column in columns]
        return [*sums, F.max("last_checkout").alias("last_checkout")]

    edition_stats = (
        union_all([copies, patron_title_loans])
        .groupBy("part")
        .agg(*build_agg_exprs("live_items", "loans"))
    )
    work_dfs = [
        lookup(editions, edition_stats, "part", "left").withColumn("editions", lit(1)),
        borrower_counts,
        tables.metarecord_map.selectExpr("metarecord AS pool", "master_record"),
    ]
    works = (
        union_all(work_dfs)
        .groupBy(col("pool").alias("metarecord"))
        .agg(
            F.min("master_record").alias("id"),
            *build_agg_exprs("editions", "live_items", "loans", "borrowers"),
        )
    )
    return lookup(works, tables.bib_record.select("id", "title"), "id", "left").select(
        "metarecord",
        "title",
        "editions",
        "live_items",
        "loans",
        "borrowers",
        "last_checkout",
    )


def find_duplicate_clusters(tables: SourceTables) -> DataFrame:
    """Assign each record to a duplicate cluster: a connected component of records that share an ISBN or work.

    Records that share a match key are linked to the one with the smallest id rather than pairwise,
    so the edge count grows linearly with the number of keys.
    """
    isbn = lower(replace("token", lit("-")))
    isbn_keys = (
        catalog.extract_isbn_tokens(tables.bib_field)
        .select("id", isbn.alias("isbn"))
        .where(col("isbn").rlike(r"^(?!0+\z)(\d{13}|\d{9}[\dx])\z"))
        # Encode the ISBN as a base-11 integer plus its length: a collision-free key that is cheap to shuffle.
        .selectExpr(
            "id",
            "bigint(conv(replace(isbn, 'x', 'a'), 11, 10)) AS key",
            "length(isbn) AS kind",
        )
    )
    work_keys = tables.metarecord_map.selectExpr(
        "source AS id", "metarecord AS key", "0 AS kind"
    )
    records = tables.bib_record.select("id")
    match_keys = isbn_keys.unionByName(work_keys).join(records, "id", "semi")
    id_bounds = match_keys.groupBy("key", "kind").agg(
        F.min("id").alias("a"), F.max("id").alias("last")
    )
    edges = lookup(match_keys, id_bounds.where("a < last"), ["key", "kind"]).selectExpr(
        "a", "id AS b"
    )
    components = connected_components(checkpoint_rows(edges.where("a != b")).frame)
    clusters = components.groupBy("leader").agg(
        F.min("node").alias("cluster_id"), count("*").alias("size")
    )
    assignments = lookup(components, clusters, "leader").withColumnRenamed("node", "id")
    return records.join(assignments, "id", "left").selectExpr(
        "id AS bibid",
        "coalesce(cluster_id, id) AS cluster_id",
        "coalesce(size, 1) AS cluster_size",
    )
