"""Recommend the titles most borrowed by similar patrons, using collaborative filtering."""

import math
from datetime import datetime

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, desc, expr, lit

from shelfmetrics.functions.times import instant
from shelfmetrics.operators.holdings import title_loans
from shelfmetrics.operators.joins import lookup, checkpoint_rows, union_all
from shelfmetrics.operators.ordered import with_row_number, top_n_per_group
from shelfmetrics.sources.tables import SourceTables

NUM_LATENT_FACTORS = 16
MAX_CLUSTERS = 1000

_RANKS_PER_ROW = 10_000


def _cluster_patrons(
    interactions: DataFrame, readers: DataFrame, patrons: int
) -> DataFrame:
    """Assign each patron a cluster (``circle``) by k-means on L2-normalized ALS factors trained on all loans."""
    # ALS requires 32-bit IDs.
    users, items = (
        checkpoint_rows(
            with_row_number(df.select(key).distinct(), [], [key]).selectExpr(
                key, f"int(position) AS {alias}"
            )
        ).frame
        for df, key, alias in (
            (readers, "patronid", "user"),
            (interactions, "bibid", "item"),
        )
    )
    # Down-weight heavy borrowers, who would otherwise dominate the model.
    ratings = lookup(
        lookup(interactions, users.join(readers, "patronid"), "patronid"),
        items,
        "bibid",
    ).selectExpr("user", "item", "1 / sqrt(titles) AS rating")
    num_blocks = interactions.sparkSession.sparkContext.defaultParallelism
    als = ALS(
        rank=NUM_LATENT_FACTORS,
        implicitPrefs=True,
        alpha=40.0,
        regParam=0.3,
        maxIter=8,
        seed=0,
    )
    als.setNumBlocks(num_blocks)
    norm_sql = "sqrt(aggregate(features, 1e-30, (sum, each) -> sum + each * each))"
    unit_vector = array_to_vector(
        expr(f"transform(features, each -> each / {norm_sql})")
    )
    user_factors = checkpoint_rows(
        als.fit(ratings).userFactors.select(
            col("id").alias("user"), unit_vector.alias("features")
        )
    ).frame
    kmeans = KMeans(
        k=min(2 + round(math.sqrt(patrons) / 2), MAX_CLUSTERS),
        maxIter=12,
        seed=0,
        predictionCol="circle",
    )
    return (
        kmeans.fit(user_factors)
        .transform(user_factors)
        .join(users, "user")
        .selectExpr("patronid", "bigint(circle) AS circle")
    )


def _get_top_unborrowed_titles(
    scores: DataFrame, interactions: DataFrame, count: int
) -> DataFrame:
    """Return each patron's top ``count`` titles by total score, excluding those already borrowed."""
    totals = (
        union_all([scores, interactions])
        .groupBy("patronid", "bibid")
        .agg(
            F.sum("score").alias("score"), bool_or(col("score").isNull()).alias("known")
        )
    )
    return top_n_per_group(
        totals.where("NOT known"), ["patronid"], [desc("score"), "bibid"], count
    ).select("patronid", "place", "bibid", "score")


def _get_cluster_top_titles(
    candidate_limits: DataFrame, interactions: DataFrame
) -> DataFrame:
    """Return the most borrowed titles in each patron's cluster, up to ``titles`` of them, ranked by ``position``."""
    popularity = checkpoint_rows(
        interactions.groupBy("circle", "bibid").agg((-F.count("*")).alias("rarity"))
    ).frame
    ranked = with_row_number(popularity, ["circle"], ["rarity", "bibid"]).select(
        "position", "circle", "bibid"
    )
    positions = (
        candidate_limits.selectExpr(
            "*", f"explode(sequence(1L, titles, {_RANKS_PER_ROW})) AS first"
        )
        .repartition("patronid", "first")
        .selectExpr(
            "*",
            f"explode(sequence(first, least(titles, first + {_RANKS_PER_ROW - 1}))) AS position",
        )
    )
    # Spark's size estimate ignores explode, so without the merge hint it might broadcast the positions.
    return lookup(positions.hint("merge"), ranked, ["position", "circle"]).select(
        "patronid", "bibid", "position"
    )


def recommend_titles(
    tables: SourceTables, before: datetime, count: int = 10
) -> DataFrame:
    """Recommend ``count`` unborrowed titles to each patron, training on all loans started before ``before``.

    Patrons get the most popular titles in their cluster, backfilled with globally popular titles if too
    few are new to them. A candidate list as long as the patron's history plus ``count`` always contains
    the top unborrowed titles, so the cost is proportional to the number of loans and every title is eligible.
    """
    history = title_loans(tables).where(col("xact_start") < instant(before))
    patrons = tables.patron.selectExpr("id AS patronid")
    interactions = checkpoint_rows(
        lookup(
            history.selectExpr("usr AS patronid", "bibid").distinct(),
            patrons,
            "patronid",
        )
    ).frame
    title_counts = checkpoint_rows(
        interactions.groupBy("patronid").agg(F.count("*").alias("titles"))
    )
    candidate_limits = title_counts.frame.withColumn("titles", col("titles") + count)
    global_cluster = lit(0).cast("long")

    clusters = (
        _cluster_patrons(interactions, title_counts.frame, title_counts.rows)
        if title_counts.rows
        else candidate_limits.select("patronid", global_cluster)
    )
    clusters = checkpoint_rows(clusters.toDF("patronid", "circle")).frame
    candidates = _get_cluster_top_titles(
        candidate_limits.join(clusters, "patronid"),
        lookup(interactions, clusters, "patronid"),
    )
    cluster_recs = checkpoint_rows(
        _get_top_unborrowed_titles(
            candidates.selectExpr("patronid", "bibid", "1 / position AS score"),
            interactions,
            count,
        )
    ).frame

    backfill_patrons = checkpoint_rows(
        candidate_limits.join(
            cluster_recs.where(col("place") == count), "patronid", "anti"
        )
    )
    if not backfill_patrons.rows:
        return cluster_recs
    popular = _get_cluster_top_titles(
        backfill_patrons.frame.withColumn("circle", global_cluster),
        interactions.withColumn("circle", global_cluster),
    )
    popular = popular.join(cluster_recs, ["patronid", "bibid"], "anti")
    scores = cluster_recs.drop("place").unionByName(
        popular.selectExpr("patronid", "bibid", "1 / position - 1 AS score")
    )
    return _get_top_unborrowed_titles(
        scores, backfill_patrons.restrict(interactions, "patronid", "patronid"), count
    )
