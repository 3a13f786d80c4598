"""Distinct aggregation over unions of overlapping sets, such as the borrowers of all editions of a work."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from shelfmetrics.operators.joins import lookup, checkpoint_rows

POOLS_PER_PART = 16


def aggregate_distinct_by_pool(
    members_df: DataFrame,
    elements_df: DataFrame,
    aggregate: Callable[[DataFrame], DataFrame],
    max_pools_per_part: int | None = None,
) -> DataFrame:
    """Aggregate the distinct elements across all parts of each pool.

    ``members_df`` has ``(pool, part)`` rows and ``elements_df`` has ``(part, element)`` rows; both may
    contain duplicates. ``aggregate`` aggregates ``(pool, element)`` rows by pool. It may be applied to two
    disjoint subsets of a pool's elements, so the caller must sum the returned partial aggregates.

    When every part belongs to only a few pools, its elements are replicated to each pool. A part in many
    pools would make that join explode (pools x elements). In that case each pool reuses the precomputed
    aggregates of its largest part, and only elements outside that part are replicated.
    ``max_pools_per_part``, the maximum row count of any part in ``members_df``, is computed if not provided.
    """
    if max_pools_per_part is None:
        max_pools_per_part = (
            members_df.groupBy("part").count().agg(F.max("count")).first()[0] or 0
        )
    if max_pools_per_part <= POOLS_PER_PART:
        return aggregate(
            lookup(elements_df, members_df, "part").select("pool", "element").distinct()
        )

    elements_df = checkpoint_rows(elements_df.distinct()).frame
    part_sizes_df = lookup(
        members_df.distinct(), elements_df.groupBy("part").count(), "part"
    )
    largest_parts_df = part_sizes_df.groupBy("pool").agg(
        F.max(struct("count", "part"))["part"].alias("largest")
    )
    members_df = checkpoint_rows(
        lookup(part_sizes_df.drop("count"), largest_parts_df, "pool")
    ).frame

    part_totals_df = aggregate(
        elements_df.withColumnRenamed("part", "pool")
    ).withColumnRenamed("pool", "part")
    largest_part_totals_df = lookup(
        members_df.where("part = largest"), part_totals_df, "part"
    ).drop("part", "largest")

    other_parts_df = members_df.where("part != largest")
    candidates_df = lookup(
        elements_df, other_parts_df.select("part", "largest").distinct(), "part"
    )
    not_in_largest_df = lookup(
        candidates_df,
        elements_df.withColumnRenamed("part", "largest"),
        ["element", "largest"],
        "anti",
    )
    remaining_df = (
        lookup(other_parts_df, not_in_largest_df, ["part", "largest"])
        .select("pool", "element")
        .distinct()
    )
    return largest_part_totals_df.unionByName(aggregate(remaining_df))
