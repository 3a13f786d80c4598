"""Resolve holds to titles and count open holds per title and library system.

A hold's type identifies its target: a title (T), a volume (V), a copy (C), a part of a set (P)
or a metarecord (M), which is a work with several editions. A hold *resolves* to at most one title, but
can *count* towards several, so resolution and counting use different target-to-title bridge tables.
"""

from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count_if, expr, size, zeroifnull

from shelfmetrics.functions.times import instant
from shelfmetrics.operators.bloom import KeyFilter, KeyHashFilter, build_key_filter
from shelfmetrics.operators.joins import (
    Checkpoint,
    broadcast_if_small,
    lookup,
    checkpoint_rows,
    union_all,
)
from shelfmetrics.operators.pools import aggregate_distinct_by_pool
from shelfmetrics.sources.tables import SourceTables

HOLD_TYPES = {"T": "title", "V": "volume", "C": "copy", "P": "part", "M": "metarecord"}
DEMAND_BY_TYPE_SQL = [
    f"sum(if(hold_type = '{code}', waiting, 0)) AS {name}_holds"
    for code, name in HOLD_TYPES.items()
]

# Sentinel bib id for holds of any other type.
UNRESOLVED_BIB_ID = -1

_TARGET_KEYS = ["target", "hold_type"]


def filter_open_holds(hold_request: DataFrame, as_of: datetime) -> DataFrame:
    """Return holds that are not cancelled, not fulfilled, and not expired at ``as_of``."""
    unexpired = col("expire_time").isNull() | (col("expire_time") > instant(as_of))
    return hold_request.where(
        expr("cancel_time IS NULL AND fulfillment_time IS NULL") & unexpired
    )


def get_primary_metarecords(metarecord_map: DataFrame) -> DataFrame:
    """Return the primary (lowest-numbered) ``metarecord`` for each ``bibid``."""
    return metarecord_map.groupBy(col("source").alias("bibid")).agg(
        F.min("metarecord").alias("metarecord")
    )


def resolved_bib_id_sql(min_bib_id_sql: str) -> str:
    """Build the SQL expression for a hold's resolved bib id, given the smallest one that its target maps to."""
    return f"if(hold_type = 'T', target, if(hold_type IN {tuple(HOLD_TYPES)}, {min_bib_id_sql}, {UNRESOLVED_BIB_ID}))"


def _get_item_targets(
    tables: SourceTables, target_filter: KeyFilter | KeyHashFilter
) -> DataFrame:
    """Return each item's ``hold_type`` and ``target`` keys that pass the filter, with the item's ``volume_id``."""
    part_expr = "NULL" if tables.several_parts else "part_id"
    unpivot_expr = (
        f"stack(3, 'C', id, 'V', call_number, 'P', {part_expr}) AS (hold_type, target)"
    )
    targets = tables.item_copy.selectExpr(
        unpivot_expr, "call_number AS volume_id"
    ).where("target IS NOT NULL")
    matched = target_filter.sift(targets, *_TARGET_KEYS)
    if not tables.several_parts:
        return matched
    part_map = target_filter.sift(
        tables.item_part_map.selectExpr("part", "target_copy AS id"), "part", "'P'"
    )
    items = KeyFilter.of(part_map, "id").sift(tables.item_copy, "id")
    return matched.union(
        lookup(part_map, items, "id").selectExpr("'P'", "part", "call_number")
    )


def _build_bridge_rows(tables: SourceTables, targets: Checkpoint) -> DataFrame:
    """Build the unaggregated rows of all four ``Bridges`` mappings for the targets, tagged by ``role``.

    Each step prunes the next scan with a hash-based filter of the ids that it found. The few false positives
    are still valid links, which no hold uses. If there are enough targets to saturate the filter, the rows
    that pass it are also matched exactly with a semi join.
    """
    target_filter = build_key_filter(targets, *_TARGET_KEYS)
    metarecord_map = tables.metarecord_map
    items = _get_item_targets(tables, target_filter)
    if not targets.small:
        items = lookup(items, targets.frame, _TARGET_KEYS, "semi")
    # A volume hold counts towards its title even if the volume has no item to resolve through.
    volume_targets = targets.frame.where("hold_type = 'V'").selectExpr(
        "hold_type", "target", "target", "false"
    )
    by_volume = items.selectExpr("*", "true AS resolves").union(volume_targets)
    edition_ids = target_filter.sift(metarecord_map, "metarecord", "'M'").selectExpr(
        "source", "'edition'"
    )
    id_filter = KeyFilter.of(
        by_volume.selectExpr("volume_id AS id", "'volume' AS kind").union(edition_ids),
        "id",
        "kind",
    )
    volumes = id_filter.sift(tables.bib_volume, "id", "'volume'").selectExpr(
        "id AS volume_id", "record"
    )
    # Expand from the editions of the works on hold to all their works, those works' titles, and all their mappings.
    editions = id_filter.sift(metarecord_map, "source", "'edition'")
    for key in ("metarecord", "source"):
        editions = KeyFilter.of(editions, key).sift(metarecord_map, key)

    def stack_roles(df: DataFrame, *role_exprs: str) -> DataFrame:
        return df.selectExpr(
            f"stack({len(role_exprs)}, {', '.join(role_exprs)}) AS (role, hold_type, target, bibid, least)"
        )

    return union_all(
        [
            stack_roles(
                target_filter.sift(tables.bib_record, "id", "'T'"),
                "'link', 'T', id, id, NULL",
            ),
            stack_roles(
                lookup(by_volume, volumes, "volume_id"),
                "'link', hold_type, target, record, NULL",
                "'resolution', hold_type, target, NULL, if(resolves, record, NULL)",
            ),
            stack_roles(
                editions,
                "'resolution', 'M', metarecord, NULL, master_record",
                "'edition', 'M', metarecord, source, NULL",
                "'home', 'M', NULL, source, metarecord",
            ),
        ]
    )


def _demand_aggregates() -> list[Column]:
    return [
        F.sum("waiting").alias("waiting"),
        F.min("oldest_request").alias("oldest_request"),
    ]


def _aggregate_holds_by_target(
    open_holds: DataFrame, *extra_holds: DataFrame
) -> Checkpoint:
    """Pre-aggregate open holds by target and system, so that a hot target enters the joins as one row per system.

    The targets of ``extra_holds`` are also included, with a null ``system_id``.
    """
    holds = union_all([open_holds, *(df.select(_TARGET_KEYS) for df in extra_holds)])
    aggregates = [
        F.count("system_id").alias("waiting"),
        F.min("request_time").alias("oldest_request"),
    ]
    return checkpoint_rows(
        holds.groupBy(*_TARGET_KEYS, "system_id").agg(*aggregates),
        systems=size(collect_set("system_id")),
    )


@dataclass(frozen=True)
class Bridges:
    """Bridge tables from hold targets to titles, computed in one query plan and checkpointed together.

    A *link* maps a target to a title that it counts towards, and a *resolution* to its smallest bib id. An
    *edition* maps a work to one of its titles, and a *home* maps a title to its primary (lowest-numbered) work.
    """

    stored: Checkpoint
    titles: DataFrame | None = None

    @classmethod
    def reached_by(
        cls, tables: SourceTables, holds: DataFrame | Checkpoint
    ) -> "Bridges":
        """Build bridges for just these holds or checkpointed targets. Few records are on hold, so shuffles stay small."""
        targets = (
            holds
            if isinstance(holds, Checkpoint)
            else checkpoint_rows(holds.select(_TARGET_KEYS).distinct())
        )
        mappings = _build_bridge_rows(tables, targets).groupBy(
            "role", *_TARGET_KEYS, "bibid"
        )
        mappings = mappings.agg(
            F.min("least").alias("least"), F.count("*").alias("repeats")
        )
        role_counts = {
            role: count_if(col("role") == role)
            for role in ("resolution", "edition", "home")
        }
        return cls(
            checkpoint_rows(
                mappings,
                most_works=expr("max(if(role = 'home', repeats, 0))"),
                **role_counts,
            )
        )

    def _hinted(self, role: str, df: DataFrame) -> DataFrame:
        return broadcast_if_small(df, self.stored.measures[role])

    def _part(self, role: str, *columns: str) -> DataFrame:
        df = self.stored.frame.where(col("role") == role)
        if self.titles is not None and role in ("link", "home"):
            df = lookup(df, self.titles, "bibid", "semi")
        return df.selectExpr(*columns)

    @property
    def editions(self) -> DataFrame:
        """The ``(metarecord, source)`` pairs needed to compute demand for the works on hold."""
        return self._part("edition", "target AS metarecord", "bibid AS source")

    def resolve(self, holds: DataFrame) -> DataFrame:
        """Add the ``bibid`` that each hold resolves to: the smallest if there are several, null if none.

        A volume resolves only through its items, and a work to its master record. Soft-deleted rows are included.
        """
        resolutions = self._hinted(
            "resolution", self._part("resolution", *_TARGET_KEYS, "least AS bibid")
        )
        return lookup(holds, resolutions, _TARGET_KEYS, "left").withColumn(
            "bibid", expr(resolved_bib_id_sql("bibid"))
        )

    def to_titles(self, titles: DataFrame) -> "Bridges":
        """Return a copy that counts holds only for the ``bibid`` values in ``titles``."""
        return replace(self, titles=titles)

    def _work_demand(self, target_demand: DataFrame) -> DataFrame:
        """Count holds on each title's primary work and on every work that shares an edition with it.

        A work's pool therefore consists of all works on hold that contain any of its editions.
        """
        editions = self.editions.toDF("pool", "part")

        def aggregate_demand(pool_members: DataFrame) -> DataFrame:
            targets = pool_members.selectExpr(
                "pool", "element AS target", "'M' AS hold_type"
            )
            return (
                lookup(targets, target_demand, _TARGET_KEYS)
                .groupBy("pool", "system_id", "hold_type")
                .agg(*_demand_aggregates())
            )

        works = editions.withColumnRenamed("pool", "element")
        max_works_per_title = self.stored.measures["most_works"] or 0
        work_demand = aggregate_distinct_by_pool(
            self._hinted("edition", editions),
            works,
            aggregate_demand,
            max_works_per_title,
        )
        primary_works = self._hinted(
            "home", self._part("home", "bibid", "least AS pool")
        )
        return lookup(work_demand, primary_works, "pool").drop("pool")

    def count(self, targets: Checkpoint) -> DataFrame:
        """Aggregate holds on the targets by ``bibid`` and system: counts by type, total and ``oldest_request``."""
        target_demand = targets.hinted(targets.frame.where("system_id IS NOT NULL"))
        return (
            lookup(
                self._part("link", *_TARGET_KEYS, "bibid"), target_demand, _TARGET_KEYS
            )
            .drop("target")
            .unionByName(self._work_demand(target_demand))
            .groupBy("bibid", "system_id")
            .agg(*map(expr, DEMAND_BY_TYPE_SQL), *_demand_aggregates())
            .withColumnRenamed("waiting", "current_request_count")
        )


def waiting_holds(tables: SourceTables, as_of: datetime) -> DataFrame:
    """Return open holds whose pickup library belongs to a system, with that ``system_id``."""
    return tables.tree.with_system(
        filter_open_holds(tables.hold_request, as_of), "pickup_lib"
    )


def with_bib_id(tables: SourceTables, holds: DataFrame) -> DataFrame:
    """Add the ``bibid`` that each hold resolves to."""
    return Bridges.reached_by(tables, holds).resolve(holds)


def compute_hold_demand(tables: SourceTables, as_of: datetime) -> DataFrame:
    """Aggregate open holds by ``bibid`` and ``system_id``: counts by type, total and ``oldest_request``."""
    targets = _aggregate_holds_by_target(waiting_holds(tables, as_of))
    return Bridges.reached_by(tables, targets).count(targets)


def get_competing_holds(
    tables: SourceTables, holds: DataFrame, as_of: datetime
) -> DataFrame:
    """Return the open holds that share a pickup system with any of the given holds."""
    return tables.tree.in_systems_of(waiting_holds(tables, as_of), holds, "pickup_lib")


def with_demand(tables: SourceTables, holds: DataFrame, as_of: datetime) -> DataFrame:
    """Add each hold's ``bibid`` and that title's ``current_request_count`` in the pickup system.

    Demand is counted only for the titles and systems of these holds.
    """
    targets = _aggregate_holds_by_target(
        get_competing_holds(tables, holds, as_of), holds
    )
    bridges = Bridges.reached_by(tables, targets)
    resolved_holds = tables.tree.with_system(
        bridges.resolve(holds), "pickup_lib", how="left"
    )
    titles = targets.hinted(
        bridges.resolve(targets.frame.where("system_id IS NULL")).select("bibid")
    )
    counts = (
        bridges.to_titles(titles)
        .count(targets)
        .select("bibid", "system_id", "current_request_count")
    )
    counts = broadcast_if_small(counts, targets.rows * targets.measures["systems"])
    joined = lookup(resolved_holds, counts, ["bibid", "system_id"], "left")
    return joined.withColumn(
        "current_request_count", zeroifnull("current_request_count")
    )
