"""Hold reports: queue positions, purchase alerts, item supply and outcomes."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, count_if, expr, lit, when

from shelfmetrics.functions.times import (
    MICROS_PER_DAY,
    days_before,
    instant,
    micros_between,
    utc_year,
)
from shelfmetrics.operators.holdings import live_items
from shelfmetrics.operators.holds import (
    HOLD_TYPES,
    compute_hold_demand,
    filter_open_holds,
    with_bib_id,
)
from shelfmetrics.operators.joins import lookup, checkpoint_rows, union_all
from shelfmetrics.operators.labels import with_branch, with_label
from shelfmetrics.operators.ordered import exact_median, with_row_number
from shelfmetrics.sources.tables import SourceTables

OUTCOMES = ("fulfilled", "cancelled", "expired", "still_open")

# Status label of an item that is on the shelf.
AVAILABLE_STATUS = "Available"


def compute_queue_positions(tables: SourceTables, as_of: datetime) -> DataFrame:
    """Compute each open hold's position in the FIFO queue for its title and system."""
    open_holds = filter_open_holds(tables.hold_request, as_of).where(
        col("hold_type").isin(*HOLD_TYPES)
    )
    resolved_holds = with_bib_id(tables, open_holds).where("bibid IS NOT NULL")
    queued_holds = tables.tree.with_system(resolved_holds, "pickup_lib")
    queued_holds = checkpoint_rows(
        queued_holds.selectExpr("id AS hold_id", "bibid", "system_id", "request_time")
    ).frame
    return with_row_number(
        queued_holds, ["bibid", "system_id"], ["request_time", "hold_id"]
    ).select(
        "hold_id",
        "bibid",
        "system_id",
        col("position").alias("queue_position"),
        col("group_size").alias("queue_length"),
        days_before("request_time", as_of).alias("days_waiting"),
    )


def compute_purchase_alerts(
    tables: SourceTables, as_of: datetime, holds_per_copy: int = 2
) -> DataFrame:
    """Find titles with more than ``holds_per_copy`` open holds per live copy in a system, and the copies to buy."""
    items = tables.tree.with_system(live_items(tables), "owning_lib", how="left")
    hold_demand = compute_hold_demand(tables, as_of).select(
        "bibid", "system_id", "current_request_count"
    )
    # After aggregation there is one row per title and system, so the window partitions are small.
    shortages = (
        union_all([items.select("bibid", "system_id", "copyid"), hold_demand])
        .groupBy("bibid", "system_id")
        .agg(
            F.sum("current_request_count").alias("current_request_count"),
            count("copyid").alias("copies"),
        )
        .withColumn(
            "copies_elsewhere", expr("sum(copies) OVER (PARTITION BY bibid) - copies")
        )
        .withColumn(
            "copies_to_buy",
            ceil(col("current_request_count") / holds_per_copy) - col("copies"),
        )
        .where("copies_to_buy > 0")
    )
    return shortages.join(
        tables.bib_record.selectExpr("id AS bibid", "title"), "bibid", "left"
    ).select(
        "bibid",
        "system_id",
        "title",
        "current_request_count",
        "copies",
        "copies_elsewhere",
        "copies_to_buy",
    )


def compute_item_supply(tables: SourceTables, as_of: datetime) -> DataFrame:
    """Count the live items that could fill each open hold: overall, in its system and available at its pickup branch.

    A part hold matches every item mapped to the part in ``item_part_map``, and a work hold matches any edition.
    Items are pre-aggregated by target and branch to avoid a many-to-many join between holds and items.
    """
    open_holds = filter_open_holds(tables.hold_request, as_of)
    target_keys = ["target", "hold_type"]
    hold_targets = checkpoint_rows(open_holds.select(target_keys).distinct()).hinted()
    items = with_label(tables, live_items(tables), "status", "left")
    items = items.withColumns(
        {
            "items": lit(1),
            "shelved": col("status_label").eqNullSafe(AVAILABLE_STATUS).cast("long"),
        }
    )
    items = checkpoint_rows(
        items.select("copyid", "volume_id", "bibid", "circ_lib", "items", "shelved")
    ).frame
    sum_exprs = [F.sum(name).alias(name) for name in ("items", "shelved")]

    parts = tables.item_part_map.selectExpr(
        "'P' AS hold_type", "part AS target", "target_copy AS copyid"
    )
    works = tables.metarecord_map.selectExpr(
        "'M' AS hold_type", "metarecord AS target", "source AS bibid"
    )
    parts, works = (
        lookup(mapping, hold_targets, target_keys, "semi").distinct()
        for mapping in (parts, works)
    )
    direct_targets = items.selectExpr(
        "*", "stack(3, 'T', bibid, 'V', volume_id, 'C', copyid) AS (hold_type, target)"
    )
    supply_dfs = [
        lookup(direct_targets, hold_targets, target_keys, "semi"),
        lookup(parts, items, "copyid"),
        lookup(works, items.groupBy("bibid", "circ_lib").agg(*sum_exprs), "bibid"),
    ]
    supply = (
        union_all(supply_dfs)
        .groupBy(*target_keys, col("circ_lib").alias("pickup_lib"))
        .agg(*sum_exprs)
    )
    supply = checkpoint_rows(
        tables.tree.with_system(supply, "pickup_lib", how="left")
    ).frame

    metric_specs = {
        "items": ("items", []),
        "system_items": ("items", ["system_id"]),
        "shelf_items": ("shelved", ["pickup_lib"]),
    }
    holds = tables.tree.with_system(open_holds, "pickup_lib", how="left")
    for name, (value_col, location_keys) in metric_specs.items():
        holds = lookup(
            holds,
            supply.groupBy(target_keys + location_keys).agg(
                F.sum(value_col).alias(name)
            ),
            target_keys + location_keys,
            "left",
        )
    return holds.selectExpr(
        "id AS hold_id",
        "hold_type",
        "pickup_lib",
        *(f"zeroifnull({n}) AS {n}" for n in metric_specs),
    )


def summarize_outcomes_by_branch(tables: SourceTables, as_of: datetime) -> DataFrame:
    """Count holds by outcome and compute the median wait of fulfilled holds, per pickup branch and request year."""
    outcome = (
        when(col("fulfillment_time").isNotNull(), "fulfilled")
        .when(col("cancel_time").isNotNull(), "cancelled")
        .when(col("expire_time") <= instant(as_of), "expired")
        .otherwise("still_open")
    )
    holds = tables.hold_request.select(
        "id",
        "pickup_lib",
        utc_year("request_time").alias("request_year"),
        outcome.alias("outcome"),
        micros_between("request_time", "fulfillment_time").alias("wait"),
    )
    group_keys = ["pickup_lib", "request_year"]
    outcome_counts = holds.groupBy(group_keys).agg(
        count("*").alias("holds"),
        *(count_if(col("outcome") == name).alias(name) for name in OUTCOMES),
    )
    median_waits = exact_median(
        holds.where("wait >= 0"), group_keys, "wait", row_id="id"
    )
    return with_branch(
        tables,
        outcome_counts.join(median_waits, group_keys, "left"),
        "pickup_lib",
        "branch",
        "left",
    ).select(
        *group_keys,
        "branch",
        "holds",
        *OUTCOMES,
        (col("median") / MICROS_PER_DAY).alias("median_wait_days"),
    )
