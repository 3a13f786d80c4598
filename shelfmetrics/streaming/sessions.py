"""Sessionization of library card activity, handling duplicate and out-of-order events."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, floor, lit, unix_micros, when

from shelfmetrics.functions.times import SECONDS_PER_DAY
from shelfmetrics.operators.joins import checkpoint_rows
from shelfmetrics.sources.files import Location
from shelfmetrics.sources.stored_table import StoredTable
from shelfmetrics.streaming.live_table import LiveTable

SESSION_GAP = timedelta(minutes=30)
SESSIONS_SCHEMA = "patronid bigint, session_start timestamp, session_end timestamp, event_count bigint"

_EVENTS_SCHEMA = "usr bigint, event_time timestamp, batch bigint"
_EVENT_MONTH = f"unix_seconds(event_time) DIV {30 * SECONDS_PER_DAY}"


def _aggregate_time_slots(events_df: DataFrame, gap: int) -> DataFrame:
    """Pre-aggregate events per patron into time slots of ``gap`` microseconds, too short to span two sessions.

    This bounds the input to the window functions by the time range, however many events a patron has.
    """
    return (
        events_df.groupBy(
            col("usr").alias("patronid"),
            floor(unix_micros("event_time") / gap).alias("slot"),
        )
        .agg(
            F.min("event_time").alias("session_start"),
            F.max("event_time").alias("session_end"),
            count("*").alias("event_count"),
        )
        .drop("slot")
    )


def _compute_session_changes(
    stored_df: DataFrame, slots_df: DataFrame, gap: int
) -> DataFrame:
    """Return the sessions that new slots create or extend, plus zero-count tombstones for those merged away."""
    patron_window = Window.partitionBy("patronid").orderBy("session_start")
    max_previous_end = F.max("session_end").over(
        patron_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_within_gap = unix_micros("session_start") - unix_micros(max_previous_end) <= gap
    session_window = Window.partitionBy("patronid", "merged_start")
    is_session_start = col("session_start") == col("merged_start")
    return (
        stored_df.withColumn("is_new", lit(False))
        .unionByName(slots_df.withColumn("is_new", lit(True)))
        .withColumn(
            "opening", when(is_within_gap, None).otherwise(col("session_start"))
        )
        .withColumn("merged_start", F.max("opening").over(patron_window))
        .withColumns(
            {
                "touched": bool_or("is_new").over(session_window),
                "session_end": F.max("session_end").over(session_window),
                "event_count": when(
                    is_session_start, F.sum("event_count").over(session_window)
                ).otherwise(0),
            }
        )
        .where(col("touched") & (is_session_start | ~col("is_new")))
    )


def activity_sessions(
    patron_activity: DataFrame,
    path: Location,
    gap: timedelta = SESSION_GAP,
    buckets: int = 16,
) -> LiveTable:
    """Build a live table of patron sessions: sequences of distinct events at most ``gap`` apart.

    A late event may extend a stored session, merge two sessions, or duplicate any earlier event, so events
    are also stored, bucketed by month. A batch reads only the months and patron buckets that it affects.
    The stream is stateless. ``buckets`` must not change once the table is created.
    """
    spark = patron_activity.sparkSession
    key = ["patronid", "session_start"]
    table = StoredTable(
        spark,
        path,
        SESSIONS_SCHEMA,
        key,
        "event_count = 0",
        f"pmod(xxhash64(patronid), {buckets})",
    )
    events_table = StoredTable(
        spark, table.folder / "events", _EVENTS_SCHEMA, bucket_by=_EVENT_MONTH
    )
    gap_micros = gap // timedelta(microseconds=1)

    def prepare(batch_df: DataFrame, batch_id: int) -> DataFrame:
        # Events written by a failed attempt at this batch must not be treated as duplicates.
        seen_df = events_table.read(events_table.buckets_of(batch_df)).where(
            col("batch") < batch_id
        )
        new_events_df = checkpoint_rows(
            batch_df.distinct().join(seen_df, ["usr", "event_time"], "anti")
        ).frame
        events_table.upsert(
            new_events_df.withColumn("batch", lit(batch_id)), commit=batch_id
        )
        slots = checkpoint_rows(_aggregate_time_slots(new_events_df, gap_micros))
        stored_df = table.read(table.buckets_of(slots.frame))
        return _compute_session_changes(
            slots.restrict(stored_df, "patronid", "patronid"), slots.frame, gap_micros
        )

    return LiveTable(table, patron_activity.where("usr IS NOT NULL"), prepare)
