"""Patron models: lapse (churn) risk and usage-based segmentation."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    exp,
    expr,
    inline,
    lit,
    log1p,
    struct,
    when,
)

from shelfmetrics.functions.times import (
    MICROS_PER_DAY,
    instant,
    micros_between,
    add_months,
)
from shelfmetrics.operators.joins import lookup, checkpoint_rows
from shelfmetrics.operators.usage import PATRON_COUNT_COLUMNS, with_patron_usage
from shelfmetrics.sources.tables import SourceTables

LAPSE_MONTHS = 6
RECENT_MONTHS = 12

_DEFAULT_INACTIVE_DAYS = 2000
_LAPSE_FEATURES = [
    "idle_days",
    "loans_90",
    "loans_365",
    "loans",
    "sign_ins_90",
    "sign_ins_365",
    f"coalesce(offline_days, {_DEFAULT_INACTIVE_DAYS})",
    "greatest(card_days, 0)",
    "idle_days * loans / (first_days + 30)",
]


def _build_feature_snapshots(
    tables: SourceTables, snapshot_times: Sequence[datetime]
) -> DataFrame:
    """Build point-in-time ``features`` for recent borrowers, labeled ``lapsed`` from loans after each snapshot."""
    periods = array(
        *(
            struct(
                lit(index).alias("snapshot"),
                instant(snapshot_time).alias("moment"),
                instant(add_months(snapshot_time, -RECENT_MONTHS)).alias("recent_from"),
                instant(add_months(snapshot_time, LAPSE_MONTHS)).alias("watched_until"),
            )
            for index, snapshot_time in enumerate(snapshot_times)
        )
    )

    def aggregate_events(
        events: DataFrame, time_col: str, *agg_exprs: str
    ) -> DataFrame:
        age = when(
            col(time_col) < col("moment"),
            micros_between(time_col, "moment") / MICROS_PER_DAY,
        )
        exploded = events.where(f"usr IS NOT NULL AND {time_col} IS NOT NULL").select(
            "usr", time_col, inline(periods)
        )
        return (
            exploded.withColumn("age", age)
            .groupBy("usr", "snapshot", "moment")
            .agg(*map(expr, agg_exprs))
        )

    loan_stats = aggregate_events(
        tables.circulation,
        "xact_start",
        "bool_or(xact_start >= recent_from AND xact_start < moment) AS is_recent",
        "NOT bool_or(xact_start >= moment AND xact_start < watched_until) AS lapsed",
        "min(age) AS idle_days",
        "max(age) AS first_days",
        "count_if(age <= 90) AS loans_90",
        "count_if(age <= 365) AS loans_365",
        "count(age) AS loans",
    )
    sign_in_stats = aggregate_events(
        tables.patron_activity,
        "event_time",
        "min(age) AS offline_days",
        "count_if(age <= 90) AS sign_ins_90",
        "count_if(age <= 365) AS sign_ins_365",
    )
    features = array(
        *(expr(f"log1p(zeroifnull({feature}))") for feature in _LAPSE_FEATURES)
    )
    return (
        loan_stats.where("is_recent")
        .join(sign_in_stats, ["usr", "snapshot", "moment"], "left")
        .join(tables.patron.selectExpr("id AS usr", "create_date"), "usr")
        .withColumn(
            "card_days", micros_between("create_date", "moment") / MICROS_PER_DAY
        )
        .select(
            col("usr").alias("patronid"),
            "snapshot",
            "lapsed",
            features.alias("features"),
        )
    )


def lapse_risk(tables: SourceTables, split: datetime) -> DataFrame:
    """Score the ``risk`` of no loans in the next six months for patrons who borrowed in the year before ``split``.

    A logistic regression is trained on two earlier snapshots whose outcomes were known by ``split``.
    ``lapsed`` is the outcome observed after ``split`` and does not affect the score.
    """
    snapshot_times = [add_months(split, -LAPSE_MONTHS * lag) for lag in range(3)]
    snapshots = checkpoint_rows(
        _build_feature_snapshots(tables, snapshot_times),
        rate=expr("avg(if(snapshot > 0, int(lapsed), NULL))"),
    )
    scoring_df = snapshots.frame.where("snapshot = 0")
    base_rate = snapshots.measures["rate"]
    if base_rate in (None, 0, 1):
        return scoring_df.select(
            "patronid",
            "lapsed",
            lit(0.5 if base_rate is None else base_rate).alias("risk"),
        )
    training_df = snapshots.frame.where("snapshot > 0").select(
        array_to_vector(col("features")).alias("features"),
        col("lapsed").cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=0.01, maxIter=30, tol=1e-4).fit(training_df)
    terms = [
        col("features")[i] * float(weight)
        for i, weight in enumerate(model.coefficients.toArray())
    ]
    risk = 1 / (1 + exp(-sum(terms, model.intercept)))
    return scoring_df.select("patronid", "lapsed", risk.alias("risk"))


def cluster_patrons_by_usage(
    tables: SourceTables, as_of: datetime, num_segments: int = 5
) -> DataFrame:
    """Cluster non-deleted patrons by their three log-scaled loan counts. Segment 0 has the lowest usage.

    k-means runs on the distinct combinations of counts, weighted by number of patrons. This keeps the
    training set small regardless of how many patrons there are.
    """
    patrons = tables.patron.where("NOT deleted").selectExpr("id AS patronid")
    usage = with_patron_usage(patrons, tables, as_of).select(
        "patronid", *PATRON_COUNT_COLUMNS
    )
    usage = checkpoint_rows(usage).frame
    features = array_to_vector(array(*map(log1p, PATRON_COUNT_COLUMNS)))
    points = checkpoint_rows(
        usage.groupBy(PATRON_COUNT_COLUMNS).count().withColumn("features", features)
    )
    if points.rows < 2:
        return usage.withColumn("segment", lit(0))
    model = KMeans(k=num_segments, weightCol="count", seed=1, tol=0.01).fit(
        points.frame
    )
    sort_keys = [
        (center.sum(), index) for index, center in enumerate(model.clusterCenters())
    ]
    segment = lit([sorted(sort_keys).index(sort_key) for sort_key in sort_keys])[
        col("prediction")
    ]
    assignments = model.transform(points.frame).select(
        *PATRON_COUNT_COLUMNS, segment.alias("segment")
    )
    return lookup(usage, points.hinted(assignments), PATRON_COUNT_COLUMNS)
