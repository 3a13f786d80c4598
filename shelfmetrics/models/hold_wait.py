"""Predict the wait time of new holds."""

from datetime import datetime

from pyspark.ml import Pipeline
from pyspark.ml.feature import RFormula
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit

from shelfmetrics.functions.times import MICROS_PER_DAY, instant, micros_between
from shelfmetrics.operators.holdings import join_items_to_volumes
from shelfmetrics.operators.holds import with_bib_id
from shelfmetrics.operators.joins import lookup, checkpoint_rows
from shelfmetrics.sources.tables import SourceTables


def _build_hold_features(tables: SourceTables) -> DataFrame:
    """Return fulfilled holds with their wait time and the features available at request time."""
    fulfilled_holds = tables.hold_request.where("fulfillment_time >= request_time")
    enriched_holds = tables.tree.with_system(
        with_bib_id(tables, fulfilled_holds), "pickup_lib", how="left"
    )
    copy_counts = (
        join_items_to_volumes(tables).groupBy("bibid").agg(count("*").alias("copies"))
    )
    return (
        lookup(enriched_holds, copy_counts, "bibid", "left")
        .withColumn(
            "wait_days",
            micros_between("request_time", "fulfillment_time") / MICROS_PER_DAY,
        )
        .selectExpr(
            "id AS hold_id",
            "request_time",
            "fulfillment_time",
            "wait_days",
            "log1p(wait_days) AS log_wait",
            "concat_ws(' ', 'type', hold_type) AS kind",
            "concat_ws(' ', 'system', system_id) AS system",
            "log1p(zeroifnull(copies)) AS log_copies",
            "int(copies IS NULL) AS not_held",
        )
    )


def predict_hold_waits(tables: SourceTables, split: datetime) -> DataFrame:
    """Return the actual and predicted wait of fulfilled holds requested at or after ``split``.

    A ridge regression on the log wait time is trained on holds fulfilled before ``split``.
    Hold types and systems not seen in training get the average effect.
    """
    is_training = col("fulfillment_time") < instant(split)
    holds = checkpoint_rows(
        _build_hold_features(tables), training=count_if(is_training)
    )
    scoring_df = holds.frame.where(col("request_time") >= instant(split))
    if holds.measures["training"]:
        formula = RFormula(
            formula="log_wait ~ kind + system + log_copies + not_held",
            handleInvalid="keep",
        )
        model = Pipeline(stages=[formula, LinearRegression(regParam=0.01)]).fit(
            holds.frame.where(is_training)
        )
        scoring_df = model.transform(scoring_df)
    else:
        scoring_df = scoring_df.withColumn("prediction", lit(0.0))
    return scoring_df.selectExpr(
        "hold_id", "wait_days", "expm1(greatest(prediction, 0)) AS predicted_days"
    )
