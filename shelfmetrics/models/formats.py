"""Predict a title's format from the text of its catalog record."""

from datetime import datetime

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    concat_ws,
    lit,
    lower,
    regexp_extract_all,
    when,
)

from shelfmetrics.functions.times import instant
from shelfmetrics.operators.catalog import known_format
from shelfmetrics.operators.joins import checkpoint_rows, repartition_if_few_files
from shelfmetrics.operators.labels import UNKNOWN_LABEL
from shelfmetrics.sources.tables import SourceTables

# Size of the hashed feature space. Every token is hashed; there is no minimum frequency.
NUM_FEATURES = 2**15

# Matches words and MARC field tags. Tokenizing the raw text tolerates malformed XML.
_TOKEN_PATTERN = r"""(?<=tag=["'])\d+|\p{L}+"""


def predict_missing_formats(tables: SourceTables, split: datetime) -> DataFrame:
    """Predict a format for each record that has none, or that was not last edited before ``split``.

    A multinomial logistic regression is trained on the remaining records. A prediction that differs
    from a record's ``known_format`` suggests a cataloging error.
    """
    text = lower(concat_ws(" ", "marc", "title", "author"))
    records = checkpoint_rows(
        repartition_if_few_files(tables.bib_record, "id").select(
            col("id").alias("bibid"),
            known_format().alias("known_format"),
            when(col("edit_date") < instant(split), known_format()).alias("example_of"),
            array_distinct(regexp_extract_all(text, lit(_TOKEN_PATTERN), 0)).alias(
                "tokens"
            ),
        ),
        first=F.min("example_of"),
        last=F.max("example_of"),
    )
    training_df = records.frame.dropna(subset="example_of")
    scoring_df = records.frame.where("example_of IS NULL")
    if records.measures["first"] == records.measures["last"]:
        only_format = coalesce(lit(records.measures["first"]), lit(UNKNOWN_LABEL))
        return scoring_df.select(
            "bibid", "known_format", only_format.alias("predicted_format")
        )
    stages = [
        # The extra label added by "keep" makes the model multinomial even for two formats. In Spark 4.1 a
        # binary model cannot be sent to the executors of a session that has observed a DataFrame.
        StringIndexer(inputCol="example_of", outputCol="label", handleInvalid="keep"),
        HashingTF(
            inputCol="tokens",
            outputCol="features",
            numFeatures=NUM_FEATURES,
            binary=True,
        ),
        LogisticRegression(regParam=0.002, standardization=False, maxIter=25, tol=1e-4),
    ]
    indexer, hashing_tf, classifier = Pipeline(stages=stages).fit(training_df).stages
    predicted_format = lit(indexer.labels)[col("prediction").cast("int")].alias(
        "predicted_format"
    )
    return classifier.transform(hashing_tf.transform(scoring_df)).select(
        "bibid", "known_format", predicted_format
    )
