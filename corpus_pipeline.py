"""Pipeline from raw documents to packed training windows: language filtering, fuzzy deduplication, mixing and packing.

Every stage processes texts of any length without truncation, returns an empty table for empty input, and tolerates
extra columns with any name. All stages except the last pass extra columns through unchanged.
"""

from pyspark.sql import DataFrame, SparkSession

from shelfmetrics.llm.frames import stored
from shelfmetrics.llm.jaccard import JaccardJoin
from shelfmetrics.llm.mixing import word_count
from shelfmetrics.llm.packing import assemble_sequences
from shelfmetrics.llm.queries import (
    train_language_model,
    build_packed_pieces,
    read,
    build_source_mix,
)


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language cannot be identified, such as null and empty texts. Other rows are unchanged."""
    return train_language_model(docs).accepted(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the smallest id in each cluster. Texts without words are all kept."""
    return JaccardJoin().deduplicate(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times so that every source, including null, meets its target word share."""
    return build_source_mix(docs, word_count("text")).rows()


def pack_windows(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split every row, including repeats, into pieces with their token ids, so each window reflects the source mix."""
    return build_packed_pieces(docs)


STAGES = [
    ("language", keep_identified),
    ("near_duplicates", keep_one_of_each_group),
    ("mixing", mix_sources),
    ("packing", pack_windows),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet for the next stage."""
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs


def write_training_sequences(spark: SparkSession, sf_dir: str, path: str) -> DataFrame:
    """Run the pipeline and write the training data to a new table at ``path``, one row of padded token ids per window.

    Returns the written table, with the schema of ``assemble_sequences``. An empty corpus produces an empty table.
    """
    return stored(assemble_sequences(run(spark, sf_dir)), path)
