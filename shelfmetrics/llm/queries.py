"""Corpus queries that run the operators with production settings, given a Spark session and a table directory."""

import os
from collections.abc import Sequence
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, crc32, sha2

from shelfmetrics.llm.bpe import Codec, decode, encode
from shelfmetrics.llm.cross_polytope import near_duplicates
from shelfmetrics.llm.frames import stored
from shelfmetrics.llm.jaccard import JaccardJoin
from shelfmetrics.llm.language import LanguageModel
from shelfmetrics.llm.mixing import MixResult, Source, build_mix, word_count
from shelfmetrics.llm.neighbours import GraphIndex
from shelfmetrics.llm.packing import pack_documents
from shelfmetrics.llm.pitman_yor import PitmanYor
from shelfmetrics.llm.token_shards import read_token_shards, write_token_shards
from shelfmetrics.llm.tokens import Vocabulary
from shelfmetrics.operators.joins import join_null_safe, checkpoint_rows
from shelfmetrics.session import new_scratch_path

END_ID = 2
WINDOW = 4096
SOURCE_WEIGHTS = (5, 2, 1)


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(f"{folder}/{table}.parquet")


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], f"{name}.json")


def vocabulary(name: str, folder: str | None = None) -> Vocabulary:
    """Load the vocabulary at ``tokenizer_path(name, folder)`` with the standard end-of-text token id."""
    return Vocabulary.from_file(tokenizer_path(name, folder), END_ID)


def held_out(num_folds: int) -> Column:
    """Return a predicate for the one fold out of ``num_folds`` that is excluded from training."""
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds == 2


def train_language_model(documents: DataFrame) -> LanguageModel:
    """Fit the language identification dictionaries on the labels of a 75% training split."""
    return LanguageModel.fit(documents.where(~held_out(4)))


def build_source_mix(documents: DataFrame, size: Column) -> MixResult:
    """Build a 1.5-epoch mix, cycling through ``SOURCE_WEIGHTS`` by source and using each document at most twice."""

    def assign_weights(sources: Sequence[Source]) -> dict[Source, float]:
        return dict(zip(sources, cycle(SOURCE_WEIGHTS)))

    return build_mix(
        documents, array("source"), size, assign_weights, epochs=1.5, max_epochs=2
    )


def build_packed_pieces(documents: DataFrame) -> DataFrame:
    """Pack documents into windows that preserve the overall source proportions, and add a checksum per piece."""
    return pack_documents(documents, vocabulary("word_bpe_49k"), WINDOW).withColumn(
        "ids_crc32", crc32("ids")
    )


def token_shard_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write entropy-coded token shards, then read them back and return each document's offset and checksum."""
    shards_path = new_scratch_path(spark, "token-shards")
    write_token_shards(
        read(spark, folder, "documents"), shards_path, vocabulary("byte_bpe_50k")
    )
    return read_token_shards(spark, shards_path).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def packing_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of each document piece within the packed windows."""
    return build_packed_pieces(read(spark, folder, "documents")).select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's predicted language and whether it was held out from training."""
    documents = read(spark, folder, "documents")
    predictions = train_language_model(documents).identify(
        documents.select("doc_id", "text")
    )
    return predictions.select(
        "doc_id", held_out(4).alias("held_out"), "lang_pred", "score", "rejected"
    )


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate embeddings within each label, linked by a cosine similarity of at least 0.93."""
    return near_duplicates(read(spark, folder, "embeddings"), threshold=0.93)


def document_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents, linked by a Jaccard similarity of at least 0.75 over five-word shingles."""
    return JaccardJoin().groups(read(spark, folder, "documents"))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of each one whose id is divisible by 100."""
    embeddings = read(spark, folder, "embeddings")
    return GraphIndex.build(embeddings).search(
        embeddings.where("vec_id % 100 = 0"), count=10
    )


def mixture_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words the mix takes from each document, along with its source's size and target."""
    doc_sizes = checkpoint_rows(
        read(spark, folder, "documents").select(
            "doc_id", "source", word_count("text").alias("size")
        )
    ).frame
    mix = build_source_mix(doc_sizes, col("size"))
    return join_null_safe(mix.decisions, mix.quotas, ["source"]).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def document_perplexities(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document with a Pitman-Yor model trained on 6/7 of the corpus."""
    scores = PitmanYor().score(
        read(spark, folder, "documents"), in_training=~held_out(7)
    )
    return scores.withColumn("in_training", ~col("in_training")).withColumnRenamed(
        "in_training", "held_out"
    )


def bpe_round_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode each document, returning its token count and the SHA-256 of its ids and decoded text."""
    codec = Codec.from_file(tokenizer_path("word_bpe_49k"))
    decoded = decode(encode(read(spark, folder, "documents"), codec), codec)
    digests = sha2("ids", 256).alias("ids_sha256"), sha2("text", 256).alias(
        "decoded_sha256"
    )
    return stored(decoded.select("doc_id", "n_tokens", *digests))
