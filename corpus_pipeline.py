"""Five-stage pipeline that converts raw documents into token IDs for training.

Each stage takes a Spark session, the previous stage's output, and the data directory. All stages
except the last preserve the input schema, including any extra columns. Empty input produces empty
output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from logwarden.llm import (
    decontamination,
    language_id,
    sentence_pieces,
    simhash,
    substring_dedup,
)
from logwarden.llm.corpus import read_corpus, resolve_tokenizer_path
from logwarden.llm.reports import PIECE_MODEL
from logwarden.scratch import materialize_compactly


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no language in the corpus.

    The model is trained on rows with a ``lang`` label; every row is then classified by its text.
    """
    return language_id.filter_by_language(docs, language_id.fit_language_model(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near, exact and repeated-row duplicates, keeping the lowest ``doc_id`` per group."""
    return simhash.remove_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50+ words seen in an earlier document; drop documents this empties."""
    return substring_dedup.deduplicate_texts(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table in ``sf_dir``."""
    return decontamination.remove_contaminated(
        docs, read_corpus(spark, sf_dir, "benchmark")
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row into ``doc_id, ids, round_trips, n_tokens``; null text has no token IDs.

    ``round_trips`` indicates whether the IDs decode back to the original text.
    """
    encoded = sentence_pieces.round_trip(
        docs, resolve_tokenizer_path(PIECE_MODEL)
    ).drop("decoded")
    return encoded.withColumn("n_tokens", size("ids").cast("bigint"))


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("sentencepiece_encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each as Parquet in the shared directory."""
    docs = read_corpus(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize_compactly(stage(spark, docs, sf_dir))
    return docs
