"""Corpus table loading and the document column expressions shared by all operators."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    make_valid_utf8,
    xxhash64,
)

FOLDS = 5


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read a Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{table}.parquet")


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to a vocabulary file; the directory defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to BIGINT."""
    return col("doc_id").cast("bigint").alias("doc_id")


def sanitize_text(column: Column | str = "text") -> Column:
    """Convert a column to valid UTF-8, replacing null with an empty string."""
    text = col(column) if isinstance(column, str) else column
    return coalesce(make_valid_utf8(text.cast("string")), lit(""))


def row_key() -> Column:
    """Build a non-null join key that matches rows on ``doc_id`` and a hash of ``text``."""
    return concat_ws(":", "doc_id", F.hex(xxhash64(col("text").cast("string"))))


def held_out() -> Column:
    """Return whether a document is in the 20% holdout set; true for a null ``doc_id``."""
    return coalesce(crc32(col("doc_id").cast("string")) % FOLDS == 0, lit(True))
