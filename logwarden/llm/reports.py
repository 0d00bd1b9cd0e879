"""Reports that run the corpus operators on the full tables in a data directory.

Each report has one row per document or page. Large results, such as texts and token ids, are
summarized as counts and digests, so that two runs or two systems can be compared cheaply.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    length,
    lit,
    lower,
    lpad,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
)

from logwarden.llm import (
    chat,
    decontamination,
    fingerprints,
    html_text,
    language_id,
    quality,
    sentence_pieces,
    simhash,
    substring_dedup,
    token_files,
)
from logwarden.llm.corpus import (
    held_out,
    read_corpus,
    resolve_tokenizer_path,
    sanitize_text,
)
from logwarden.scratch import resolve_output_folder

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_TOKENIZER = "byte_bpe_50k.json"

# Matches any run of ASCII whitespace other than a single space.
_IRREGULAR_SPACING = r"[\x09-\x0D ]{2,}|[\x09-\x0D]"


def page_articles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the main text of each page and its length."""
    articles = html_text.extract_articles(read_corpus(spark, sf_dir, "pages"))
    return articles.withColumn("n_chars", length("text").cast("bigint"))


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's total and removed word counts and a digest of its deduplicated text."""
    deduplicated = substring_dedup.remove_duplicate_substrings(
        read_corpus(spark, sf_dir)
    )
    normalized_text = trim(regexp_replace(sanitize_text(), _IRREGULAR_SPACING, " "))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def sentence_piece_round_trips(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    model_path = resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir)
    return sentence_pieces.round_trip(read_corpus(spark, sf_dir), model_path).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the minimum id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(read_corpus(spark, sf_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the 20% held-out split."""
    docs = read_corpus(spark, sf_dir)
    model = language_id.fit_language_model(docs.filter(~held_out()))
    predictions = language_id.identify_languages(docs, model)
    return predictions.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score"
    )


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag whether each document contains a benchmark item."""
    docs = read_corpus(spark, sf_dir)
    benchmark = read_corpus(spark, sf_dir, "benchmark")
    return decontamination.flag_contaminated(docs, benchmark)


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the 20% held-out labels."""
    labels = read_corpus(spark, sf_dir, "labels").filter(~held_out())
    scores = quality.score_quality(read_corpus(spark, sf_dir), labels)
    return scores.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def stored_tokens(
    spark: SparkSession,
    sf_dir: str,
    output: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write token files, then read back each document's offset, token count and checksum."""
    output_dir = resolve_output_folder(spark, output)
    tokenizer_path = resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    token_files.write_token_files(
        read_corpus(spark, sf_dir), output_dir, tokenizer_path
    )
    return token_files.read_token_files(spark, output_dir, as_bytes=True).selectExpr(
        "doc_id", "start", "length(ids) DIV 4 AS n_tokens", "crc32(ids) AS ids_crc32"
    )


def version_likeness(versions: DataFrame) -> DataFrame:
    """Score the similarity of each ``text`` to its ``edited`` version and to the ``next`` text."""
    return fingerprints.compare_versions(versions, "text", ["edited", "next"]).select(
        "doc_id",
        length(sanitize_text()).cast("bigint").alias("n_chars"),
        sha2(sanitize_text("edited"), 256).alias("edited_sha256"),
        col("text_fingerprint").alias("fingerprint"),
        "edited_fingerprint",
        col("edited_changes.likeness").alias("near_edited"),
        col("next_changes.likeness").alias("near_next"),
    )


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Expand conversations into examples and return digests of their turns and trainable text."""
    reconstructed = chat.reconstruct_conversations(
        chat.expand_conversations(turns, keep_unanswered=True)
    )
    lines = transform(
        "turns", lambda turn: concat_ws("\n", turn["role"], turn["text"], lit(""))
    )
    return reconstructed.select(
        "conv_id",
        size("turns").cast("bigint").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length("trained").cast("bigint").alias("loss_chars"),
        sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
    )
