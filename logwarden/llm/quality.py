"""Model-based document quality scoring.

A single pass extracts a few language-independent features from each text. An additive model (see
``additive_model``) is fitted on a bounded sample of the labelled feature vectors, then scores all
documents using table lookups. Texts are read once and never shuffled.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, xxhash64

from logwarden.llm.additive_model import AdditiveModel, fit_additive_model
from logwarden.llm.corpus import doc_id
from logwarden.llm.texts import (
    Texts,
    map_batches,
    map_texts,
    row_sums,
    offsets_to_row_indices,
)
from logwarden.scratch import materialize, materialize_with_metrics

SAMPLE_ROWS = 100_000
DEFAULT_THRESHOLD = 0.3

# Each class yields one feature: the fraction of a text's bytes that belong to it.
BYTE_CLASSES = {
    "lower_case": range(ord("a"), ord("z") + 1),
    "upper_case": range(ord("A"), ord("Z") + 1),
    "non_ascii": range(128, 256),
    "digits": b"0123456789",
    "full_stops": b".",
    "pauses": b",;:",
    "exclamations": b"!?",
    "symbols": b"#$%&*+/<=>@[\\]^_`{|}~",
    "line_breaks": b"\n",
}

FEATURES = (
    *BYTE_CLASSES,
    "log_words",
    "log_lines",
    "word_length",
    "short_words",
    "distinct_words",
    "commonest_word",
    "doubled_words",
    "distinct_word_pairs",
    "distinct_lines",
)


def extract_features(docs_df: DataFrame) -> DataFrame:
    """Return ``doc_id, features`` per row, in ``FEATURES`` order. Null text is treated as empty."""
    return docs_df.select(
        doc_id(), map_texts("text", _compute_features, "array<float>").alias("features")
    )


def fit_quality_model(
    features_df: DataFrame, labels_df: DataFrame, sample_rows: int = SAMPLE_ROWS
) -> AdditiveModel:
    """Fit a quality model on at most ``sample_rows`` labelled documents, sampled by ID hash.

    ``labels_df`` has ``doc_id`` and ``quality`` columns. Labels other than 0 and 1 are ignored, and
    multiple labels for the same document are averaged.
    """
    labelled_df, metrics = materialize_with_metrics(
        labels_df.filter(col("quality").isin(0, 1))
        .groupBy(doc_id())
        .agg(avg("quality").alias("label"))
        .join(features_df, "doc_id"),
        size=count("*"),
    )
    # Pre-filter before sorting to keep the number of candidates per task small.
    normalized_hash = xxhash64("doc_id") / 2.0**64 + 0.5
    sample = (
        labelled_df.filter(normalized_hash * metrics["size"] <= 2 * sample_rows)
        .orderBy(xxhash64("doc_id"), "features")
        .limit(sample_rows)
        .toArrow()
    )
    return fit_additive_model(
        _to_feature_matrix(sample["features"]), sample["label"].to_numpy()
    )


def score_features(
    features_df: DataFrame, model: AdditiveModel, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Score feature vectors and return ``doc_id, score, predicted``.

    ``score`` is the probability of good quality; ``predicted`` is 1 if it is at least ``threshold``.
    """

    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            probs = model.chances(_to_feature_matrix(batch["features"]))
            yield pa.record_batch({"doc_id": batch["doc_id"], "score": probs})

    scored_df = map_batches(features_df, score_batches, "doc_id bigint, score double")
    return scored_df.withColumn("predicted", (col("score") >= threshold).cast("int"))


def score_quality(
    docs_df: DataFrame,
    labels_df: DataFrame,
    threshold: float = DEFAULT_THRESHOLD,
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Fit a model using ``labels_df`` and score every row of ``docs_df`` on its text alone.

    Identical texts get identical scores, including duplicate rows and rows with a null ID. If there
    are no valid labels, every score is 0.5.
    """
    features_df = materialize(extract_features(docs_df))
    return score_features(
        features_df, fit_quality_model(features_df, labels_df, sample_rows), threshold
    )


def _to_feature_matrix(features: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(features).to_numpy().reshape(-1, len(FEATURES))


def _compute_features(strings: pa.Array) -> pa.ListArray:
    texts = Texts.of(strings)
    features = _byte_features(texts) | _word_features(texts) | _line_features(strings)
    matrix = np.column_stack([features[name] for name in FEATURES]).astype(np.float32)
    return pa.ListArray.from_arrays(
        np.arange(len(texts) + 1) * len(FEATURES), matrix.ravel()
    )


def _byte_features(texts: Texts) -> dict[str, np.ndarray]:
    bin_idx = offsets_to_row_indices(texts.offsets) * 256 + texts.data
    counts = np.bincount(bin_idx, minlength=256 * len(texts)).reshape(-1, 256)
    sizes = np.maximum(np.diff(texts.offsets), 1)
    return {
        name: counts[:, list(byte_values)].sum(axis=1) / sizes
        for name, byte_values in BYTE_CLASSES.items()
    }


def _word_features(texts: Texts) -> dict[str, np.ndarray]:
    words = texts.words()
    lengths = words.ends - words.starts
    codes = _dictionary_encode(texts.slices(words.starts, words.ends))
    prev_codes = np.where(words.position > 0, np.roll(codes, 1), -1)
    distinct_counts, max_counts = _distinct_and_max_counts(words.row, codes, len(texts))
    bigram_codes = _dictionary_encode(pa.array(prev_codes << 32 | codes))
    totals = {
        "word_length": row_sums(lengths, words.offsets),
        "short_words": row_sums((lengths == 2) | (lengths == 3), words.offsets),
        "distinct_words": distinct_counts,
        "commonest_word": max_counts,
        "doubled_words": row_sums(codes == prev_codes, words.offsets),
        "distinct_word_pairs": _distinct_and_max_counts(
            words.row, bigram_codes, len(texts)
        )[0],
    }
    per_word = {
        name: total / np.maximum(words.counts, 1) for name, total in totals.items()
    }
    return per_word | {"log_words": np.log1p(words.counts)}


def _line_features(strings: pa.Array) -> dict[str, np.ndarray]:
    lines = pc.split_pattern(strings, "\n")
    is_non_empty = pc.not_equal(lines.flatten(), "")
    row_idx = pc.list_parent_indices(lines).filter(is_non_empty).to_numpy()
    line_counts = np.bincount(row_idx, minlength=len(strings))
    distinct_counts, _ = _distinct_and_max_counts(
        row_idx, _dictionary_encode(lines.flatten().filter(is_non_empty)), len(strings)
    )
    return {
        "log_lines": np.log1p(line_counts),
        "distinct_lines": distinct_counts / np.maximum(line_counts, 1),
    }


def _dictionary_encode(values: pa.Array) -> np.ndarray:
    return values.dictionary_encode().indices.to_numpy().astype(np.int64)


def _distinct_and_max_counts(
    row_idx: np.ndarray, codes: np.ndarray, num_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's number of distinct codes and the count of its most frequent code."""
    row_code_keys, counts = np.unique(row_idx << 32 | codes, return_counts=True)
    max_counts = np.zeros(num_rows, np.int64)
    np.maximum.at(max_counts, row_code_keys >> 32, counts)
    return np.bincount(row_code_keys >> 32, minlength=num_rows), max_counts
