"""Language identification using prediction by partial matching (PPM).

Each language has a tree of byte contexts up to a fixed order, with counts of the bytes that follow
them. A byte is encoded in the longest known context. If it was never observed there, an escape is
encoded (method C) and the model backs off to the next shorter context, excluding the bytes ruled
out by the escape. The final fallback is a uniform distribution over unseen bytes. Counts are frozen
after training, so code lengths are exact and independent of other texts. The predicted language is
the one with the shortest code length.

Spark counts the training n-grams; the trees are built from those counts and broadcast.
"""

from collections.abc import Collection, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    lit,
    map_from_arrays,
    pmod,
    struct,
    xxhash64,
)

from logwarden.llm.corpus import doc_id, row_key, sanitize_text
from logwarden.llm.texts import Texts, iter_chunks, map_batches, map_texts, row_sums

UNDETERMINED = "und"
ORDER = 3
SAMPLE_DOCS = 10_000
MAX_LANGUAGES = 1000
MIN_SCORE = 0.5

# Start-of-text padding; this byte never occurs in UTF-8.
START_BYTE = 0xFF

_BITS_PER_BYTE = np.uint64(8)
_SAMPLING_BUCKETS = 1 << 40


@dataclass(frozen=True)
class _ContextLevel:
    """Context statistics for one order. Each n-gram (context + next byte) is a big-endian integer."""

    grams: np.ndarray
    gram_counts: np.ndarray
    contexts: np.ndarray
    totals: np.ndarray
    escapes: np.ndarray
    ruled_out: np.ndarray


class ContextTree:
    """N-gram counts for one language, stored level by level in sorted arrays.

    ``limit`` caps the number of highest-order n-grams by pruning the least frequent contexts, which
    then back off to shorter ones.
    """

    def __init__(
        self,
        ngrams: np.ndarray,
        counts: np.ndarray,
        order: int,
        limit: int | None = None,
    ):
        self._levels: list[_ContextLevel] = []
        for depth in range(order + 1):
            if depth == order and limit is not None:
                keep_mask = _top_contexts_mask(ngrams, counts, limit)
                ngrams = ngrams[keep_mask]
                counts = counts[keep_mask]
            level_ngrams, ngram_idx = np.unique(
                _last_bytes(ngrams, depth + 1), return_inverse=True
            )
            level_counts = np.bincount(ngram_idx, counts)
            contexts, context_idx, escapes = np.unique(
                level_ngrams >> _BITS_PER_BYTE, return_inverse=True, return_counts=True
            )
            parent_counts = np.ones(len(level_ngrams))
            if depth:
                parent = self._levels[-1]
                parent_counts = parent.gram_counts[
                    parent.grams.searchsorted(_last_bytes(level_ngrams, depth))
                ]
            totals = np.bincount(context_idx, level_counts)
            excluded_counts = np.bincount(context_idx, parent_counts)
            self._levels.append(
                _ContextLevel(
                    level_ngrams,
                    level_counts,
                    contexts,
                    totals,
                    escapes,
                    excluded_counts,
                )
            )

    def code_lengths(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte, given its context."""
        probs = np.ones(len(ngrams))
        excluded_counts = np.zeros(len(ngrams))
        pending_idx = np.arange(len(ngrams))
        for depth, level in reversed(list(enumerate(self._levels))):
            suffixes = _last_bytes(ngrams[pending_idx], depth + 1)
            context_idx, has_context = _sorted_lookup(
                level.contexts, suffixes >> _BITS_PER_BYTE
            )
            context_idx = context_idx[has_context]
            matched_idx = pending_idx[has_context]
            ngram_idx, is_seen = _sorted_lookup(level.grams, suffixes[has_context])
            weight = np.where(
                is_seen, level.gram_counts[ngram_idx], level.escapes[context_idx]
            )
            total_weight = (
                level.totals[context_idx]
                + level.escapes[context_idx]
                - excluded_counts[matched_idx]
            )
            probs[matched_idx] *= weight / total_weight
            excluded_counts[matched_idx] = level.ruled_out[context_idx]
            pending_idx = np.concatenate(
                [pending_idx[~has_context], matched_idx[~is_seen]]
            )
        probs[pending_idx] /= 256 - excluded_counts[pending_idx]
        return -np.log2(probs)


@dataclass(frozen=True)
class LanguageModel:
    """A PPM classifier with one context tree per language, stored in tie-breaking order."""

    trees: dict[str, ContextTree]
    order: int

    def code_lengths(self, strings: pa.Array) -> np.ndarray:
        """Return total code lengths in bits, with one row per language and one column per text."""
        texts = Texts.of(strings)
        ngrams = pa.array(_extract_ngrams(texts, self.order)).dictionary_encode()
        distinct_ngrams = ngrams.dictionary.to_numpy()
        ngram_idx = ngrams.indices.to_numpy()
        sorted_ngrams, inverse_idx = np.unique(distinct_ngrams, return_inverse=True)
        lengths = np.empty((len(self.trees), len(texts)))
        for lang_idx, tree in enumerate(self.trees.values()):
            lengths[lang_idx] = row_sums(
                tree.code_lengths(sorted_ngrams)[inverse_idx].take(ngram_idx),
                texts.offsets,
            )
        return lengths

    def predict(self, strings: pa.Array) -> pa.StructArray:
        """Return a ``lang_pred, score`` struct for each text."""
        labels = np.array([*self.trees, UNDETERMINED], object)
        best_idx = np.full(len(strings), -1)
        scores = np.zeros(len(strings))
        if self.trees:
            lengths = self.code_lengths(strings)
            lengths_with_baseline = np.vstack(
                [lengths, 8.0 * pc.binary_length(strings).to_numpy()]
            )
            odds = np.exp2(lengths_with_baseline.min(axis=0) - lengths_with_baseline)
            has_letter = pc.match_substring_regex(strings, r"\pL").to_numpy(
                zero_copy_only=False
            )
            best_idx = np.where(has_letter, lengths.argmin(axis=0), -1)
            scores = np.where(has_letter, odds[:-1].max(axis=0) / odds.sum(axis=0), 0.0)
        fields = [pa.array(labels[best_idx], pa.string()), pa.array(scores)]
        return pa.StructArray.from_arrays(fields, ["lang_pred", "score"])


def fit_language_model(
    labelled_df: DataFrame,
    order: int = ORDER,
    sample_docs: int = SAMPLE_DOCS,
    max_grams: int | None = None,
) -> LanguageModel:
    """Fit a language model on documents that have both ``text`` and ``lang``.

    Languages with more than ``sample_docs`` rows are downsampled by hash to about that many whole
    documents. All their n-grams are kept unless ``max_grams`` is set, in which case that budget of
    highest-order n-grams is split evenly across languages. Retained contexts keep exact counts.
    """
    if not 0 <= order <= 6:
        raise ValueError(f"the order must be from 0 to 6, not {order}")
    train_df = labelled_df.filter("lang IS NOT NULL").select(
        col("lang").cast("string"),
        sanitize_text().alias("text"),
        pmod(xxhash64(row_key()), lit(_SAMPLING_BUCKETS)).alias("draw"),
    )
    doc_counts = (
        train_df.groupBy("lang")
        .count()
        .orderBy("lang")
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")
    if not doc_counts:
        return LanguageModel({}, order)
    sampling_thresholds = map_from_arrays(
        lit([lang for lang, _ in doc_counts]),
        lit(
            [
                float(_SAMPLING_BUCKETS * sample_docs / num_docs)
                for _, num_docs in doc_counts
            ]
        ),
    )
    sample_df = train_df.filter(col("draw") < sampling_thresholds[col("lang")])
    ngram_counts = (
        map_batches(
            sample_df,
            partial(_count_ngrams, order),
            "lang string, gram bigint, n bigint",
        )
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
        .groupBy("lang")
        .agg(collect_list(struct("gram", "n")).alias("counts"))
        .toArrow()
        .sort_by("lang")
    )
    trees = {}
    limit = None if max_grams is None else max_grams // len(doc_counts)
    for lang, pairs in zip(ngram_counts["lang"].to_pylist(), ngram_counts["counts"]):
        ngrams, counts = (field.to_numpy() for field in pairs.values.flatten())
        trees[lang] = ContextTree(ngrams.astype(np.uint64), counts, order, limit)
    return LanguageModel(trees, order)


def predict_language(text: Column | str, model: LanguageModel) -> Column:
    """Predict the language of a whole text as a ``lang_pred, score`` struct column.

    ``score`` is the probability of the predicted language among all trained languages and an
    "unknown" baseline of eight bits per byte, so it is near 0 for an unseen script. Ties are broken
    by language name. Returns ``und`` with score 0 if the text is null or has no letters, or if the
    model is empty.
    """
    broadcast_model = SparkSession.active().sparkContext.broadcast(model)
    data_type = "struct<lang_pred: string, score: double>"
    return map_texts(
        text, lambda strings: broadcast_model.value.predict(strings), data_type
    )


def identify_languages(docs_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id, lang_pred, score`` from :func:`predict_language` for every row, regardless of ID."""
    predictions_df = docs_df.select(
        doc_id(), predict_language("text", model).alias("guess")
    )
    return predictions_df.select("doc_id", "guess.*")


def filter_by_language(
    docs_df: DataFrame,
    model: LanguageModel,
    wanted: Collection[str] | None = None,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Keep rows whose predicted language is in ``wanted`` and scores at least ``min_score``.

    ``wanted`` defaults to all trained languages. With that default, an empty model only filters out
    texts that have no letters.
    """
    if not model.trees and wanted is None:
        return docs_df.filter(sanitize_text().rlike(r"\p{L}"))
    allowed_langs = [lang for lang in model.trees if wanted is None or lang in wanted]
    prediction = predict_language("text", model)
    return docs_df.filter(
        prediction["lang_pred"].isin(allowed_langs) & (prediction["score"] >= min_score)
    )


def _count_ngrams(
    order: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        for lang in chunk["lang"].unique():
            texts = Texts.of(chunk["text"].filter(pc.equal(chunk["lang"], lang)))
            ngrams, counts = np.unique(
                _extract_ngrams(texts, order), return_counts=True
            )
            yield pa.record_batch(
                {
                    "lang": pa.repeat(lang, len(ngrams)),
                    "gram": ngrams.view(np.int64),
                    "n": counts,
                }
            )


def _extract_ngrams(texts: Texts, order: int) -> np.ndarray:
    """Pack each byte and the preceding ``order`` bytes of its text into an integer n-gram."""
    ngrams = texts.data.astype(np.uint64)
    shifted = texts.data
    text_starts = texts.offsets[texts.offsets < len(texts.data)]
    for lag in range(1, order + 1):
        shifted = np.roll(shifted, 1)
        shifted[text_starts] = START_BYTE
        ngrams |= np.left_shift(shifted, 8 * lag, dtype=np.uint64)
    return ngrams


def _top_contexts_mask(
    ngrams: np.ndarray, counts: np.ndarray, limit: int
) -> np.ndarray:
    """Return a mask selecting up to ``limit`` n-grams from the most frequent contexts.

    Contexts are kept or dropped whole. The most frequent is always kept, even if it exceeds ``limit``.
    """
    _, context_idx, context_sizes = np.unique(
        ngrams >> _BITS_PER_BYTE, return_inverse=True, return_counts=True
    )
    ranked_contexts = np.argsort(-np.bincount(context_idx, counts), kind="stable")
    cutoff = np.cumsum(context_sizes[ranked_contexts]).searchsorted(limit, "right")
    return np.isin(context_idx, ranked_contexts[: max(cutoff, 1)])


def _last_bytes(ngrams: np.ndarray, num_bytes: int) -> np.ndarray:
    return ngrams & np.uint64(256**num_bytes - 1)


def _sorted_lookup(
    sorted_keys: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    indices = np.minimum(sorted_keys.searchsorted(values), len(sorted_keys) - 1)
    return indices, sorted_keys[indices] == values
