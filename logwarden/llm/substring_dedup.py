"""Remove long passages that also occur in an earlier document, using difference-cover anchors.

A difference cover is a set of residues modulo a period whose differences produce every residue.
Two identical windows, wherever they start, therefore both hit a cover position at some common
offset smaller than the period. The search has two stages:

1. *Anchors.* Hash a shorter window at the cover positions only (a fifth of all positions for
   50-word windows), and find the anchors that occur in more than one document.
2. *Extension.* Extend each shared anchor to the full windows around it, and find each window's
   earliest document by its 96-bit hash. Occurrences are never compared pairwise.

Both stages pre-aggregate within each chunk of a task and shuffle only the chunk's earliest document
under each hash, so even a passage shared by a third of the corpus does not create a hot key.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, lit, struct, when

from logwarden.llm.corpus import doc_id
from logwarden.llm.texts import (
    Texts,
    Words,
    iter_chunks,
    coverage_mask,
    map_batches,
    row_sums,
    run_starts,
    window_hashes,
)
from logwarden.scratch import materialize_compactly

WINDOW = 50

# Perfect difference sets, keyed by period.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
    73: (0, 1, 3, 7, 15, 31, 36, 54, 63),
}

_SPAN_SCHEMA = "start int, more int, settled boolean"


@dataclass(frozen=True)
class Anchoring:
    """A window length and the period of the difference cover used to select its anchors."""

    window: int
    period: int

    @classmethod
    def of(cls, window: int) -> "Anchoring":
        """Choose the sparsest cover whose anchors span at least a third of the window.

        The minimum length keeps incidental anchor matches rare.
        """
        if window < 1:
            raise ValueError(f"a window needs at least one word, not {window}")
        return cls(
            window, max(p for p in DIFFERENCE_COVERS if 3 * (window - p + 1) >= window)
        )

    @property
    def anchor(self) -> int:
        """Anchor length: the most words that fit in a window at every offset below the period."""
        return self.window - self.period + 1


def remove_duplicate_substrings(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Return ``doc_id, text, n_words, n_removed, removed`` per row, with the text deduplicated.

    Words are split on ASCII whitespace. A word and its trailing whitespace are removed if it is
    part of ``window`` consecutive words that also occur in a document with a smaller id. All other
    text is unchanged. ``removed`` lists the half-open ranges of removed word positions.

    A null text stays null and has no words. Rows with the same id are not deduplicated against each
    other, so duplicate rows get the same result. Rows with a null id are excluded from matching and
    keep their text.
    """
    return _remove_duplicate_spans(docs, window, lit(0)).drop("carried")


def deduplicate_texts(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Return ``docs`` with their texts deduplicated as in :func:`remove_duplicate_substrings`.

    Documents that lose every word are dropped. The ``n_chars`` column is updated if present.
    """
    other_columns = [name for name in docs.columns if name != "text"]
    deduplicated = _remove_duplicate_spans(
        docs, window, struct(*[_quote_identifier(name) for name in other_columns])
    )
    columns = {name: col("carried")[name] for name in other_columns} | {
        "text": col("text")
    }
    if "n_chars" in columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        columns["n_chars"] = when(col("n_removed") > 0, length).otherwise(
            columns["n_chars"]
        )
    retained = deduplicated.filter("n_removed = 0 OR n_removed < n_words")
    return retained.select(*[columns[name].alias(name) for name in docs.columns])


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _remove_duplicate_spans(
    docs: DataFrame, window: int, passthrough: Column
) -> DataFrame:
    text = col("text").cast("string")
    # The version hash distinguishes different texts that share an id.
    rows = docs.select(
        doc_id(),
        F.hash(text).alias("version"),
        text.alias("text"),
        passthrough.alias("carried"),
    )
    duplicates = _find_duplicate_windows(rows.drop("carried"), Anchoring.of(window))
    return map_batches(
        rows.join(duplicates, ["doc_id", "version"], "left"),
        partial(_remove_marked_windows, window),
        f"doc_id bigint, text string, n_words bigint, n_removed bigint, "
        f"removed array<struct<start: int, end: int>>, {rows.select('carried').schema.toDDL()}",
    )


def _find_duplicate_windows(rows: DataFrame, anchoring: Anchoring) -> DataFrame:
    """Return ``doc_id, version, marks``: the starts of windows also found in an earlier document.

    Each mark is a span of positions from ``start`` to ``start + more``. A span that was not already
    resolved within its chunk (``settled``) must still be compared with others that share its key.
    """
    rows = rows.filter("doc_id IS NOT NULL")
    is_resolved = col("settled")
    spans = collect_list(struct("start", "more")).alias("marks")

    anchors = map_batches(
        rows.drop("version"),
        partial(_hash_anchor_windows, anchoring),
        f"key bigint, doc_id bigint, {_SPAN_SCHEMA}",
    )
    by_key = Window.partitionBy("key")
    is_shared = F.min("doc_id").over(by_key) < F.max("doc_id").over(by_key)
    shared_anchors = anchors.withColumn("hit", is_resolved | is_shared).filter("hit")
    candidates = materialize_compactly(shared_anchors.groupBy("doc_id").agg(spans))

    windows = map_batches(
        rows.join(candidates, "doc_id"),
        partial(_hash_extension_windows, anchoring),
        f"key bigint, check bigint, doc_id bigint, version int, {_SPAN_SCHEMA}",
    )
    is_duplicate = col("doc_id") > F.min("doc_id").over(
        Window.partitionBy("key", "check")
    )
    duplicates = windows.withColumn("hit", is_resolved | is_duplicate).filter("hit")
    return materialize_compactly(duplicates.groupBy("doc_id", "version").agg(spans))


def _hash_anchor_windows(
    anchoring: Anchoring, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    in_cover = np.isin(np.arange(anchoring.period), DIFFERENCE_COVERS[anchoring.period])
    for chunk in iter_chunks(batches):
        words, word_hashes = _hash_words(chunk)
        starts = np.flatnonzero(
            in_cover[words.position % anchoring.period]
            & (words.remaining >= anchoring.anchor)
            & (words.counts >= anchoring.window)[words.row]
        )
        keys = {"key": window_hashes(word_hashes, anchoring.anchor)[starts]}
        doc_ids = chunk["doc_id"].to_numpy()[words.row[starts]]
        min_ids, max_ids = _min_max_id_by_key(keys, doc_ids)
        occurrences = _WindowOccurrences(
            chunk.select(["doc_id"]), words, starts, keys, reach=anchoring.period
        )
        yield occurrences.open_marks(doc_ids == min_ids)
        yield occurrences.settled_marks(min_ids < max_ids)


def _hash_extension_windows(
    anchoring: Anchoring, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        words, word_hashes = _hash_words(chunk)
        contains_anchor = _marked_word_mask(
            chunk["marks"], words, before=anchoring.period - 1, after=0
        )
        starts = np.flatnonzero(contains_anchor & (words.remaining >= anchoring.window))
        keys = {
            "key": window_hashes(word_hashes, anchoring.window, seed=1)[starts],
            "check": window_hashes(word_hashes, anchoring.window, seed=2)[starts]
            >> np.uint64(32),
        }
        doc_ids = chunk["doc_id"].to_numpy()[words.row[starts]]
        min_ids, _ = _min_max_id_by_key(keys, doc_ids)
        occurrences = _WindowOccurrences(
            chunk.select(["doc_id", "version"]), words, starts, keys, anchoring.window
        )
        yield occurrences.open_marks(doc_ids == min_ids)
        yield occurrences.settled_marks(doc_ids > min_ids)


def _remove_marked_windows(
    window: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        texts = Texts.of(chunk["text"])
        words = texts.words()
        is_removed = _marked_word_mask(
            chunk["marks"], words, before=0, after=window - 1
        )
        removed = np.flatnonzero(is_removed)
        is_start = _span_start_mask(words, removed, reach=1)
        first = removed[is_start]
        last = removed[np.roll(is_start, -1)]
        row = words.row[first]
        next_start = np.append(words.starts, len(texts.data))[last + 1]
        starts = words.starts[first]
        ends = np.minimum(next_start, texts.offsets[row + 1])
        span_offsets = np.searchsorted(row, np.arange(len(texts) + 1))
        bytes_removed_before = np.concatenate([[0], np.cumsum(ends - starts)])[
            span_offsets
        ]
        retained_slices = texts.slices(
            np.append(0, ends), np.append(starts, len(texts.data))
        )
        deduplicated = Texts(
            Texts.of(retained_slices).data, texts.offsets - bytes_removed_before
        ).to_arrow()
        ranges = [
            words.position[first].astype(np.int32),
            words.position[last].astype(np.int32) + 1,
        ]
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "text": pc.if_else(
                    chunk["text"].is_valid(), deduplicated.cast(pa.string()), None
                ),
                "n_words": words.counts,
                "n_removed": row_sums(last - first + 1, span_offsets),
                "removed": pa.ListArray.from_arrays(
                    span_offsets, pa.StructArray.from_arrays(ranges, ["start", "end"])
                ),
                "carried": chunk["carried"],
            }
        )


def _hash_words(chunk: pa.RecordBatch) -> tuple[Words, np.ndarray]:
    texts = Texts.of(chunk["text"])
    words = texts.words()
    return words, texts.hashes(words.starts, words.ends)


def _min_max_id_by_key(
    keys: dict[str, np.ndarray], ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For each occurrence, return the minimum and maximum id among those with the same keys."""
    order = np.argsort(keys["key"])
    is_first = np.logical_or.reduce([run_starts(key[order]) for key in keys.values()])
    group = np.empty(len(ids), np.int64)
    group[order] = np.cumsum(is_first) - 1
    starts, ids = np.flatnonzero(is_first), ids[order]
    return (
        np.minimum.reduceat(ids, starts)[group],
        np.maximum.reduceat(ids, starts)[group],
    )


@dataclass(frozen=True)
class _WindowOccurrences:
    """A chunk's hashed windows, with start word indices in ``at`` and document keys in ``owners``.

    Positions at most ``reach`` apart also cover every position between them, so they are merged
    into one span. This keeps the row count low for duplicates and for texts that repeat one phrase.
    """

    owners: pa.RecordBatch
    words: Words
    at: np.ndarray
    keys: dict[str, np.ndarray]
    reach: int

    def open_marks(self, mask: np.ndarray) -> pa.RecordBatch:
        """Return unresolved spans, keyed by window hash for comparison across chunks."""
        order = np.flatnonzero(mask)[np.argsort(self.keys["key"][mask], kind="stable")]
        indices = self.at[order]
        keys = [key[order] for key in self.keys.values()]
        is_start = _span_start_mask(self.words, indices, self.reach)
        return self._marks(
            indices,
            keys,
            np.logical_or.reduce([is_start, *map(run_starts, keys)]),
            False,
        )

    def settled_marks(self, mask: np.ndarray) -> pa.RecordBatch:
        """Return resolved spans, with synthetic keys to spread them evenly across partitions."""
        indices = self.at[mask]
        doc_ids = self.owners["doc_id"].to_numpy()[self.words.row[indices]]
        synthetic_key = window_hashes(np.column_stack([doc_ids, indices]).ravel(), 2)[
            ::2
        ]
        is_start = _span_start_mask(self.words, indices, self.reach)
        return self._marks(indices, [synthetic_key] * len(self.keys), is_start, True)

    def _marks(
        self,
        indices: np.ndarray,
        keys: list[np.ndarray],
        is_start: np.ndarray,
        is_resolved: bool,
    ) -> pa.RecordBatch:
        # Sort by text position so that adjacent rows are similar and compress well.
        order = np.argsort(indices[is_start])
        first = indices[is_start][order]
        last = indices[np.roll(is_start, -1)][order]
        return pa.record_batch(
            {
                name: key[is_start][order].view(np.int64)
                for name, key in zip(self.keys, keys)
            }
            | dict(
                zip(
                    self.owners.schema.names,
                    self.owners.take(self.words.row[first]).columns,
                )
            )
            | {
                "start": self.words.position[first].astype(np.int32),
                "more": (last - first).astype(np.int32),
                "settled": np.full(len(first), is_resolved),
            }
        )


def _span_start_mask(words: Words, indices: np.ndarray, reach: int) -> np.ndarray:
    """Flag the words that start a span: in a new text, or over ``reach`` past the previous one."""
    is_start = run_starts(words.row[indices])
    is_start[1:] |= np.diff(indices) > reach
    return is_start


def _marked_word_mask(
    spans: pa.ListArray, words: Words, before: int, after: int
) -> np.ndarray:
    """Flag the words covered by their text's spans, padded by ``before`` and ``after`` words."""
    row = pc.list_parent_indices(spans).to_numpy()
    flat_spans = spans.flatten()
    start = flat_spans.field("start").to_numpy()
    extent = flat_spans.field("more").to_numpy()
    base = words.offsets[row]
    count = words.counts[row]
    begins = np.clip(start - before, 0, count)
    ends = np.clip(start + extent + after + 1, 0, count)
    return coverage_mask(len(words), base + begins, base + ends)
