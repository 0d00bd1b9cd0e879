"""Cached tokenization that avoids re-encoding repeated text segments.

A tokenizer never merges across certain boundaries, so a text can be split there and its segments
encoded independently with the same result. Segments are mostly words, so most are cache hits.
"""

from array import array
from collections.abc import Callable, Iterable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from logwarden.llm.texts import Texts

MAX_CACHE_BYTES = 64 << 20

_CACHE_ENTRY_BYTES = 130


class SegmentEncoder:
    """Encodes texts segment by segment, caching up to about ``memory_bytes`` of results."""

    def __init__(
        self,
        encode_segments: Callable[[list[str]], Iterable[Sequence[int]]],
        memory_bytes: int = MAX_CACHE_BYTES,
    ):
        self._encode_segments = encode_segments
        self._memory_bytes = memory_bytes
        self._known: dict[str, bytes] = {}
        self._used_bytes = 0

    def encode(self, texts: Texts, split_mask: np.ndarray) -> pa.ListArray:
        """Return each text's token ids. ``split_mask[i]`` allows a split after byte ``i``."""
        is_boundary = np.zeros(len(texts.data) + 1, bool)
        is_boundary[1 : len(split_mask) + 1] = split_mask
        is_boundary[texts.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = Texts(texts.data, boundaries).to_arrow().dictionary_encode()
        distinct = segments.dictionary.to_numpy(zero_copy_only=False).tolist()
        packed = Texts.of(self._packed_ids(distinct).take(segments.indices))
        ids = packed.data.view(np.int32)
        offsets = (
            packed.offsets[np.searchsorted(boundaries, texts.offsets)] // ids.itemsize
        )
        return pa.ListArray.from_arrays(offsets, ids)

    def _packed_ids(self, segments: list[str]) -> pa.Array:
        cached = pa.array(list(map(self._known.get, segments)), pa.large_binary())
        is_miss = cached.is_null()
        misses = [segments[i] for i in pc.indices_nonzero(is_miss).to_numpy().tolist()]
        encoded = [array("i", ids).tobytes() for ids in self._encode_segments(misses)]
        self._known.update(zip(misses, encoded, strict=True))
        self._used_bytes += (
            _CACHE_ENTRY_BYTES * len(misses)
            + sum(map(len, misses))
            + sum(map(len, encoded))
        )
        if self._used_bytes > self._memory_bytes:
            self._forget_newest()
        return pc.replace_with_mask(
            cached, is_miss, pa.array(encoded, pa.large_binary())
        )

    def _forget_newest(self) -> None:
        """Evict the newest entries until a third of the cache capacity is free.

        Common words are cached early, so the newest entries tend to be the rarest.
        """
        while 3 * self._used_bytes > 2 * self._memory_bytes:
            segment, ids = self._known.popitem()
            self._used_bytes -= _CACHE_ENTRY_BYTES + len(segment) + len(ids)
