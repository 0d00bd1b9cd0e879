"""Text batches as flat NumPy arrays, for vectorized processing inside a Spark task.

Spark passes each task Arrow batches of thousands of rows. These are split into chunks of a few
megabytes, so task memory depends on the longest text rather than on the batch or partition size.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from xxhash import xxh64_intdigest

from logwarden.llm.corpus import sanitize_text
from logwarden.workers import ship_library

CHUNK_BYTES = 2 << 20

_ROW_BYTES = 256
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# XXH64 primes, and the rounds that consume 8, 4 and 1 bytes of an input shorter than one stripe.
_P1 = 0x9E3779B185EBCA87
_P2 = 0xC2B2AE3D27D4EB4F
_P3 = 0x165667B19E3779F9
_P4, _P5 = 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5
_STRIPE_BYTES = 32
_XXH64_TAIL_ROUNDS = {
    8: lambda state, lane: _rotate_left(state ^ _rotate_left(lane * _P2, 31) * _P1, 27)
    * _P1
    + _P4,
    4: lambda state, lane: _rotate_left(state ^ lane * _P1, 23) * _P2 + _P3,
    1: lambda state, lane: _rotate_left(state ^ lane * _P5, 11) * _P1,
}


@dataclass(frozen=True)
class Words:
    """Byte ranges of words; text ``i`` contains the words ``offsets[i]:offsets[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @cached_property
    def row(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return offsets_to_row_indices(self.offsets)

    @cached_property
    def position(self) -> np.ndarray:
        """The zero-based position of each word within its text."""
        return np.arange(len(self)) - self.offsets[self.row]

    @cached_property
    def remaining(self) -> np.ndarray:
        """The number of words from each word to the end of its text, inclusive."""
        return self.offsets[1:][self.row] - np.arange(len(self))


@dataclass(frozen=True)
class Texts:
    """Byte strings in a contiguous buffer; string ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, strings: pa.Array) -> "Texts":
        """Create a view of an Arrow string or binary array, treating nulls as empty strings."""
        strings = strings.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = strings.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
        data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(data, offsets - offsets[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def to_arrow(self) -> pa.Array:
        """Return the texts as a zero-copy Arrow string array."""
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_string(), len(self), buffers)

    def words(self) -> Words:
        """Split each text into words on ASCII whitespace (space, tab, line and page breaks)."""
        in_word = np.zeros(len(self.data) + 2, bool)
        in_word[1:-1] = (self.data != 32) & ((self.data < 9) | (self.data > 13))
        same_word = in_word[:-1] & in_word[1:]
        same_word[self.offsets] = False
        starts = np.flatnonzero(in_word[1:] & ~same_word)
        ends = np.flatnonzero(in_word[:-1] & ~same_word)
        return Words(starts, ends, np.searchsorted(starts, self.offsets))

    def slices(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Extract byte ranges as Arrow strings. Ranges must be sorted and non-overlapping."""
        bounds = np.append(np.column_stack([starts, ends]), len(self.data))
        return (
            Texts(self.data, bounds).to_arrow().take(np.arange(0, 2 * len(starts), 2))
        )

    def hashes(self, starts: np.ndarray, ends: np.ndarray, seed: int = 0) -> np.ndarray:
        """Return the XXH64 hash of each byte range."""
        data = self.data.tobytes()
        digests = (
            xxh64_intdigest(data[a:b], seed) for a, b in zip(starts.data, ends.data)
        )
        return np.fromiter(digests, np.uint64, len(starts))

    def word_hashes(self, words: Words) -> np.ndarray:
        """Hash each word. Equivalent to :meth:`hashes`, but vectorizes short words for speed."""
        sizes = words.ends - words.starts
        cursors = words.starts.copy()
        remaining = sizes % _STRIPE_BYTES
        state = sizes.astype(np.uint64) + _P5
        padded = np.append(self.data, np.zeros(max(_XXH64_TAIL_ROUNDS), np.uint8))
        for width, round_fn in _XXH64_TAIL_ROUNDS.items():
            lanes = np.ndarray(len(self.data), f"<u{width}", padded, strides=1)
            for offset in range(0, remaining.max(initial=0) - width + 1, width):
                idx = np.flatnonzero(remaining >= offset + width)
                state[idx] = round_fn(
                    state[idx], lanes[cursors[idx] + offset].astype(np.uint64)
                )
            cursors += remaining & -width
            remaining &= width - 1
        state = (state ^ state >> 33) * _P2
        state = (state ^ state >> 29) * _P3
        state ^= state >> 32
        long_idx = np.flatnonzero(sizes >= _STRIPE_BYTES)
        state[long_idx] = self.hashes(words.starts[long_idx], words.ends[long_idx])
        return state


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert row sizes to start offsets, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the elements of each row, returning 0 for empty rows."""
    non_empty = np.diff(offsets) > 0
    sums = np.zeros(len(non_empty), np.result_type(values, np.int64))
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=sums.dtype)
    return sums


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def coverage_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of length ``size`` marking positions covered by any of the half-open ranges."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def window_hashes(items: np.ndarray, width: int, seed: int = 1) -> np.ndarray:
    """Return a 64-bit hash of every full sliding window of ``width`` items.

    Each step combines two window hashes to cover up to twice the width, so the cost is logarithmic
    in ``width``.
    """
    hashes = _mix_bits(items.astype(np.uint64) + np.uint64(seed))
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        hashes = _mix_bits(_mix_bits(hashes[:-step].copy()) + hashes[step:])
        current_width += step
    return hashes


def _rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
    return values << bits | values >> (64 - bits)


def _mix_bits(values: np.ndarray) -> np.ndarray:
    values *= _ODD_MULTIPLIER
    values ^= values >> np.uint64(29)
    return values


def chunk_ranges(sizes: pa.Array, target_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Group rows by byte size into slices of about ``target_bytes``, never splitting a row."""
    offsets = sizes_to_offsets(sizes.fill_null(0).to_numpy() + _ROW_BYTES)
    starts = np.flatnonzero(run_starts(offsets[:-1] // target_bytes)).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(sizes)]))


def iter_chunks(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split ``batches`` into chunks bounded by the byte size of one string column."""
    for batch in batches:
        for row_slice in chunk_ranges(pc.binary_length(batch[column])):
            yield batch[row_slice]


def map_batches(df: DataFrame, func: Callable, schema: str) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, making this library importable on the executors."""
    ship_library(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_texts(
    text: Column | str, func: Callable[[pa.Array], pa.Array], data_type: str
) -> Column:
    """Apply ``func`` as an Arrow UDF to chunks of whole texts, treating nulls as empty strings."""
    ship_library(SparkSession.active())

    def apply_in_chunks(strings: pa.Array) -> pa.Array:
        row_slices = chunk_ranges(pc.binary_length(strings))
        return pa.concat_arrays([func(strings[row_slice]) for row_slice in row_slices])

    return arrow_udf(apply_in_chunks, data_type)(sanitize_text(text))
