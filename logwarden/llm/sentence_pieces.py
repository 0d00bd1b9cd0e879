"""SentencePiece encoding and decoding for BPE models, using dynamic programming over prefixes.

A sequence of pieces is the encoding of its text if and only if every adjacent pair is *compatible*:
running BPE on their concatenation yields the same two pieces. The encoding of each prefix therefore
has exactly one possible last piece. An Aho-Corasick automaton finds the pieces ending at each
position, the one compatible with the preceding piece is stored in a table, and the token ids are
recovered by backtracking through it. The running time is linear in the text length.

The sentencepiece library is only used to load and validate the model. Encoding needs no shuffle and
produces one output row per input row, including duplicate rows and rows with a null id.
"""

import math
from collections.abc import Iterable, Iterator
from functools import cache, lru_cache, partial
from itertools import groupby, pairwise
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from logwarden.llm.corpus import doc_id, sanitize_text
from logwarden.llm.segments import SegmentEncoder
from logwarden.llm.texts import Texts, chunk_ranges, iter_chunks, map_batches

SPACE_MARKER = "▁"

_PAIR_CACHE_SIZE = 1 << 16

# Used to detect unsupported models: those that normalize text or do not use BPE.
_PROBE_TEXT = (
    "  Ａ ﬁne  Unbelievableness,\tantidisestablishmentarian 2024\u00a0\U0001f9ea "
)

# Each invalid UTF-8 byte decodes to one replacement character.
_INVALID_BYTE_REPLACEMENTS = dict.fromkeys(range(0xDC80, 0xDD00), "\ufffd")


def encode(docs: DataFrame, model_path: str) -> DataFrame:
    """Return ``doc_id, ids`` for each full text, without BOS/EOS ids. Null text yields no ids."""
    return _encode(docs, model_path, also_decode=False)


def round_trip(docs: DataFrame, model_path: str) -> DataFrame:
    """Like :func:`encode`, but also return the ``decoded`` text and a ``round_trips`` flag.

    A text round-trips unless it contains the model's space marker character.
    """
    return _encode(docs, model_path, also_decode=True)


def decode(encoded: DataFrame, model_path: str) -> DataFrame:
    """Decode ``doc_id, ids`` rows into ``doc_id, text``.

    Null ``ids`` yield an empty string. A null or out-of-vocabulary id decodes as the unknown token.
    """
    model_bytes = _read_model(model_path)

    def decode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in chunk_ranges(
                pc.multiply(pc.list_value_length(batch["ids"]), 4)
            ):
                texts = _load(model_bytes).decode(batch["ids"][rows])
                yield pa.record_batch({"doc_id": batch["doc_id"][rows], "text": texts})

    rows = encoded.select(doc_id(), col("ids").cast("array<int>"))
    return map_batches(rows, decode_batches, "doc_id bigint, text string")


class SentencePieceModel:
    """A BPE model with byte fallback and no text normalization."""

    def __init__(self, serialized: bytes):
        model = SentencePieceProcessor(model_proto=serialized)
        self._ids: dict[str, int] = {}
        self._ranks: dict[str, float] = {}
        self._byte_ids: dict[int, int] = {}
        self._unknown = model.unk_id()
        self._is_byte = np.zeros(len(model), bool)
        surfaces = []
        for token_id in range(len(model)):
            piece = model.id_to_piece(token_id).replace(SPACE_MARKER, " ")
            if model.is_byte(token_id):
                byte = int(piece.strip("<>"), 16)
                self._byte_ids[byte], self._is_byte[token_id] = token_id, True
                surfaces.append(bytes([byte]))
            elif model.is_control(token_id) or model.is_unknown(token_id):
                surfaces.append(model.decode([token_id]).encode())
            else:
                self._ids[piece], self._ranks[piece] = token_id, -model.get_score(
                    token_id
                )
                surfaces.append(piece.encode())
        self._surfaces = pa.array(surfaces, pa.large_binary())
        self._is_silent = np.array([not surface for surface in surfaces])

        self._automaton = ahocorasick.Automaton()
        self._can_cut = np.ones((256, 256), bool)
        self._can_cut[:, 0x80:0xC0] = False
        for piece in self._ids:
            if len(piece) > 1:
                self._automaton.add_word(piece, piece)
                for pair in pairwise(piece.encode()):
                    self._can_cut[pair] = False
        self._automaton.make_automaton()

        self._history = cache(self._merge_history)
        self._compatible = lru_cache(_PAIR_CACHE_SIZE)(self._stay_apart)
        self._segments = SegmentEncoder(partial(map, self.encode_segment))
        has_fallback = len(self._byte_ids) == 256
        if not has_fallback or self.encode(pa.array([_PROBE_TEXT]))[
            0
        ].as_py() != model.encode(_PROBE_TEXT):
            raise ValueError(
                "expected a BPE model with byte fallback and without normalization"
            )

    def encode(self, strings: pa.Array) -> pa.ListArray:
        """Return each text's token ids, splitting at character boundaries that no piece spans."""
        with_spaces = pc.replace_substring(strings, SPACE_MARKER, " ")
        prefixed = pc.binary_replace_slice(with_spaces, 0, 0, " ")
        texts = Texts.of(pc.if_else(pc.equal(with_spaces, ""), with_spaces, prefixed))
        byte_pairs = texts.data[:-1].astype(np.uint16) << 8 | texts.data[1:]
        return self._segments.encode(texts, self._can_cut.ravel()[byte_pairs])

    def encode_segment(self, segment: str) -> list[int]:
        """Return the token ids of a single segment, without preprocessing it."""
        # The last piece of a prefix defaults to its last character if no longer piece fits.
        last_piece, resolved_end = ["", *segment], -1
        for end, piece in self._automaton.iter(segment):
            if end != resolved_end and self._compatible(
                last_piece[end + 1 - len(piece)], piece
            ):
                last_piece[end + 1], resolved_end = piece, end
        ids, length = [], len(segment)
        while length:
            piece = last_piece[length]
            if piece in self._ids:
                ids.append(self._ids[piece])
            else:
                ids.extend(self._byte_ids[byte] for byte in reversed(piece.encode()))
            length -= len(piece)
        return ids[::-1]

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token ids into text."""
        sizes = pc.list_value_length(id_lists).fill_null(0).to_numpy()
        ids = id_lists.flatten().fill_null(self._unknown).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self._surfaces)), ids, self._unknown)
        surfaces = Texts.of(self._surfaces.take(ids))
        texts = []
        for start, end in pairwise([0, *np.cumsum(sizes).tolist()]):
            data = surfaces.data[
                surfaces.offsets[start] : surfaces.offsets[end]
            ].tobytes()
            texts.append(self._text(ids[start:end], data))
        return pa.array(texts, pa.string())

    def _text(self, ids: np.ndarray, data: bytes) -> str:
        parts = [data]
        content_ids = ids[~self._is_silent[ids]]
        if len(content_ids) < len(ids):
            # Bytes separated by a control token must not combine into one character.
            runs = groupby(ids.tolist(), self._is_silent.__getitem__)
            parts = [
                b"".join(self._surfaces.take(list(run)).to_pylist()) for _, run in runs
            ]
        text = "".join(map(_decode_utf8, parts))
        starts_with_piece = (
            len(content_ids)
            and content_ids[0] != self._unknown
            and not self._is_byte[content_ids[0]]
        )
        return text.removeprefix(" ") if starts_with_piece else text

    def _merge_history(self, piece: str) -> tuple[tuple[float, int, int], ...]:
        """Return the merge states that build a piece, or an empty tuple if BPE cannot produce it.

        Each state holds the rank of the next merge and the lengths of the first and last parts.
        """
        parts, states = list(piece), []
        while len(parts) > 1:
            ranks = [
                self._ranks.get(left + right, math.inf)
                for left, right in pairwise(parts)
            ]
            rank = min(ranks)
            if rank == math.inf:
                return ()
            states.append((rank, len(parts[0]), len(parts[-1])))
            index = ranks.index(rank)
            parts[index : index + 2] = [parts[index] + parts[index + 1]]
        return (*states, (math.inf, len(piece), len(piece)))

    def _stay_apart(self, left: str, right: str) -> bool:
        """Check that no merge crosses the boundary between two adjacent pieces.

        Replays the merges of both pieces in rank order, leftmost first on ties.
        """
        right_states = self._history(right)
        if not right_states or left not in self._ids:
            return bool(right_states)
        left_states, i, j = self._history(left), 0, 0
        while True:
            (left_rank, _, tail_len), (right_rank, head_len, _) = (
                left_states[i],
                right_states[j],
            )
            boundary_rank = self._ranks.get(
                left[-tail_len:] + right[:head_len], math.inf
            )
            if boundary_rank < left_rank and boundary_rank <= right_rank:
                return False
            if left_rank == right_rank == math.inf:
                return True
            if left_rank <= right_rank:
                i += 1
            else:
                j += 1


def _encode(docs: DataFrame, model_path: str, also_decode: bool) -> DataFrame:
    model_bytes = _read_model(model_path)

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            columns = {
                "doc_id": chunk["doc_id"],
                "ids": _load(model_bytes).encode(chunk["text"]),
            }
            if also_decode:
                columns["decoded"] = _load(model_bytes).decode(columns["ids"])
                columns["round_trips"] = pc.equal(columns["decoded"], chunk["text"])
            yield pa.record_batch(columns)

    schema = "doc_id bigint, ids array<int>"
    if also_decode:
        schema += ", decoded string, round_trips boolean"
    return map_batches(
        docs.select(doc_id(), sanitize_text().alias("text")), encode_batches, schema
    )


def _read_model(path: str) -> bytes:
    """Read the model bytes to ship with each task, failing fast if the model is unsupported."""
    serialized = Path(path).read_bytes()
    _load(serialized)
    return serialized


@lru_cache(maxsize=1)
def _load(serialized: bytes) -> SentencePieceModel:
    return SentencePieceModel(serialized)


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return data.decode(errors="surrogateescape").translate(
            _INVALID_BYTE_REPLACEMENTS
        )
