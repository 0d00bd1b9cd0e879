"""Read and write token ids as fixed-length sequences in Arrow stream files.

Documents are tokenized in id order, terminated with an EOS token, and packed contiguously into
sequences. Each file is an Arrow IPC stream with these columns:

* ``input_ids``       a fixed-size list of unsigned ids, 16 bits wide if the vocabulary allows
* ``attention_mask``  a fixed-size list of booleans, false for the padding at the end of a file
* ``doc_ids``         the documents that end in this sequence
* ``doc_ends``        the position after the EOS token of each of those documents

Files are uncompressed, so a trainer can memory-map them for zero-copy random access.

Each task streams one range of document ids to a uniquely named file. Only files listed in the
manifest committed by Spark are read, so orphaned output from failed or retried tasks is ignored.
"""

import uuid
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, pairwise
from pathlib import Path
from string import ascii_letters, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64, zeroifnull
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from logwarden import files, settings
from logwarden.addresses import resolve_filesystem
from logwarden.llm.corpus import doc_id, sanitize_text
from logwarden.llm.segments import SegmentEncoder
from logwarden.llm.texts import Texts, iter_chunks, map_batches

SEQUENCE_LENGTH = 2048
EOS_ID = 0

_MANIFEST_SCHEMA = "part int, file string, n_docs bigint, n_tokens bigint"

# Every character classified as whitespace in any Unicode version.
_WHITE_SPACE = [
    *filter(str.isspace, map(chr, range(0x3001))),
    "\N{MONGOLIAN VOWEL SEPARATOR}",
]


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    sequence_length: int = SEQUENCE_LENGTH,
    eos_id: int = EOS_ID,
) -> None:
    """Tokenize each text in full with a ``tokenizers`` file and write the ids under ``folder``.

    Fails if the folder already has a manifest. A null or empty text produces only the EOS token.
    Null document ids sort first, ties are broken by text hash, and duplicate rows are preserved.
    Empty input produces no token files.
    """
    if sequence_length < 1:
        raise ValueError(f"a sequence needs at least one id, not {sequence_length}")
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    base_uri = files.get_qualified_uri(docs.sparkSession, folder)

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = iter_chunks(batches)
        if (first_chunk := next(chunks, None)) is None:
            return
        encoder = _load(definition)
        partition_id = TaskContext.get().partitionId()
        packer = _SequencePacker(
            sequence_length, eos_id, max(encoder.largest_id, eos_id)
        )
        name = f"part-{partition_id:05}-{uuid.uuid4().hex}.arrows"
        filesystem, path = resolve_filesystem(f"{base_uri}/sequences")
        filesystem.create_dir(path)
        with (
            filesystem.open_output_stream(f"{path}/{name}") as sink,
            pa.ipc.new_stream(sink, packer.schema) as writer,
        ):
            for chunk in chain([first_chunk], chunks):
                writer.write(packer.add(chunk["doc_id"], encoder.encode(chunk["text"])))
            writer.write(packer.finish())
        entry = {
            "part": partition_id,
            "file": name,
            "n_docs": packer.n_docs,
            "n_tokens": packer.n_tokens,
        }
        batch = pa.RecordBatch.from_pylist([entry])
        yield batch.set_column(0, "part", batch["part"].cast(pa.int32()))

    df = docs.select(doc_id(), sanitize_text().alias("text")).withColumn(
        "tie", xxhash64("text")
    )
    sorted_df = df.repartitionByRange("doc_id", "tie").sortWithinPartitions(
        "doc_id", "tie"
    )
    map_batches(sorted_df, write_partition, _MANIFEST_SCHEMA).write.parquet(
        f"{folder}/manifest"
    )


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``part, file, n_docs, n_tokens`` and the global token offset ``start`` per file."""
    preceding = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")
    return manifest.withColumn("start", zeroifnull(F.sum("n_tokens").over(preceding)))


def read_token_files(
    spark: SparkSession, folder: str, as_bytes: bool = False
) -> DataFrame:
    """Return ``doc_id, start, ids`` per document, where ``start`` is its global token offset.

    The ids include the EOS token. With ``as_bytes``, they are returned as one binary value of
    little-endian 32-bit integers instead of an array.
    """
    base_uri = files.get_qualified_uri(spark, folder)

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            filesystem, path = resolve_filesystem(
                f"{base_uri}/sequences/{entry['file']}"
            )
            with filesystem.open_input_stream(path) as source:
                yield from _unpack_documents(
                    pa.ipc.open_stream(source), entry["start"], as_bytes
                )

    n_partitions = settings.SHUFFLE_PARTITIONS.of(spark)
    manifest = (
        read_manifest(spark, folder).select("file", "start").repartition(n_partitions)
    )
    ids_type = "binary" if as_bytes else "array<int>"
    return map_batches(
        manifest, read_partition, f"doc_id bigint, start bigint, ids {ids_type}"
    )


def memory_map_sequences(path: str) -> pa.Table:
    """Memory-map a local token file as an Arrow table that a trainer can index by row."""
    return pa.ipc.open_stream(pa.memory_map(str(path))).read_all()


class TextEncoder:
    """A ``tokenizers`` wrapper that encodes each distinct word once and adds no special tokens.

    The byte-level pre-tokenizer always splits between non-whitespace and following whitespace, and
    between a letter and following punctuation, so texts can safely be segmented at those
    boundaries. Other tokenizers receive whole texts.
    """

    def __init__(self, definition: str):
        tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.largest_id = max(tokenizer.get_vocab().values())
        self._segments = SegmentEncoder(
            lambda texts: (
                tokenizer.encode(text, add_special_tokens=False).ids for text in texts
            )
        )
        self._can_cut = np.zeros((256, 256), bool)
        pre_tokenizer = tokenizer.pre_tokenizer
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        if (
            tokenizer.normalizer is None
            and isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and not any(
                token.lstrip or token.rstrip or token.single_word
                for token in added_tokens
            )
        ):
            self._can_cut[:, list(b" \n")] = True
            self._can_cut[
                np.ix_(list(ascii_letters.encode()), list(punctuation.encode()))
            ] = True
            for pair in chain.from_iterable(
                pairwise(token.content.encode()) for token in added_tokens
            ):
                self._can_cut[pair] = False
        self._may_end_space = np.zeros((256, 256), bool)
        for space in _WHITE_SPACE:
            *leading_bytes, last_byte = space.encode()
            self._may_end_space[leading_bytes[-1:] or slice(None), last_byte] = True

    def encode(self, strings: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        texts = Texts.of(strings)
        byte_pairs = texts.data[:-1].astype(np.uint16) << 8 | texts.data[1:]
        split_mask = self._can_cut.ravel()[byte_pairs]
        idx = np.flatnonzero(split_mask)
        split_mask[idx] = (idx > 0) & ~self._may_end_space.ravel()[byte_pairs[idx - 1]]
        return self._segments.encode(texts, split_mask)


class _SequencePacker:
    """Packs documents into fixed-length sequences, buffering any remaining tokens."""

    def __init__(self, sequence_length: int, eos_id: int, max_token_id: int):
        self._length = sequence_length
        self._end_id = eos_id
        self._ids = np.empty(0, np.uint16 if max_token_id < 2**16 else np.uint32)
        self._docs = pa.array([], pa.int64())
        self._ends = np.empty(0, np.int64)
        self.n_docs = self.n_tokens = 0
        self.schema = self._take(0).schema

    def add(self, doc_ids: pa.Array, encoded: pa.ListArray) -> pa.RecordBatch:
        """Append tokenized documents to the buffer and return any completed sequences."""
        ends = encoded.offsets.to_numpy()[1:]
        ids = np.insert(
            encoded.values.to_numpy().astype(self._ids.dtype), ends, self._end_id
        )
        self._ends = np.append(
            self._ends, len(self._ids) + ends + np.arange(1, len(doc_ids) + 1)
        )
        self._ids, self._docs = np.append(self._ids, ids), pa.concat_arrays(
            [self._docs, doc_ids]
        )
        self.n_docs += len(doc_ids)
        self.n_tokens += len(ids)
        return self._take(len(self._ids) // self._length)

    def finish(self) -> pa.RecordBatch:
        """Flush any buffered tokens as a final sequence padded with the EOS token."""
        return self._take(min(len(self._ids), 1))

    def _take(self, n_sequences: int) -> pa.RecordBatch:
        size = n_sequences * self._length
        ids, self._ids = self._ids[:size], self._ids[size:]
        padded = np.pad(ids, (0, size - len(ids)), constant_values=self._end_id)
        offsets = np.searchsorted(
            self._ends, np.arange(n_sequences + 1) * self._length, "right"
        )
        n_docs = offsets[-1]
        doc_ids, self._docs = self._docs[:n_docs], self._docs[n_docs:]
        ends, self._ends = (self._ends[:n_docs] - 1) % self._length + 1, self._ends[
            n_docs:
        ] - size
        mask = pa.array(np.arange(size) < len(ids))
        return pa.record_batch(
            {
                "input_ids": pa.FixedSizeListArray.from_arrays(
                    pa.array(padded), self._length
                ),
                "attention_mask": pa.FixedSizeListArray.from_arrays(mask, self._length),
                "doc_ids": pa.ListArray.from_arrays(offsets, doc_ids),
                "doc_ends": pa.ListArray.from_arrays(offsets, ends.astype(np.int32)),
            }
        )


def _unpack_documents(
    batches: Iterable[pa.RecordBatch], start: int, as_bytes: bool
) -> Iterator[pa.RecordBatch]:
    ids = np.empty(0, "<i4")
    for batch in batches:
        seq_idx = pc.list_parent_indices(batch["doc_ends"]).to_numpy()
        ends = (
            seq_idx * batch["input_ids"].type.list_size
            + batch["doc_ends"].flatten().to_numpy()
        )
        offsets = np.append(0, len(ids) + ends)
        ids = np.concatenate(
            [ids, batch["input_ids"].flatten().to_numpy()], dtype="<i4"
        )
        if as_bytes:
            strings = Texts(ids.view(np.uint8), offsets * ids.itemsize).to_arrow()
            doc_tokens = strings.cast(pa.binary())
        else:
            doc_tokens = pa.ListArray.from_arrays(offsets, ids)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_ids"].flatten(),
                "start": start + offsets[:-1],
                "ids": doc_tokens,
            }
        )
        start = start + offsets[-1]
        ids = ids[offsets[-1] :]


@lru_cache(maxsize=1)
def _load(definition: str) -> TextEncoder:
    return TextEncoder(definition)
