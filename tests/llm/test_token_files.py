"""Round-trip tests for token files, checked against the tokenizers library on unsplit texts."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from logwarden.llm import token_files
from logwarden.llm.corpus import resolve_tokenizer_path
from logwarden.llm.reports import BYTE_TOKENIZER
from tests.llm.corpora import documents, in_order, edge_case_rows, generate_prose
from tests.support import create_session

TOKENIZER_PATH = resolve_tokenizer_path(BYTE_TOKENIZER)
REFERENCE_TOKENIZER = Tokenizer.from_file(TOKENIZER_PATH)


def expected_token_ids(text):
    return [*REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids, 0]


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, "word_bpe_49k.json"])
def test_pretokenization_preserves_token_ids(name):
    tokenizer_json = Path(resolve_tokenizer_path(name)).read_text(encoding="utf-8")
    encoder = token_files.TextEncoder(tokenizer_json)
    reference = Tokenizer.from_str(tokenizer_json)
    fragments = [
        *" \n\t\xa0\u2003\u3000\x85\x1c'.,!<|>7aZé日",
        "  ",
        "ll",
        "'s",
        "the",
        "<|endoftext|>",
    ]

    @settings(max_examples=400, deadline=None, database=None, derandomize=True)
    @given(
        st.lists(
            st.text() | st.lists(st.sampled_from(fragments)).map("".join),
            min_size=1,
            max_size=4,
        )
    )
    def check(texts):
        expected = [
            reference.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert encoder.encode(pa.array(texts)).to_pylist() == expected

    check()


@pytest.mark.parametrize("length", [1, 16, 2048])
def test_documents_round_trip_in_doc_id_order(spark, tmp_path, length):
    no_coalesce_session = create_session(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    rows = (
        [(7 * n % 60 - 30, generate_prose(n, n) + "!") for n in range(60)]
        + edge_case_rows()
        + [(3, "tie")]
    )
    folder = tmp_path / "with space"
    token_files.write_token_files(
        documents(no_coalesce_session, rows), folder, TOKENIZER_PATH, length
    )
    (folder / "sequences" / "part-00000-of-a-failed-task.arrows").write_bytes(
        b"cut off"
    )
    stored = sorted(
        token_files.read_token_files(spark, folder).collect(), key=lambda row: row.start
    )
    assert in_order((row.doc_id, row.ids) for row in stored) == in_order(
        (d, expected_token_ids(t)) for d, t in rows
    )
    assert [row.doc_id for row in stored] == [
        None,
        *sorted(d for d, _ in rows if d is not None),
    ]
    assert [row.start for row in stored] == [
        0,
        *np.cumsum([len(row.ids) for row in stored[:-1]]),
    ]
    assert token_files.read_manifest(spark, folder).count() > 1


def test_memory_mapped_sequences_are_zero_copy(spark, tmp_path):
    rows = [(n, generate_prose(n % 3, 150_000)) for n in range(4)]
    token_files.write_token_files(documents(spark, rows), tmp_path, TOKENIZER_PATH, 512)
    flat_ids = []
    for entry in token_files.read_manifest(spark, tmp_path).orderBy("part").collect():
        table = token_files.memory_map_sequences(tmp_path / "sequences" / entry.file)
        assert table.schema.field("input_ids").type == pa.list_(pa.uint16(), 512)
        assert not table["input_ids"].chunk(0).values.buffers()[1].is_mutable
        for ids, mask in zip(table["input_ids"], table["attention_mask"]):
            flat_ids += ids.values.to_numpy()[
                mask.values.to_numpy(zero_copy_only=False)
            ].tolist()
    expected = [expected_token_ids(text) for _, text in rows]
    assert flat_ids == [token for ids in expected for token in ids]
    packed = (
        token_files.read_token_files(spark, tmp_path, as_bytes=True)
        .orderBy("start")
        .collect()
    )
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in packed] == expected


def test_handles_empty_input_and_rejects_overwrite(spark, tmp_path):
    token_files.write_token_files(documents(spark, []), tmp_path, TOKENIZER_PATH)
    assert token_files.read_token_files(spark, tmp_path).collect() == []
    with pytest.raises(AnalysisException):
        token_files.write_token_files(
            documents(spark, [(1, "more")]), tmp_path, TOKENIZER_PATH
        )
