"""Tests comparing substring deduplication with a brute-force sliding-window reference."""

import random
import re

import pytest

from logwarden.llm.substring_dedup import (
    DIFFERENCE_COVERS,
    Anchoring,
    remove_duplicate_substrings,
    deduplicate_texts,
)
from tests.llm.corpora import (
    assert_columns_preserved,
    documents,
    in_order,
    edge_case_rows,
    generate_prose,
)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def brute_force_dedup(rows, window):
    def extract_windows(text):
        words = split_words(text)
        return [
            tuple(words[pos : pos + window]) for pos in range(len(words) - window + 1)
        ]

    first_doc_ids = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: row[0]
    ):
        for words in extract_windows(text):
            first_doc_ids.setdefault(words, doc_id)
    for doc_id, text in rows:
        starts = (
            []
            if doc_id is None
            else [
                i
                for i, w in enumerate(extract_windows(text))
                if first_doc_ids[w] < doc_id
            ]
        )
        removed_positions = {
            pos for start in starts for pos in range(start, start + window)
        }
        words = split_words(text)
        remaining_words = [
            word for pos, word in enumerate(words) if pos not in removed_positions
        ]
        yield doc_id, remaining_words, len(words), sorted(removed_positions)


def assert_matches_brute_force(spark, rows, window, partitions):
    actual = []
    for row in remove_duplicate_substrings(
        documents(spark, rows, partitions), window
    ).collect():
        removed_positions = [pos for span in row.removed for pos in range(*span)]
        assert row.n_removed == len(removed_positions)
        actual.append(
            (row.doc_id, split_words(row.text), row.n_words, removed_positions)
        )
    assert in_order(actual) == in_order(brute_force_dedup(rows, window))
    assert any(row[3] for row in actual)


def test_difference_covers_generate_all_residues():
    for period, cover in DIFFERENCE_COVERS.items():
        assert {(a - b) % period for a in cover for b in cover} == set(range(period))
    assert Anchoring.of(50) == Anchoring(50, 31)
    with pytest.raises(ValueError):
        Anchoring.of(0)


@pytest.mark.parametrize("partitions", [1, 7])
def test_detects_single_window_duplicates_at_every_offset(spark, partitions):
    rows = []
    for offset in range(35):
        for length in (49, 50):
            passage = generate_prose(100 * offset + length, length)
            doc_id = len(rows)
            rows.append(
                (
                    doc_id,
                    f"{generate_prose(-doc_id, offset % 3)} {passage} {generate_prose(doc_id + 9000, offset % 2)}",
                )
            )
            rows.append(
                (doc_id + 1, f"{generate_prose(doc_id + 7000, offset)}\n{passage}")
            )
    assert_matches_brute_force(spark, rows, 50, partitions)


@pytest.mark.parametrize("window", [1, 4, 12, 50, 120])
def test_deduplicates_random_spans_from_shared_source(spark, window):
    rng = random.Random(window)
    source = generate_prose(1, 900).split()

    def sample_span():
        start = rng.randrange(len(source))
        return " ".join(source[start : start + rng.randint(1, 2 * window + 10)])

    rows = [
        (rng.randint(-(2**62), 2**62), "\t".join(sample_span() for _ in range(3)))
        for _ in range(80)
    ]
    rows += [
        (rows[0][0], sample_span()),
        (None, " ".join(source)),
        (5, "same " * 130),
        *edge_case_rows(),
    ]
    assert_matches_brute_force(spark, rows, window, 4)


def test_detects_duplicate_when_earlier_document_matches_only_anchors(spark):
    words = generate_prose(2, 50).split()
    rows = [
        (1, " ".join(words[:49]) + " x y"),
        (2, " ".join(words)),
        (3, " ".join(words)),
    ]
    assert_matches_brute_force(spark, rows, 50, 3)


def test_filter_preserves_whitespace_and_drops_only_emptied_documents(spark):
    passage = generate_prose(3, 60)
    rows = [
        (1, passage),
        (2, f" Head\n\n{passage}\ntail  end\n"),
        (3, passage),
        *edge_case_rows(),
    ]
    docs = documents(spark, rows)
    expected = [rows[0], (2, " Head\n\ntail  end\n"), *rows[3:]]
    assert assert_columns_preserved(deduplicate_texts(docs), docs) == in_order(expected)
    with_length_df = deduplicate_texts(
        docs.selectExpr("doc_id", "text", "length(text) AS n_chars")
    )
    assert with_length_df.filter("n_chars != length(text)").count() == 0


def test_handles_empty_input(spark):
    assert remove_duplicate_substrings(documents(spark, [])).collect() == []
