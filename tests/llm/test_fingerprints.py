"""Tests that compare decoded fingerprint diffs with Python set differences of paragraphs."""

import random

import pytest
from xxhash import xxh64_digest

from logwarden.llm import fingerprints
from tests.llm.corpora import EDGE_CASE_TEXTS


def digests(text):
    lines = {line.strip(" \t\r") for line in (text or "").split("\n")} - {""}
    return {
        int.from_bytes(xxh64_digest(line.encode(), 42), signed=True) for line in lines
    }


def make_paragraphs(numbers):
    return "\n".join(f"paragraph {number}" for number in numbers)


def test_recovers_exact_diffs_of_any_size(spark):
    rng = random.Random(6)
    pairs = [(old, new) for old in EDGE_CASE_TEXTS[:8] for new in EDGE_CASE_TEXTS[:8]]
    for size in [*range(1, 60), 300, 8000]:
        pairs.append(
            tuple(
                make_paragraphs(rng.choices(range(2 * size), k=size)) for _ in range(2)
            )
        )
    df = spark.createDataFrame(pairs, "old string, new string")
    with_conflicting_cols = df.selectExpr(
        "*", "1 AS row", "2 AS table0", "3 AS new_changes"
    )
    actual = fingerprints.compare_versions(
        with_conflicting_cols, "old", ["new"]
    ).collect()
    assert len(actual) == len(pairs)
    for row in actual:
        old, new, changes = digests(row.old), digests(row.new), row.new_changes
        assert (changes.removed, changes.added) == (
            sorted(old - new),
            sorted(new - old),
        )
        assert changes.likeness == pytest.approx(
            len(old & new) / len(old | new) if old | new else 1
        )
        assert (row.old_fingerprint == row.new_fingerprint) == (old == new)
        assert (row.row, row.table0) == (1, 2)
    assert len({row.new_changes.width for row in actual}) >= 4


def test_recovers_small_diffs_from_stored_fingerprints_alone(spark):
    pairs = [
        (make_paragraphs(range(2000)), make_paragraphs(range(2, 2003))),
        (make_paragraphs(range(99)), ""),
        (None, ""),
    ]
    stored = spark.createDataFrame(pairs, "old string, new string").select(
        fingerprints.fingerprint("old").alias("old"),
        fingerprints.fingerprint("new").alias("new"),
    )
    small_diff, large_diff, empty_diff = (
        row[0]
        for row in stored.select(fingerprints.diff_fingerprints("old", "new")).collect()
    )
    assert set(small_diff.removed) == digests(make_paragraphs([0, 1]))
    assert set(small_diff.added) == digests(make_paragraphs([2000, 2001, 2002]))
    assert large_diff is None and empty_diff == ([], [])


def test_empty_input(spark):
    df = spark.createDataFrame([], "old string, new string")
    assert fingerprints.compare_versions(df, "old", ["new"]).collect() == []
