"""Tests for SimHash grouping, using reference fingerprints and brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from logwarden.llm import simhash
from tests.llm.corpora import (
    assert_columns_preserved,
    documents,
    in_order,
    edge_case_rows,
    generate_prose,
)

UINT64_MASK = 2**64 - 1


def reference_fingerprint(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    starts = range(max(len(words) - 3, 1) if words else 0)
    hashes = [
        xxh64_intdigest(b" ".join(words[start : start + 4]), 42) for start in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def pairs_within_radius(fingerprints, radius=4):
    pairs = combinations(set(fingerprints), 2)
    return [(a, b) for a, b in pairs if ((a ^ b) & UINT64_MASK).bit_count() <= radius]


def corpus():
    rng, rows = random.Random(4), []
    for seed in range(12):
        words = generate_prose(seed, 300).split()
        for _ in range(8):
            rows.append(
                (rng.randrange(-500, 500) * 1000 + len(rows) + 20, " ".join(words))
            )
            words[rng.randrange(len(words))] = generate_prose(rng.random(), 1)
    return [
        *rows,
        (7, rows[0][1].upper()),
        (None, rows[9][1]),
        (7, generate_prose(99, 30)),
        *edge_case_rows(),
    ]


def expected_groups(rows):
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    components = reference_components(fingerprints, pairs_within_radius(fingerprints))
    for (doc_id, _), value in zip(rows, fingerprints):
        ids = [
            d
            for (d, _), other in zip(rows, fingerprints)
            if other in components[value] and d is not None
        ]
        yield doc_id, value, min(ids, default=None), components[value]


def test_groups_match_brute_force(spark):
    rows = corpus()
    actual = simhash.find_near_duplicate_groups(documents(spark, rows)).collect()
    expected = list(expected_groups(rows))
    assert in_order((d, f & UINT64_MASK, c) for d, f, c in actual) == in_order(
        r[:3] for r in expected
    )
    assert max(len(row[3]) for row in expected) > 3


def test_deduplication_keeps_one_row_per_group(spark):
    rows = corpus()
    docs = documents(spark, rows)
    deduplicated = assert_columns_preserved(simhash.remove_near_duplicates(docs), docs)
    min_ids = {group: min_id for _, _, min_id, group in expected_groups(rows)}
    assert in_order([doc_id] for doc_id, _ in deduplicated) == in_order(
        [doc_id] for doc_id in min_ids.values()
    )


@pytest.mark.parametrize("radius, comparisons", [(4, 10**6), (4, 100), (1, 50), (7, 8)])
def test_tiling_and_bucketing_preserve_connected_components(spark, radius, comparisons):
    rng = random.Random(radius)
    values = {0, UINT64_MASK}
    for _ in range(60):
        value = rng.getrandbits(64)
        for _ in range(10):
            values.add(value)
            value ^= sum(
                1 << bit for bit in rng.sample(range(64), radius + rng.randint(0, 1))
            )
    signed = np.array(sorted(values), np.uint64).view(np.int64).tolist()
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in signed], "fingerprint bigint"
    )
    edges = simhash.find_near_duplicate_edges(
        fingerprints_df, len(signed), radius, 16, comparisons
    ).collect()
    assert reference_components(signed, edges) == reference_components(
        signed, pairs_within_radius(signed, radius)
    )


@pytest.mark.parametrize(
    "size, tables", [(0, 1), (10**5, 1), (10**8, 5), (10**10, 15), (10**11, 35)]
)
def test_comparisons_per_fingerprint_stay_within_budget(size, tables):
    masks, buckets = simhash.plan_lsh_buckets(size, 4, simhash.COMPARISON_BUDGET)
    assert len(masks) == tables and tables * size / buckets <= simhash.COMPARISON_BUDGET


def test_bucketed_corpus_stays_well_below_comparison_budget():
    size = 3_000_000
    masks, buckets = simhash.plan_lsh_buckets(size, 4, simhash.COMPARISON_BUDGET)
    assert len(masks) * size / buckets <= simhash.COMPARISON_BUDGET / 10


def test_dense_group_yields_spanning_forest_instead_of_all_pairs():
    tile = np.array([1 << a | 1 << b for a, b in combinations(range(60), 2)])
    a, b = simhash.find_spanning_edges(tile, tile, 4)
    assert len(a) <= 2 * len(tile) and set(a) | set(b) == set(tile) and len(set(b)) == 1


def test_handles_empty_input(spark):
    assert simhash.find_near_duplicate_groups(documents(spark, [])).collect() == []
