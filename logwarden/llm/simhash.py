"""Near-duplicate detection with SimHash, using an exact tiled comparison of fingerprints.

Fingerprints are deduplicated first, then packed into tiles by popcount. Two fingerprints whose
popcounts differ by more than the Hamming radius cannot be within it, so an equi-join pairs only
tiles with close popcounts. Each task compares a pair of tiles with NumPy's XOR and bit count, and
returns a spanning forest rather than the full edge list.

Comparing all tiles is quadratic in the corpus size. A large corpus is therefore first hashed into
LSH buckets under several bit masks, such that any two fingerprints within the radius share a bucket
for at least one mask. Bucketing only affects the cost, never the result.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import combinations, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    isnull,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from logwarden import settings
from logwarden.llm.corpus import doc_id, row_key
from logwarden.llm.texts import Texts, map_batches, map_texts
from logwarden.operators.graphs import connected_components
from logwarden.operators.joins import skew_join
from logwarden.scratch import materialize, materialize_with_metrics

BITS = 64
SEED = 42
SHINGLE_WORDS = 4
HAMMING_RADIUS = 4
TILE_ROWS = 4096

# This many comparisons cost about as much as computing one fingerprint.
COMPARISON_BUDGET = 500_000

# Over-provisioning factor for the bucket count. Extra buckets add no shuffle, only smaller tiles.
_SPARE_BUCKETS = 16

_STRIP_CELLS = 1 << 16
_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash of the full text as a BIGINT.

    A-Z are lowercased and words are split on ASCII whitespace. A bit is set if it is set in the
    XXH64 of more than half of the space-joined shingles. A text shorter than ``shingle_words``
    counts as a single shingle. A null text or one without words has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError(f"a shingle needs at least one word, not {shingle_words}")
    return map_texts(text, partial(_compute_simhashes, shingle_words), "bigint")


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = HAMMING_RADIUS
) -> DataFrame:
    """Return ``doc_id, fingerprint, component_id`` for every row, including duplicate rows.

    Fingerprints are connected if they differ in at most ``radius`` bits, and ``component_id`` is
    the minimum id in the connected component. Rows with a null id are connected like any other;
    a component with only such rows has a null ``component_id``.
    """
    fingerprints = _fingerprint_documents(docs, shingle_words)
    representatives = _find_group_representatives(fingerprints, radius).select(
        "fingerprint", col("leader.doc_id").alias("component_id")
    )
    grouped = skew_join(
        fingerprints.select("doc_id", "fingerprint"), representatives, ["fingerprint"]
    )
    return grouped.select("doc_id", "fingerprint", "component_id")


def remove_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = HAMMING_RADIUS
) -> DataFrame:
    """Keep exactly one row per group found by :func:`find_near_duplicate_groups`.

    The retained row has the group's minimum non-null id, if there is one.
    """
    representatives = _find_group_representatives(
        _fingerprint_documents(docs, shingle_words), radius
    )
    keys_to_keep = representatives.filter("fingerprint = leader.fingerprint").select(
        "leader.key"
    )
    rows = docs.select(row_key().alias("key"), struct("*").alias("row"))
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    distinct = rows.withColumn("repeat_no", row_number).filter("repeat_no = 1")
    return distinct.join(keys_to_keep, "key", "left_semi").select("row.*")


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    n_fingerprints: int,
    radius: int = HAMMING_RADIUS,
    tile_rows: int = TILE_ROWS,
    max_comparisons: int = COMPARISON_BUDGET,
) -> DataFrame:
    """Return edges ``a, b`` with the same connected components as all pairs within ``radius``.

    ``fingerprints`` has ``n_fingerprints`` distinct ``fingerprint`` values. A tile holds up to
    about ``tile_rows`` of them, and each shares its buckets with up to ``max_comparisons`` others.
    """
    if not 0 <= radius < BITS:
        raise ValueError(f"the radius must be from 0 to {BITS - 1}, not {radius}")
    masks, n_buckets = plan_lsh_buckets(n_fingerprints, radius, max_comparisons)
    fingerprint = col("fingerprint")
    bucket_ids = [
        pmod(xxhash64(fingerprint.bitwiseAND(mask)), lit(n_buckets))
        + mask_index * n_buckets
        for mask_index, mask in enumerate(masks)
    ]
    bucketed = fingerprints.select(
        fingerprint,
        explode(array(*bucket_ids)).alias("bucket"),
        bit_count(fingerprint).alias("ones"),
    )
    tile_counts = materialize(
        bucketed.groupBy("bucket", "ones").agg(
            ceil(F.count("*") / tile_rows).alias("tiles")
        )
    )
    tile_key = ["bucket", "ones", "tile_no"]
    tiles = (
        skew_join(bucketed, tile_counts, ["bucket", "ones"])
        .withColumn("tile_no", pmod(F.hash(fingerprint), "tiles"))
        .groupBy(*tile_key)
        .agg(collect_list(fingerprint).alias("members"))
    )
    tile_ids = tile_counts.selectExpr(
        "bucket", "ones", "explode(sequence(0, tiles - 1)) AS tile_no"
    )
    tile_pairs = (
        tile_ids.toDF("bucket", "own_ones", "own_no")
        .withColumn("ones", explode(sequence("own_ones", col("own_ones") + radius)))
        .join(tile_ids, ["bucket", "ones"])
        .filter("own_ones < ones OR own_no <= tile_no")
    )
    left_tiles = tiles.toDF("bucket", "own_ones", "own_no", "own_members")
    # Tiles are small but CPU-intensive, so their partitions must not be coalesced by size.
    paired = (
        tile_pairs.join(left_tiles, ["bucket", "own_ones", "own_no"])
        .repartition(
            settings.SHUFFLE_PARTITIONS.of(fingerprints.sparkSession), *tile_key
        )
        .join(tiles, tile_key)
        .select("own_members", "members")
    )
    return map_batches(paired, partial(_compare_tiles, radius), "a bigint, b bigint")


def plan_lsh_buckets(
    n_fingerprints: int, radius: int, max_comparisons: int
) -> tuple[list[int], int]:
    """Return the LSH bit masks and the number of hash buckets per mask.

    When split into ``radius + k`` bit blocks, two fingerprints within the radius match on at least
    ``k`` blocks. Each mask selects ``k`` blocks, using the smallest ``k`` that makes the buckets
    small enough. With ``k = 0`` there is a single bucket.
    """
    for k in count():
        n_blocks = max(radius + k, 1)
        n_buckets = max(
            math.ceil(n_fingerprints * math.comb(n_blocks, k) / max_comparisons), 1
        )
        if n_buckets <= (max_buckets := 2 ** (BITS // n_blocks * k)):
            break
        if n_blocks == BITS:
            return [0], 1
    block_masks = [
        sum(1 << bit for bit in range(i, BITS, n_blocks)) for i in range(n_blocks)
    ]
    masks = np.array(
        [sum(selected) for selected in combinations(block_masks, k)], np.uint64
    )
    return masks.view(np.int64).tolist(), min(n_buckets * _SPARE_BUCKETS, max_buckets)


def _fingerprint_documents(docs: DataFrame, shingle_words: int) -> DataFrame:
    fingerprint = simhash("text", shingle_words).alias("fingerprint")
    return materialize(docs.select(doc_id(), row_key().alias("key"), fingerprint))


def _find_group_representatives(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Map each distinct ``fingerprint`` to its group's representative row, ``leader``."""
    candidate = struct(isnull("doc_id").alias("no_id"), "doc_id", "key", "fingerprint")
    distinct, metrics = materialize_with_metrics(
        fingerprints.groupBy("fingerprint").agg(F.min(candidate).alias("first")),
        size=F.count("*"),
    )
    edges = find_near_duplicate_edges(
        distinct.select("fingerprint"), metrics["size"], radius
    )
    components = connected_components(edges).withColumnRenamed("node", "fingerprint")
    connected = materialize(distinct.join(components, "fingerprint"))
    representatives = connected.groupBy("component").agg(F.min("first").alias("leader"))
    assignments = skew_join(connected, representatives, ["component"]).select(
        "fingerprint", "leader"
    )
    return distinct.join(assignments, "fingerprint", "left").select(
        "fingerprint", coalesce("leader", "first").alias("leader")
    )


def _compute_simhashes(shingle_words: int, strings: pa.Array) -> pa.Array:
    texts = Texts.of(pc.ascii_lower(strings))
    words = texts.words()
    prefixed = Texts.of(
        pc.binary_replace_slice(texts.slices(words.starts, words.ends), 0, 0, " ")
    )
    starts = np.flatnonzero((words.remaining >= shingle_words) | (words.position == 0))
    ends = starts + np.minimum(words.remaining[starts], shingle_words)
    hashes = prefixed.hashes(prefixed.offsets[starts] + 1, prefixed.offsets[ends], SEED)
    row = words.row[starts]
    bit_counts = [
        np.bincount(row * 256 + byte, minlength=256 * len(texts)).reshape(-1, 256)
        @ _BITS_OF_BYTE
        for byte in hashes.astype("<u8").view(np.uint8).reshape(-1, 8).T
    ]
    is_set = 2 * np.hstack(bit_counts) > np.bincount(row, minlength=len(texts))[:, None]
    return pa.array(np.packbits(is_set, bitorder="little").view("<i8"))


def _compare_tiles(
    radius: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for left, right in zip(batch["own_members"], batch["members"]):
            a, b = find_spanning_edges(
                left.values.to_numpy(), right.values.to_numpy(), radius
            )
            if len(a):
                yield pa.record_batch({"a": a, "b": b})


def find_spanning_edges(
    left: np.ndarray, right: np.ndarray, radius: int
) -> tuple[np.ndarray, ...]:
    """Return a spanning forest of the edges between two tiles, comparing them in row strips."""
    nodes = np.concatenate([left, right])
    roots = np.arange(len(nodes))
    rows = left.view(np.uint64)[:, None]
    columns = right.view(np.uint64)
    strip_rows = max(_STRIP_CELLS // len(right), 1)
    for start in range(0, len(left), strip_rows):
        matches = np.flatnonzero(
            np.bitwise_count(rows[start : start + strip_rows] ^ columns) <= radius
        )
        if len(matches):
            i, j = np.divmod(matches, len(right))
            roots = _union_roots(roots, start + i, len(left) + j)
    is_non_root = nodes != nodes[roots]
    return nodes[is_non_root], nodes[roots[is_non_root]]


def _union_roots(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the union-find trees of each ``a[i]`` and ``b[i]`` and return every node's root."""
    while (is_disjoint := roots[a] != roots[b]).any():
        a = roots[a[is_disjoint]]
        b = roots[b[is_disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
