"""Iterative score propagation over a block-partitioned graph, without reshuffling the edges.

Nodes are hash-partitioned into blocks of bounded size. In each iteration, a block sends every other
block one array of values without node ids: the routing table maps array positions (*slots*) to
nodes. Edges grouped by source share a slot holding the source's score, and edges grouped by
destination share a slot holding their sum. Each edge is assigned to the larger of its two groups,
which spreads a high-degree node's edges across its neighbours' blocks and avoids skew.
"""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64

from logwarden import settings
from logwarden.functions.frames import union_by_name
from logwarden.scratch import materialize
from logwarden.workers import ship_library

# Approximate upper bound on the number of nodes plus edges per block.
_ITEMS_PER_BLOCK = 1_000_000

# A block's outgoing or incoming endpoint for one peer block, with one entry per (node, slot) pair.
_ENDPOINT_SCHEMA = (
    "block int, peer int, sends boolean, width int, wires array<int>, weights array<double>, "
    "nodes array<{}>"
)
_MESSAGE_SCHEMA = "block int, peer int, values array<double>"


def choose_block_count(spark: SparkSession, num_items: int) -> int:
    """Return the number of blocks for a graph with ``num_items`` nodes and edges in total."""
    num_slices = math.ceil(num_items / settings.MIN_SLICE_ROWS.of(spark))
    return max(
        min(num_slices, spark.sparkContext.defaultParallelism),
        math.ceil(num_items / _ITEMS_PER_BLOCK),
    )


def node_block_id(node_col: str, blocks: int) -> Column:
    """Return the id of the block that a node hashes to."""
    return pmod(xxhash64(node_col), lit(blocks)).cast("int")


@dataclass(frozen=True)
class RoutingTable:
    """Endpoints for messages between blocks, cached and partitioned by block."""

    ends: DataFrame
    blocks: int

    def walk(
        self, scores: DataFrame, iterations: int, teleport: float, damping: float
    ) -> DataFrame:
        """Propagate scores and return ``block, id, score``, with the input score as ``previous``.

        Each iteration sets a node's score to ``teleport`` plus ``damping`` times the sum of its
        incoming contributions. Other columns are preserved.
        """
        columns = scores.columns

        def build_initial_messages(ends: pa.Table, nodes: pa.Table) -> pa.Table:
            return _build_messages(ends, nodes.sort_by("id")["score"].to_numpy())

        def propagate_messages(ends: pa.Table, messages: pa.Table) -> pa.Table:
            num_nodes = ends["size"][0].as_py()
            return _build_messages(
                ends,
                teleport + damping * _aggregate_messages(ends, messages, num_nodes),
            )

        def finalize_scores(ends: pa.Table, rows: pa.Table) -> pa.Table:
            nodes = rows.filter(rows["peer"].is_null()).select(columns).sort_by("id")
            contributions = _aggregate_messages(
                ends, rows.filter(rows["peer"].is_valid()), len(nodes)
            )
            nodes = nodes.append_column("previous", nodes["score"]).drop_columns(
                "score"
            )
            return nodes.append_column(
                "score", pa.array(teleport + damping * contributions)
            )

        messages_df = self._per_block(
            scores.select("block", "id", "score"),
            build_initial_messages,
            _MESSAGE_SCHEMA,
        )
        for _ in range(iterations - 1):
            messages_df = self._per_block(
                messages_df, propagate_messages, _MESSAGE_SCHEMA
            )
        schema = f"{scores.schema.toNullable().toDDL()}, previous double"
        return self._per_block(
            union_by_name(scores, messages_df), finalize_scores, schema
        )

    def _per_block(self, df: DataFrame, func: Callable, schema: str) -> DataFrame:
        # Re-alias the columns to avoid self-join ambiguity when ``df`` derives from the endpoints.
        grouped_endpoints = self.ends.toDF(*self.ends.columns).groupBy("block")
        grouped_rows = df.repartition(self.blocks, "block").groupBy("block")
        return grouped_endpoints.cogroup(grouped_rows).applyInArrow(func, schema)


@contextmanager
def wired(nodes: DataFrame, edges: DataFrame, blocks: int) -> Iterator[RoutingTable]:
    """Yield a routing table for edges ``src, dst, weight`` and nodes ``block, id, node, total``.

    An edge contributes ``weight / total`` of its source's score, or nothing if its source or
    destination is missing from ``nodes``.
    """
    ship_library(nodes.sparkSession)
    node_type = nodes.schema["node"].dataType.simpleString()
    column_types = {"src": node_type, "dst": node_type, "weight": "double"}
    endpoints = materialize(
        edges.select(*[col(name).cast(dtype) for name, dtype in column_types.items()])
        .dropna()
        .withColumns(
            {
                "block": node_block_id("src", blocks),
                "peer": node_block_id("dst", blocks),
            }
        )
        .groupBy("block", "peer")
        .applyInArrow(_build_endpoints, _ENDPOINT_SCHEMA.format(node_type))
        .groupBy("block")
        .cogroup(
            nodes.selectExpr("block", "id", "node", "1D / total AS unit").groupBy(
                "block"
            )
        )
        .applyInArrow(_index_endpoints, f"{_ENDPOINT_SCHEMA.format('int')}, size int")
    )
    cached = (
        endpoints.repartition(blocks, "block").sortWithinPartitions("block").persist()
    )
    try:
        # Spark only uses a cached DataFrame's partitioning once the cache is materialized.
        cached.count()
        yield RoutingTable(cached, blocks)
    finally:
        cached.unpersist()


def _build_endpoints(edges: pa.Table) -> pa.Table:
    """Build the outgoing and incoming endpoints for the edges from one block to another."""
    src, dst = (edges[name].combine_chunks() for name in ("src", "dst"))
    src_codes, dst_codes = (
        column.dictionary_encode().indices.to_numpy() for column in (src, dst)
    )
    grouped_by_src = (
        np.bincount(src_codes)[src_codes] > np.bincount(dst_codes)[dst_codes]
    )
    group_keys = np.where(grouped_by_src, src_codes, -1 - dst_codes)
    _, first_indices, slots = np.unique(
        group_keys, return_index=True, return_inverse=True
    )

    def build_endpoint(
        block_col: str, peer_col: str, nodes: pa.Array, is_shared: np.ndarray
    ) -> pa.Table:
        keep_mask = ~is_shared
        keep_mask[first_indices] = True
        weights = np.where(is_shared, 1.0, edges["weight"].to_numpy())
        offsets = [0, keep_mask.sum()]
        return pa.table(
            {
                "block": edges[block_col][:1],
                "peer": edges[peer_col][:1],
                "sends": [nodes is src],
                "width": pa.array([len(first_indices)], pa.int32()),
                "wires": pa.ListArray.from_arrays(
                    offsets, slots[keep_mask].astype(np.int32)
                ),
                "weights": pa.ListArray.from_arrays(offsets, weights[keep_mask]),
                "nodes": pa.ListArray.from_arrays(offsets, nodes.filter(keep_mask)),
            }
        )

    return pa.concat_tables(
        [
            build_endpoint("block", "peer", src, grouped_by_src),
            build_endpoint("peer", "block", dst, ~grouped_by_src),
        ]
    )


def _index_endpoints(ends: pa.Table, nodes: pa.Table) -> pa.Table:
    """Map a block's endpoint nodes to local indices and normalize the outgoing weights.

    ``size`` is the block's node count. Unknown nodes map to a sentinel index past the last node,
    which contributes nothing and is never read.
    """
    nodes = nodes.sort_by("id")
    node_keys = ends["nodes"].combine_chunks()
    node_indices = pc.index_in(
        node_keys.flatten(), nodes["node"].combine_chunks()
    ).fill_null(len(nodes))
    lengths = node_keys.value_lengths().to_numpy()
    scale_factors = np.append(nodes["unit"].to_numpy(), 0)[node_indices.to_numpy()]
    scale_factors[~ends["sends"].to_numpy().repeat(lengths)] = 1
    normalized_weights = pc.list_flatten(ends["weights"]).to_numpy() * scale_factors
    offsets = np.append(0, np.cumsum(lengths))
    return (
        ends.drop_columns(["weights", "nodes"])
        .append_column("weights", pa.ListArray.from_arrays(offsets, normalized_weights))
        .append_column("nodes", pa.ListArray.from_arrays(offsets, node_indices))
        .append_column("size", pa.array(np.full(len(ends), len(nodes), np.int32)))
    )


def _flatten_endpoints(
    ends: pa.Table,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return flat arrays of nodes, slots (numbered across endpoints), weights and slot offsets."""
    nodes, slots, weights = (
        pc.list_flatten(ends[name]).to_numpy() for name in ("nodes", "wires", "weights")
    )
    offsets = np.append(0, np.cumsum(ends["width"].to_numpy()))
    entry_offsets = offsets[:-1].repeat(pc.list_value_length(ends["wires"]).to_numpy())
    return nodes, slots + entry_offsets, weights, offsets


def _build_messages(ends: pa.Table, scores: np.ndarray) -> pa.Table:
    outgoing = ends.filter(ends["sends"])
    nodes, slots, weights, offsets = _flatten_endpoints(outgoing)
    values = np.bincount(slots, weights * np.append(scores, 0)[nodes]).astype(float)
    payloads = pa.ListArray.from_arrays(offsets, values)
    return pa.table(
        {"block": outgoing["peer"], "peer": outgoing["block"], "values": payloads}
    )


def _aggregate_messages(
    ends: pa.Table, messages: pa.Table, num_nodes: int
) -> np.ndarray:
    nodes, slots, weights, _ = _flatten_endpoints(
        ends.filter(pc.invert(ends["sends"])).sort_by("peer")
    )
    values = pc.list_flatten(messages.sort_by("peer")["values"]).to_numpy()
    return np.bincount(nodes, weights * values[slots], num_nodes)[:num_nodes]
