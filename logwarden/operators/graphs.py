"""Iterative graph algorithms implemented with joins and aggregations.

Each iteration is checkpointed to shared storage, so losing an executor costs at most one iteration.
Skew from high-degree nodes is handled by partial aggregation before the shuffle and by splitting
large join partitions.
"""

import math
from functools import reduce
from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    when,
    xxhash64,
    zeroifnull,
)

from logwarden.functions.frames import explode_alternatives, union_by_name
from logwarden.operators.joins import skew_join
from logwarden.operators.wiring import choose_block_count, node_block_id, wired
from logwarden.scratch import (
    materialize,
    materialize_with_metrics,
    resolve_output_folder,
    save_with_metrics,
)

_PASSES_PER_HASH = 4
_WALK_STEPS_PER_PASS = 6


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, component`` for every BIGINT node on an edge ``a, b``, ignoring self-loops.

    Uses randomised contraction (Bögeholz, Brand and Todor, ICDE 2020): each node merges into the
    member of its neighbourhood with the smallest hash. The graph shrinks by a constant factor per
    iteration regardless of topology, so long chains also converge quickly. Each hash is reused for
    several iterations, so representatives that have absorbed many nodes keep absorbing neighbours.
    """
    mappings = []
    edges, n_edges = _counted(_normalize_edges(edges))
    while n_edges:
        adjacency = edges.select(
            explode_alternatives(
                {"node": col("a"), "other": col("b")},
                {"node": col("b"), "other": col("a")},
            )
        )
        salt = lit(len(mappings) // _PASSES_PER_HASH)
        node_hash = xxhash64("node", salt)
        other_hash = xxhash64("other", salt)
        candidate = when(other_hash < node_hash, col("other")).otherwise(col("node"))
        mapping = materialize(
            adjacency.groupBy("node").agg(
                min_by(candidate, least(node_hash, other_hash)).alias("component")
            )
        )
        mappings.append(mapping)
        for endpoint in ("a", "b"):
            joined = edges.withColumnRenamed(endpoint, "node").join(mapping, "node")
            edges = joined.drop("node").withColumnRenamed("component", endpoint)
        edges, n_edges = _counted(_normalize_edges(edges))
    if not mappings:
        return edges.toDF("node", "component")
    return reduce(_compose_component_mappings, reversed(mappings))


def find_nearest_sources(links: DataFrame, sources: DataFrame) -> DataFrame:
    """Return ``node, hops, source`` for each node reached by breadth-first search from ``sources``.

    ``links`` holds distinct ``node, via`` pairs; nodes that share a ``via`` are one hop apart. The
    search traverses this bipartite graph directly, without generating node pairs for each ``via``.
    Ties are broken by the smallest source.

    Any ``via`` with only one node is a dead end and is filtered out first. Links of already
    expanded nodes are pruned whenever they make up a quarter of the table.
    """
    shared_vias = links.groupBy("via").count().filter("count > 1").select("via")
    links, n_links = _counted(skew_join(links, shared_vias, ["via"]))
    levels = [materialize(sources.select("node", col("node").alias("source")))]
    min_source = F.min("source").alias("source")
    n_pruned_levels = 0
    n_visited_links = 0
    while True:
        frontier_vias = links.join(levels[-1], "node").groupBy("via").agg(min_source)
        reached = skew_join(links, frontier_vias, ["via"]).select("node", "source")
        # The graph is undirected, so any visited neighbour is in one of the last two levels.
        visited = [level.selectExpr("node", "true AS seen") for level in levels[-2:]]
        level, metrics = materialize_with_metrics(
            union_by_name(reached, *visited)
            .groupBy("node")
            .agg(min_source, count("*").alias("links"), F.max("seen").alias("seen"))
            .filter("seen IS NULL"),
            links=F.sum("links"),
        )
        if not metrics["links"]:
            break
        if 4 * n_visited_links >= n_links:
            links, n_links = _counted(
                links.join(
                    union_by_name(*levels[n_pruned_levels:]), "node", "left_anti"
                )
            )
            n_pruned_levels, n_visited_links = len(levels), 0
        levels.append(level)
        n_visited_links += metrics["links"]
    return union_by_name(
        *[
            level.selectExpr("node", f"{n} AS hops", "source")
            for n, level in enumerate(levels)
        ]
    )


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Add the weighted PageRank ``score`` of each ``node``, accurate to a relative ``tolerance``.

    ``edges`` has one row per ``src, dst`` with a ``weight``. With probability ``damping`` the
    random walk follows an edge in proportion to its weight; otherwise, and from dangling nodes, it
    teleports to a random node. Scores sum to 1.
    """
    out_stats = edges.groupBy(col("src").alias("node")).agg(
        F.sum("weight").alias("total"), count("*").alias("degree")
    )
    mass_aggs = {
        "mass": F.sum("score"),
        "moving": F.sum(expr("IF(degree IS NULL, 0, score)")),
    }
    indexed_nodes, metrics = materialize_with_metrics(
        nodes.join(out_stats, "node", "left").withColumns(
            {"id": monotonically_increasing_id(), "score": lit(1.0)}
        ),
        items=F.sum(zeroifnull("degree") + 1),
        **mass_aggs,
    )
    n_nodes = metrics["mass"]
    if not n_nodes:
        return indexed_nodes.select(*nodes.columns, "score")
    n_blocks = choose_block_count(nodes.sparkSession, metrics["items"])
    block = node_block_id("node", n_blocks).alias("block")
    scores = indexed_nodes.select(block, "id", "node", "total", "degree", "score")
    # Convergence is geometric, so below this threshold the remaining error is within tolerance.
    threshold = tolerance * (1 - damping**_WALK_STEPS_PER_PASS)
    # Each iteration reads only the previous one, so alternate between two checkpoint paths.
    paths = cycle(
        [f"{resolve_output_folder(nodes.sparkSession, None)}/scores" for _ in range(2)]
    )
    with wired(scores, edges, n_blocks) as graph:
        while metrics.get("change", math.inf) > threshold:
            # Any fixed teleport term has the same limit up to scale, so reuse it for all steps.
            teleport = (metrics["mass"] - damping * metrics["moving"]) / n_nodes
            previous_scores = scores.select("block", "id", "degree", "score")
            scores, metrics = save_with_metrics(
                graph.walk(previous_scores, _WALK_STEPS_PER_PASS, teleport, damping),
                next(paths),
                change=F.max(expr("abs(score / previous - 1)")),
                **mass_aggs,
            )
    normalized = scores.select("id", (col("score") / metrics["mass"]).alias("score"))
    return (
        indexed_nodes.drop("score")
        .join(normalized, "id")
        .select(*nodes.columns, "score")
    )


def _counted(rows: DataFrame) -> tuple[DataFrame, int]:
    materialized, metrics = materialize_with_metrics(rows, count=count("*"))
    return materialized, metrics["count"]


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .filter("a < b")
        .distinct()
    )


def _compose_component_mappings(later: DataFrame, earlier: DataFrame) -> DataFrame:
    """Map each node from an earlier iteration to the final component of its representative."""
    final_mapping = later.selectExpr("node AS component", "component AS final")
    joined = earlier.join(final_mapping, "component", "left")
    return joined.selectExpr("node", "coalesce(final, component) AS component")
