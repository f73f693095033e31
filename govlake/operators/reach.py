"""K-hop reachability for every node of an edge list with distinct `(src, dst)` rows and no self-loops.

A hub with m ancestors and n descendants connects m x n pairs. Listing the pairs distributes that work across many
tasks, while counting them avoids materializing them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from govlake.operators.frames import union_all
from govlake.operators.joins import (
    get_skewed_key_counts,
    null_safe_join,
    anti_join,
    tiled_join,
    semi_join,
)
from govlake.sources.scratch import Scratch

MIN_HUB_PATHS = 10_000


def _find_hubs(edges: DataFrame, max_hops: int, min_paths: int) -> DataFrame:
    """Find nodes with many short incoming and outgoing walks. Hub selection affects only performance, not results.

    Walk counts are an upper bound on ancestor and descendant counts, and need only one row per edge and hop.
    """
    bidirectional_edges = edges.selectExpr(
        "stack(2, true, src, dst, false, dst, src) AS (forward, node, onward)"
    )
    walk_counts = bidirectional_edges.groupBy(
        "forward", col("onward").alias("node")
    ).agg(F.sum(lit(1.0)).alias("walks"))
    for _ in range(2, max_hops):
        extended_walks = null_safe_join(
            bidirectional_edges, walk_counts, ["forward", "node"]
        ).groupBy("forward", col("onward").alias("node"))
        walk_counts = extended_walks.agg(expr("sum(coalesce(walks, 0) + 1) AS walks"))
    min_walk_counts = walk_counts.groupBy("node").agg(
        expr("IF(count(*) = 2, min(walks), 0) AS walks")
    )
    return min_walk_counts.filter(col("walks") ** 2 >= min_paths).select("node")


def _get_one_hop_paths(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("src AS origin", "dst AS node", "1 AS hops")


def _expand_paths(
    edges: DataFrame, seeds: DataFrame, max_hops: int, scratch: Scratch
) -> DataFrame:
    """Extend `(origin, node, hops)` rows with `hops >= 1` to all nodes within `max_hops`, keeping the fewest hops.

    Each node is expanded once per origin, so cost scales with the number of results rather than paths. Keys are
    counted on both sides before each hop, and nodes skewed on either side are joined in tiles. Pairs whose
    distance is final are not written again.
    """
    out_edges = edges.withColumnRenamed("src", "node")
    visited = []
    pending = seeds.select("origin", "node", "hops")
    for depth in range(1, max_hops):
        frontier = pending.filter(f"hops = {depth}")
        key_counts = get_skewed_key_counts(frontier, out_edges, "node")
        expanded = tiled_join(frontier, out_edges, "node", key_counts).selectExpr(
            "origin", "dst AS node", "hops + 1 AS hops"
        )
        shortest_paths = (
            union_all([*visited, pending, expanded])
            .groupBy("origin", "node")
            .agg(F.min("hops").alias("hops"))
        )
        visited.append(frontier)
        pending = scratch.keep(shortest_paths.filter(f"hops > {depth}"))
    return union_all([*visited, pending])


def find_reachable_pairs(
    edges: DataFrame, max_hops: int, scratch: Scratch
) -> DataFrame:
    """Return `(origin, node, hops)` for each pair of distinct nodes with a path of at most `max_hops` edges."""
    edges = scratch.keep(edges)
    return _expand_paths(edges, _get_one_hop_paths(edges), max_hops, scratch).filter(
        "origin != node"
    )


def count_by_distance(
    edges: DataFrame,
    max_hops: int,
    kind_expr: Column,
    scratch: Scratch,
    min_hub_paths: int = MIN_HUB_PATHS,
) -> DataFrame:
    """Return `(origin, kind, hops, nodes)`: the exact count of other nodes by kind and shortest distance.

    `kind_expr` is an expression over `node`. Each origin's local traversal stops at hubs. Nodes downstream of hubs
    are traversed once per *profile* (the set of hubs reached and their distances), and all origins with that
    profile share its counts. The shared counts are then adjusted for the origin and its locally reached nodes.
    """
    edges = scratch.keep(edges)
    hubs = scratch.keep(_find_hubs(edges, max_hops, min_hub_paths))
    local_paths = _expand_paths(
        anti_join(edges, hubs.toDF("src")), _get_one_hop_paths(edges), max_hops, scratch
    ).filter("origin != node")
    if hubs.isEmpty():
        return local_paths.groupBy("origin", kind_expr.alias("kind"), "hops").agg(
            count("*").alias("nodes")
        )

    paths_to_hubs = semi_join(local_paths, hubs)
    # A 128-bit digest identifies the set without collecting it, however many hubs an origin reaches.
    digest = expr(
        "struct(bit_xor(xxhash64(node, hops)) AS low, bit_xor(xxhash64(hops, node)) AS high) AS profile"
    )
    profiles = scratch.keep(paths_to_hubs.groupBy("origin").agg(digest))
    seeds = (
        null_safe_join(paths_to_hubs, profiles, ["origin"])
        .selectExpr("profile AS origin", "node", "hops")
        .distinct()
    )
    shared_paths = _expand_paths(edges, scratch.keep(seeds), max_hops, scratch).toDF(
        "profile", "node", "shared_hops"
    )

    shared_counts = shared_paths.groupBy(
        "profile", kind_expr.alias("kind"), col("shared_hops").alias("hops")
    ).count()
    self_paths = profiles.selectExpr("origin", "profile", "origin AS node", "0 AS hops")
    origin_paths = null_safe_join(
        null_safe_join(local_paths, profiles, ["origin"]).unionByName(self_paths),
        shared_paths,
        ["profile", "node"],
    )
    corrections = origin_paths.select(
        "origin", kind_expr.alias("kind"), "hops", "shared_hops"
    ).selectExpr(
        "origin",
        "kind",
        "stack(2, least(hops, shared_hops), 1L, shared_hops, -1L) AS (hops, count)",
    )
    return (
        union_all(
            [null_safe_join(profiles, shared_counts, ["profile"], "inner"), corrections]
        )
        .filter("hops > 0")
        .groupBy("origin", "kind", "hops")
        .agg(F.sum("count").alias("nodes"))
        .filter("nodes > 0")
    )
