"""Graph traversals over an edge list with columns `src` and `dst`, implemented with joins and aggregations.

A node's neighbours are never collected in one place: messages are aggregated before each shuffle, and joins
skewed by a hub can be split. Loops run until convergence regardless of graph depth, and truncate their lineage
by writing tables to the shared checkpoint directory.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, struct

from govlake.operators.frames import union_all
from govlake.operators.joins import null_safe_join, anti_join, semi_join
from govlake.sources.scratch import Scratch

_HOPS_PER_ITERATION = 4
_ITERATIONS_WITHOUT_SHORTCUTS = 8


class MaxDepthExceededError(Exception):
    """Raised when a shallow traversal does not converge within its hop limit."""


def reverse_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("dst AS src", "src AS dst")


def _select_min_label(states: DataFrame, tag_cols: Sequence[str]) -> DataFrame:
    """Select each node's minimum label. Inactive rows win ties, so a node is active only if its label just improved."""
    min_state = F.min(struct("label", "active")).alias("best")
    return (
        states.groupBy(*tag_cols, "node")
        .agg(min_state)
        .select(*tag_cols, "node", "best.*")
    )


def add_self_loops(
    edges: DataFrame, seeds: DataFrame, scope_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the edges with `length` 1, plus a zero-length self-loop on every seed and destination node.

    Joining to the result both advances a traversal and retains visited nodes. This needs only an inner join, which
    unlike an outer join can be split when a high-degree node causes skew.
    """
    nodes = (
        edges.select(*scope_cols, "dst")
        .union(seeds.select(*scope_cols, "node"))
        .distinct()
    )
    return edges.selectExpr("*", "1 AS length").unionByName(
        nodes.selectExpr("*", "dst AS src", "0 AS length")
    )


def contract_low_degree_nodes(
    edges: DataFrame, scope_cols: Sequence[str], salt: int, scratch: Scratch
) -> tuple[DataFrame, DataFrame]:
    """Contract low-degree nodes while preserving distances between the remaining nodes.

    A node is eligible if connecting its neighbours directly does not increase the edge count. Eligible nodes with
    a lower hash than all their neighbours are removed, which is about a third of a chain. Returns the paths
    `(src, node, dst, length)` through the removed nodes, and the contracted graph.
    """
    endpoints = edges.selectExpr(
        *scope_cols,
        "stack(2, src, dst, true, dst, src, false) AS (node, other, leaves)",
    )
    degrees = endpoints.groupBy(*scope_cols, "node").agg(
        expr("count_if(leaves) AS outs"),
        expr("count_if(NOT leaves) AS ins"),
        expr(f"min(xxhash64(other, {salt})) AS least_rank"),
    )
    contractible = degrees.filter(
        f"(least(ins, outs) <= 1 OR ins + outs = 4) AND xxhash64(node, {salt}) < least_rank"
    )
    removed_nodes = scratch.keep(contractible.select(*scope_cols, "node"))
    in_edges = edges.withColumnRenamed("dst", "node")
    out_edges = semi_join(
        edges.withColumnsRenamed({"src": "node", "length": "further"}), removed_nodes
    )
    paths = null_safe_join(
        in_edges, out_edges, [*scope_cols, "node"], "inner"
    ).withColumn("length", expr("length + further"))
    remaining_edges = anti_join(
        anti_join(edges, removed_nodes.toDF(*scope_cols, "src")),
        removed_nodes.toDF(*scope_cols, "dst"),
    )
    grouped_edges = union_all([remaining_edges, paths.filter("src != dst")]).groupBy(
        *scope_cols, "src", "dst"
    )
    return paths.drop("further"), scratch.keep(
        grouped_edges.agg(F.min("length").alias("length"))
    )


def propagate_min_label(
    edges: DataFrame,
    labels: DataFrame,
    tag_cols: Sequence[str],
    label_expr: Column,
    scratch: Scratch,
    shallow: bool = False,
) -> DataFrame:
    """Propagate each node's `label` along its edges until every node has the minimum label that can reach it.

    `label_expr` computes the new `label` after a path of a given `length`. Labels with different values in
    `tag_cols` propagate independently, and an edge with a tag column carries only matching labels. Each iteration
    advances recently improved labels by several hops and processes inactive ones only once. Deep graphs get
    shortcut edges from repeated contraction, so a long chain takes a logarithmic number of hops. If `shallow` is
    set, `MaxDepthExceededError` is raised instead.
    """
    scope_cols = [tag for tag in tag_cols if tag in edges.columns]
    traversal_edges = scratch.keep(add_self_loops(edges, labels, scope_cols))
    contracted_edges = traversal_edges.filter("length > 0")

    def propagate_one_hop(states: DataFrame, hop_edges: DataFrame) -> DataFrame:
        out_edges = hop_edges.withColumnRenamed("src", "node")
        joined = null_safe_join(
            states, out_edges, [*scope_cols, "node"], "inner"
        ).filter("active OR length = 0")
        return joined.select(
            *tag_cols,
            expr("dst AS node"),
            label_expr.alias("label"),
            expr("length > 0 AS active"),
        )

    states = labels.select(*tag_cols, "node", "label", lit(True).alias("active"))
    for iteration in count(1):
        messages = propagate_one_hop(states.filter("active"), traversal_edges)
        for _ in range(_HOPS_PER_ITERATION - 1):
            messages = propagate_one_hop(
                _select_min_label(messages, tag_cols), traversal_edges
            )
        previous, states = states, scratch.keep(
            _select_min_label(
                messages.unionByName(states.filter("NOT active")), tag_cols
            )
        )
        scratch.discard(previous)
        if states.filter("active").isEmpty():
            return states.drop("active")
        if iteration >= _ITERATIONS_WITHOUT_SHORTCUTS:
            if shallow:
                raise MaxDepthExceededError
            _, contracted_edges = contract_low_degree_nodes(
                contracted_edges, scope_cols, iteration, scratch
            )
            previous = traversal_edges
            traversal_edges = scratch.keep(
                traversal_edges.unionByName(contracted_edges).distinct()
            )
            scratch.discard(previous)


def find_nearest_origins(
    edges: DataFrame, seeds: DataFrame, tag_cols: Sequence[str], scratch: Scratch
) -> DataFrame:
    """Find the nearest origin and its hop count for each node reachable from the seeds.

    Seeds have columns `(*tag_cols, node, hops, origin)`. Ties are broken by the smallest origin.
    """
    labels = seeds.groupBy(*tag_cols, "node").agg(
        F.min(struct("hops", "origin")).alias("label")
    )
    label_expr = expr("struct(label.hops + length AS hops, label.origin)")
    return propagate_min_label(edges, labels, tag_cols, label_expr, scratch).select(
        *tag_cols, "node", "label.*"
    )


def resolve_hierarchy(
    parent_links: DataFrame, scope_cols: Sequence[str], scratch: Scratch
) -> DataFrame:
    """Resolve `(*scope_cols, node, parent)` links by pointer jumping, giving each node a `status` and top-down `path`.

    The status is ROOTED if the chain ends at a null parent, DANGLING if it ends at a parent that does not exist,
    and CYCLE, without a path, if it never ends. Each iteration doubles the distance covered and resolves at least
    one node while any finite chain is unresolved, so an iteration that resolves none leaves only cycles.
    """
    status_expr = "if(parent IS NULL, 'ROOTED', NULL) AS status"
    nodes = scratch.keep(
        parent_links.selectExpr(
            *scope_cols, "node", "parent", "array(node) AS path", status_expr
        )
    )
    resolved = [nodes.filter("status IS NOT NULL")]
    while True:
        unresolved = nodes.filter("status IS NULL")
        ancestors = union_all([unresolved, *resolved]).selectExpr(
            *scope_cols, "node AS parent", "struct(parent, path, status) AS above"
        )
        nodes = scratch.keep(
            null_safe_join(unresolved, ancestors, [*scope_cols, "parent"]).selectExpr(
                *scope_cols,
                "node",
                "above.parent",
                "if(above IS NULL, path, concat(above.path, path)) AS path",
                "if(above IS NULL, 'DANGLING', above.status) AS status",
            )
        )
        newly_resolved = nodes.filter("status IS NOT NULL")
        if newly_resolved.isEmpty():
            return union_all(
                [*resolved, nodes.selectExpr(*scope_cols, "node", "'CYCLE' AS status")]
            ).drop("parent")
        resolved.append(newly_resolved)
