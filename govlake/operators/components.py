"""Connected and strongly connected components of an edge list with columns `src` and `dst`."""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from govlake.operators.frames import union_all
from govlake.operators.graph import (
    MaxDepthExceededError,
    contract_low_degree_nodes,
    propagate_min_label,
)
from govlake.operators.joins import null_safe_join, semi_join
from govlake.sources.scratch import Scratch

_CONTRACTION_RATIO_THRESHOLD = 0.9


def _join_node_attribute(
    edges: DataFrame, nodes: DataFrame, column: str, how: str = "inner"
) -> DataFrame:
    """Join the node attribute `column` onto each edge as `src_<column>` and `dst_<column>`."""
    for endpoint in ("src", "dst"):
        edges = null_safe_join(
            edges,
            nodes.selectExpr(f"node AS {endpoint}", f"{column} AS {endpoint}_{column}"),
            [endpoint],
            how,
        )
    return edges


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Return `(node, component)` for each node connected to another, ignoring edge direction.

    The component ID is an arbitrary member. Uses randomised contraction (Boegeholz, Brand and Todor, 2020): every
    node merges into the neighbour with the lowest hash. The graph shrinks geometrically, so the number of
    iterations is logarithmic in its size regardless of its diameter.
    """
    mappings = []
    edges = scratch.keep(edges.filter("src != dst"))
    for salt in count():
        incident_edges = edges.selectExpr(
            "explode(array(src, dst)) AS node", "src", "dst"
        )
        representative = F.expr(
            f"""min(least(
                struct(xxhash64(src, {salt}) AS rank, src AS node),
                struct(xxhash64(dst, {salt}) AS rank, dst AS node))).node AS component"""
        )
        mappings.append(
            scratch.keep(incident_edges.groupBy("node").agg(representative))
        )
        contracted = (
            _join_node_attribute(edges, mappings[-1], "component")
            .selectExpr(
                "least(src_component, dst_component) AS src",
                "greatest(src_component, dst_component) AS dst",
            )
            .filter("src != dst")
        )
        previous = edges
        edges = scratch.keep(contracted.distinct())
        scratch.discard(previous)
        if edges.isEmpty():
            break
    components = mappings.pop()
    for mapping in reversed(mappings):
        final_mapping = components.selectExpr("node AS component", "component AS final")
        components = null_safe_join(mapping, final_mapping, ["component"]).selectExpr(
            "node", "coalesce(final, component) AS component"
        )
    return components


def strongly_connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Return `(node, component)` for at least every node on a cycle. Mutually reachable nodes share a component."""
    edges = scratch.keep(edges.filter("src != dst"))
    try:
        return _find_scc_forward_backward(edges, scratch, shallow=True)
    except MaxDepthExceededError:
        return _find_scc_with_contraction(edges, scratch)


def _find_scc_with_contraction(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Find strongly connected components after contracting low-degree nodes.

    Contraction repeats while it shrinks the graph enough, which eliminates chains and simple cycles of any length.
    The remaining dense graph is searched, then the contracted nodes are restored in reverse order. A restored node
    belongs to a component if it lies on a path between two of its members.
    """
    paths_by_level = []
    edges = edges.withColumn("length", lit(1))
    edge_count, is_shrinking = edges.count(), True
    while edge_count and is_shrinking:
        paths, edges = contract_low_degree_nodes(
            edges, [], len(paths_by_level), scratch
        )
        paths_by_level.append(paths)
        previous_count = edge_count
        edge_count = edges.count()
        is_shrinking = edge_count < _CONTRACTION_RATIO_THRESHOLD * previous_count

    members = _find_scc_forward_backward(
        edges.select("src", "dst"), scratch, shallow=False
    )
    for paths in reversed(paths_by_level):
        cycle_paths = _join_node_attribute(paths, members, "component", "left").filter(
            "coalesce(src_component, src) = coalesce(dst_component, dst)"
        )
        new_members = cycle_paths.selectExpr(
            "explode(array(src, node)) AS node",
            "coalesce(src_component, src) AS component",
        )
        previous = members
        members = scratch.keep(members.unionByName(new_members).distinct())
        scratch.discard(previous)
    return members


def _find_scc_forward_backward(
    edges: DataFrame, scratch: Scratch, shallow: bool
) -> DataFrame:
    """Find strongly connected components by forward-backward label propagation.

    A node whose lowest-ranked ancestor and descendant are the same node belongs to that node's component. Nodes
    that differ in either label cannot share a cycle, so edges between them are removed before the next iteration.
    Ranking by hash keeps the iteration count low on long chains of components.
    """
    components = [edges.limit(0).toDF("node", "component")]
    for salt in count():
        edges_with_predecessor = semi_join(
            edges, edges.selectExpr("dst AS src").distinct()
        )
        previous = edges
        edges = scratch.keep(
            semi_join(edges_with_predecessor, edges.selectExpr("src AS dst").distinct())
        )
        if salt:
            scratch.discard(previous)
        if edges.isEmpty():
            return union_all(components)
        bidirectional_edges = edges.selectExpr(
            "stack(2, true, src, dst, false, dst, src) AS (forward, src, dst)"
        )
        initial_labels = bidirectional_edges.selectExpr(
            "forward", "explode(array(src, dst)) AS node"
        ).distinct()
        initial_labels = initial_labels.selectExpr(
            "*", f"struct(xxhash64(node, {salt}) AS rank, node) AS label"
        )
        min_labels = (
            propagate_min_label(
                bidirectional_edges,
                initial_labels,
                ["forward"],
                col("label"),
                scratch,
                shallow,
            )
            .groupBy("node")
            .agg(
                F.expr("max(label.node) FILTER (WHERE forward) AS ancestor"),
                F.expr("max(label.node) FILTER (WHERE NOT forward) AS descendant"),
            )
        )
        components.append(
            min_labels.filter("ancestor = descendant").selectExpr(
                "node", "ancestor AS component"
            )
        )
        unassigned = min_labels.filter("ancestor != descendant").selectExpr(
            "node", "struct(ancestor, descendant) AS part"
        )
        remaining_edges = _join_node_attribute(edges, unassigned, "part").filter(
            "src_part = dst_part"
        )
        edges = scratch.keep(remaining_edges.select("src", "dst"))


def add_component_stats(members: DataFrame, **aggregates: Column) -> DataFrame:
    """Add the component's `least_node`, `size` and any extra `aggregates` to each `(node, component)` row."""
    agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
    stats = members.groupBy("component").agg(
        F.min("node").alias("least_node"), F.count("*").alias("size"), *agg_exprs
    )
    return null_safe_join(
        members.select("node", "component"), stats, ["component"], "inner"
    )
