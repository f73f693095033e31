"""Reports on the delegation graph, whose edges link agents to the delegates that their tools allow."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode

from govlake.functions.text import split_list
from govlake.model.tables import AGENT_KEY, NATURAL_KEY
from govlake.operators import graph
from govlake.operators.components import (
    add_component_stats,
    strongly_connected_components,
)
from govlake.operators.frames import not_null
from govlake.operators.joins import null_safe_join
from govlake.operators.reach import find_reachable_pairs
from govlake.reports.lineage import explode_data_classes
from govlake.sources.scratch import Scratch


def delegation_links(tools: DataFrame, agents: DataFrame) -> DataFrame:
    """Return distinct `(src, dst)` delegation edges as internal agent IDs.

    Tools reference delegates by `agent_id`, resolved within the delegating agent's source system.
    """
    delegate_refs = (
        tools.filter(
            col("delegation_possible") & not_null(AGENT_KEY, "allowed_delegates")
        )
        .select(
            col(AGENT_KEY).alias("src"),
            explode(split_list(col("allowed_delegates"))).alias("name"),
        )
        .selectExpr("src", "trim(name) AS agent_id")
        .filter("agent_id != ''")
        .distinct()
    )
    registered_agents = agents.filter(not_null(AGENT_KEY, "source_system"))
    source_systems = registered_agents.select(
        col(AGENT_KEY).alias("src"), "source_system"
    ).distinct()
    delegates = registered_agents.select(
        *NATURAL_KEY, col(AGENT_KEY).alias("dst")
    ).distinct()
    edges = null_safe_join(
        null_safe_join(delegate_refs, source_systems, ["src"], "inner"),
        delegates,
        NATURAL_KEY,
        "inner",
    )
    return edges.select("src", "dst").filter("src != dst").distinct()


def delegation_reach(edges: DataFrame, max_hops: int = 5) -> DataFrame:
    """Return the other agents reachable from each agent within `max_hops`, with the shortest path length."""
    return find_reachable_pairs(edges, max_hops, Scratch(edges.sparkSession)).toDF(
        AGENT_KEY, "delegate_internal_id", "hops"
    )


def delegated_sensitive_access(edges: DataFrame, flows: DataFrame) -> DataFrame:
    """Return agents with only delegated access to a sensitive data class, and the nearest agent with direct access.

    The traversal runs backwards from agents with direct access, so it tracks one row per agent and data class instead
    of one per agent pair.
    """
    scratch = Scratch(edges.sparkSession)
    direct_access = explode_data_classes(flows.filter(not_null(AGENT_KEY))).selectExpr(
        "data_class", f"{AGENT_KEY} AS node", "0 AS hops", f"{AGENT_KEY} AS origin"
    )
    nearest_origins = graph.find_nearest_origins(
        scratch.keep(graph.reverse_edges(edges)), direct_access, ["data_class"], scratch
    )
    indirect_access = nearest_origins.filter("hops > 0")
    return indirect_access.selectExpr(
        f"node AS {AGENT_KEY}", "data_class", "hops", "origin AS holder_internal_id"
    )


def delegation_rings(edges: DataFrame) -> DataFrame:
    """Return the members of each delegation ring: a strongly connected component of two or more agents."""
    scratch = Scratch(edges.sparkSession)
    components = strongly_connected_components(edges, scratch)
    rings = add_component_stats(components).filter("size > 1")
    return rings.selectExpr(
        f"node AS {AGENT_KEY}", "least_node AS ring_id", "size AS ring_size"
    )
