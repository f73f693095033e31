"""Lineage graph reports. Each row of `agent_data_sources` is a flow from a source object to a target object."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    greatest,
    lit,
    substring,
)

from govlake.model.tables import AGENT_KEY, DATA_CLASSES, SENSITIVITY_FLAGS
from govlake.operators import graph
from govlake.operators.components import connected_components, add_component_stats
from govlake.operators.frames import not_null
from govlake.operators.latest import latest
from govlake.operators.reach import count_by_distance
from govlake.sources.scratch import Scratch

_EDGE_COLUMNS = ("source_object_id", "target_object_id")


def explode_data_classes(flows: DataFrame) -> DataFrame:
    """Unpivot the sensitivity flags into one row per flow and flagged `data_class`."""
    stack_args = ", ".join(
        f"'{name}', {flag}" for name, flag in zip(DATA_CLASSES, SENSITIVITY_FLAGS)
    )
    unpivoted = flows.selectExpr(
        "*", f"stack({len(DATA_CLASSES)}, {stack_args}) AS (data_class, is_carried)"
    )
    return unpivoted.filter("is_carried").drop("is_carried")


def _build_edges(flows: DataFrame) -> DataFrame:
    return (
        flows.select(*_EDGE_COLUMNS).toDF("src", "dst").filter("src != dst").distinct()
    )


def cross_domain_flows(flows: DataFrame) -> DataFrame:
    """Count total and sensitive cross-domain flows for each (source, target) pair of business domains."""
    domain_cols = ["source_object_domain", "target_object_domain"]
    return (
        flows.filter(
            not_null(AGENT_KEY, "relationship_id")
            & (col(domain_cols[0]) != col(domain_cols[1]))
        )
        .groupBy(*domain_cols, AGENT_KEY, "relationship_id")
        .agg(*[bool_or(flag).alias(flag) for flag in SENSITIVITY_FLAGS])
        .groupBy(*domain_cols)
        .agg(
            count("*").alias("flow_count"),
            count_distinct(AGENT_KEY).alias("agent_count"),
            *[
                count_if(flag).alias(f"{name}_flow_count")
                for name, flag in zip(DATA_CLASSES, SENSITIVITY_FLAGS)
            ],
            count_if(coalesce(*SENSITIVITY_FLAGS).isNull()).alias(
                "undeclared_flow_count"
            ),
        )
    )


def flow_hierarchy(flows: DataFrame) -> DataFrame:
    """Resolve each flow's parent chain within its agent as ROOTED, DANGLING (missing parent) or CYCLE."""
    flow_keys = [AGENT_KEY, "relationship_id"]
    links = latest(
        flows.filter(not_null(*flow_keys)),
        flow_keys,
        ["updated_ts", "parent_relationship_id"],
    ).selectExpr(
        AGENT_KEY, "relationship_id AS node", "parent_relationship_id AS parent"
    )
    return graph.resolve_hierarchy(
        links, [AGENT_KEY], Scratch(flows.sparkSession)
    ).selectExpr(
        AGENT_KEY,
        "node AS relationship_id",
        "status AS chain_status",
        "path[0] AS root_relationship_id",
        "array_size(path) - 1 AS depth",
        "path",
    )


def sensitive_data_reach(flows: DataFrame) -> DataFrame:
    """Return the objects reachable by each sensitive data class, with the minimum hop count and nearest origin.

    Traversal starts from flows flagged for the class, and may then follow any flow of any agent.
    """
    scratch = Scratch(flows.sparkSession)
    seeds = explode_data_classes(flows.filter(not_null(*_EDGE_COLUMNS))).selectExpr(
        "data_class",
        "target_object_id AS node",
        "1 AS hops",
        "source_object_id AS origin",
    )
    reachable = graph.find_nearest_origins(
        _build_edges(flows), seeds, ["data_class"], scratch
    )
    return reachable.toDF("data_class", "object_id", "hops", "origin_object_id")


def fault_impact(flows: DataFrame, max_hops: int = 5) -> DataFrame:
    """For each source object, count the downstream objects within `max_hops` and the agents that run those flows."""
    scratch = Scratch(flows.sparkSession)
    valid_flows = flows.filter(not_null(*_EDGE_COLUMNS))
    # Model each agent as a sink node one hop from every object it reads, so a single traversal counts both objects
    # and agents. The ID prefix ('o' or 'a') distinguishes the two node types.
    edges = valid_flows.selectExpr(
        "'o' || source_object_id AS src",
        f"explode(array('o' || target_object_id, 'a' || {AGENT_KEY})) AS dst",
    )
    counts = (
        count_by_distance(
            edges.filter("src != dst").distinct(),
            max_hops,
            substring("node", 1, 1),
            scratch,
        )
        .groupBy(expr("substring(origin, 2) AS object_id"))
        .agg(
            expr(
                "sum(nodes) FILTER (WHERE kind = 'o' AND hops = 1) AS direct_object_count"
            ),
            expr("sum(nodes) FILTER (WHERE kind = 'o') AS downstream_object_count"),
            expr("max(hops) FILTER (WHERE kind = 'o') AS farthest_hops"),
            expr("sum(nodes) FILTER (WHERE kind = 'a') AS affected_agent_count"),
        )
    )
    return (
        valid_flows.selectExpr("source_object_id AS object_id")
        .distinct()
        .join(counts, "object_id", "left")
        .fillna(0)
    )


def data_estates(flows: DataFrame) -> DataFrame:
    """Label each object with its connected component (minimum object ID) and flag components with sensitive data."""
    scratch = Scratch(flows.sparkSession)
    objects = (
        flows.select(explode(array(*_EDGE_COLUMNS)).alias("node"), *SENSITIVITY_FLAGS)
        .filter(not_null("node"))
        .groupBy("node")
        .agg(bool_or(greatest(*SENSITIVITY_FLAGS, lit(False))).alias("is_sensitive"))
    )
    members = objects.join(
        connected_components(_build_edges(flows), scratch), "node", "left"
    )
    members = scratch.keep(
        members.withColumn("component", coalesce("component", "node"))
    )
    return add_component_stats(
        members, has_sensitive_data=bool_or("is_sensitive")
    ).selectExpr(
        "node AS object_id",
        "least_node AS component_id",
        "size AS component_size",
        "has_sensitive_data",
    )
