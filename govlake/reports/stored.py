"""Reports on safeguards, compliance obligations and connections that read a lake's core tables instead of cards."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from govlake import facts
from govlake.model import sections, tables
from govlake.model.sections import Section
from govlake.model.tables import AGENT_KEY, NATURAL_KEY, SENSITIVITY_FLAGS
from govlake.operators.frames import not_null, union_all
from govlake.operators.joins import null_safe_join
from govlake.reports import interfaces, posture
from govlake.sources.lake import Lake, LakeReader


def _read_current_agents(lake: Lake, *columns: str) -> DataFrame:
    return facts.get_current_version(lake.read(tables.AGENTS), *NATURAL_KEY, *columns)


def _read_current_items(lake: Lake, section: Section) -> DataFrame:
    """Read the child table rows that have a non-null key and belong to a current agent, adding its natural key."""
    items = lake.read(section.table).filter(not_null(section.key[0])).drop("agent_id")
    return null_safe_join(items, _read_current_agents(lake), [AGENT_KEY], "inner")


def _read_servers(lake: Lake) -> DataFrame:
    """Read each current agent's MCP servers, with each server's resource count across all agents."""
    resource_counts = (
        lake.read(tables.RESOURCES)
        .groupBy("mcp_server_id")
        .agg(count("identifier").alias("resource_count"))
    )
    servers = _read_current_items(lake, sections.MCP_SERVERS).withColumnsRenamed(
        {"identifier": "mcp_server_id"}
    )
    return null_safe_join(servers, resource_counts, ["mcp_server_id"])


def posture_summary(lake: Lake) -> DataFrame:
    """Count each current agent's safeguards, compliance obligations and connected assets by type."""
    sections_to_count = {
        "guardrail_count": sections.GUARDRAILS,
        "regulation_count": sections.REGULATIONS,
        "llm_model_count": sections.LLM_MODELS,
        "control_count": sections.CONTROLS,
        "memory_count": sections.MEMORIES,
        "device_count": sections.PHYSICAL_AI,
        "prompt_count": sections.PROMPT_TEMPLATES,
        "server_count": sections.MCP_SERVERS,
        "knowledge_count": sections.KNOWLEDGE_SOURCES,
    }
    links = {
        name: (lake.read(section.table), section.key[0])
        for name, section in sections_to_count.items()
    }
    links["sensitive_knowledge_count"] = (
        lake.read(tables.KNOWLEDGE_SOURCES).filter("is_sensitive"),
        "identifier",
    )
    resource_counts = (
        _read_servers(lake)
        .groupBy(AGENT_KEY)
        .agg(F.sum("resource_count").alias("resource_count"))
    )
    summary = facts.with_asset_counts(_read_current_agents(lake), **links).join(
        resource_counts, AGENT_KEY, "left"
    )
    return summary.fillna(0, ["resource_count"]).drop(AGENT_KEY)


def unguarded_sensitive_agents(lake: Lake) -> DataFrame:
    """Return agents that access sensitive data or knowledge sources and have no guardrail."""
    exposure_cols = [*SENSITIVITY_FLAGS, "has_sensitive_knowledge"]
    knowledge = lake.read(tables.KNOWLEDGE_SOURCES).selectExpr(
        AGENT_KEY, "is_sensitive AS has_sensitive_knowledge"
    )
    flags = union_all(
        [
            lake.read(tables.DATA_SOURCES).select(AGENT_KEY, *SENSITIVITY_FLAGS),
            knowledge,
        ]
    )
    sensitive_agents = (
        flags.filter(" OR ".join(exposure_cols))
        .groupBy(AGENT_KEY)
        .agg(*map(facts.any_true, exposure_cols))
    )
    guarded_agents = lake.read(tables.GUARDRAILS).select(AGENT_KEY).distinct()
    agents = (
        _read_current_agents(lake, "agent_name")
        .join(sensitive_agents, AGENT_KEY)
        .join(guarded_agents, AGENT_KEY, "left_anti")
    )
    return agents.select(*NATURAL_KEY, "agent_name", *exposure_cols)


def compliance_coverage(lake: Lake) -> DataFrame:
    """Return the in-scope agent count and the fraction with any control, per regulation and jurisdiction."""
    agents_with_controls = (
        lake.read(tables.CONTROLS)
        .select(AGENT_KEY, lit(True).alias("has_control"))
        .distinct()
    )
    obligations = null_safe_join(
        _read_current_items(lake, sections.REGULATIONS),
        agents_with_controls,
        [AGENT_KEY],
    )
    return posture.aggregate_coverage(obligations.withColumnRenamed(AGENT_KEY, "agent"))


def server_capabilities(lake: Lake) -> DataFrame:
    """Count the tools, prompts and resources available to each agent through each MCP server it lists."""
    servers = _read_servers(lake)
    tables_to_count = {
        "tool_count": tables.TOOLS,
        "prompt_count": tables.PROMPT_TEMPLATES,
    }
    for name, table in tables_to_count.items():
        server_usage = (
            lake.read(table)
            .groupBy(AGENT_KEY, "mcp_server_id")
            .agg(count("*").alias(name))
        )
        servers = servers.join(server_usage, [AGENT_KEY, "mcp_server_id"], "left")
    return servers.selectExpr(
        *NATURAL_KEY,
        "mcp_server_id",
        "name AS server_name",
        *tables_to_count,
        "resource_count",
    ).fillna(0)


def endpoint_inventory(lake: Lake) -> DataFrame:
    """List the hosts that agents connect to. For duplicate keys in a card, only the last item is stored and counted."""
    endpoint_sources = (
        ("server", sections.MCP_SERVERS, "url"),
        ("knowledge", sections.KNOWLEDGE_SOURCES, "connection_string"),
    )
    addresses = union_all(
        _read_current_items(lake, section).selectExpr(
            *NATURAL_KEY, f"'{kind}' AS endpoint_kind", f"{column} AS address"
        )
        for kind, section, column in endpoint_sources
    )
    return posture.aggregate_by_host(addresses.filter(not_null("address")))


def tool_parameters(lake: Lake) -> DataFrame:
    """Return one row per input or output parameter of each tool."""
    return interfaces.tool_parameters(lake.read(tables.TOOLS))


def prompt_arguments(lake: Lake) -> DataFrame:
    """Return one row per argument of each agent's prompt templates."""
    return interfaces.explode_prompt_arguments(
        _read_current_items(lake, sections.PROMPT_TEMPLATES)
    )


REPORTS: dict[str, Callable[[Lake], DataFrame]] = {
    "lake_posture_report": posture_summary,
    "unguarded_sensitive_agents": unguarded_sensitive_agents,
    "compliance_coverage": compliance_coverage,
    "mcp_capabilities": server_capabilities,
    "endpoint_inventory": endpoint_inventory,
    "tool_parameters": tool_parameters,
    "prompt_arguments": prompt_arguments,
}


def run_report(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Run the named report from `REPORTS` against the lake at `root`, without writing to the lake."""
    if name not in REPORTS:
        raise ValueError(
            f"{name} does not run on a lake. Those that do: {', '.join(REPORTS)}."
        )
    return REPORTS[name](LakeReader(spark, root))
