"""Reports on safeguards, compliance obligations and connections, based on each agent's latest card."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    exists,
    explode,
    expr,
    flatten,
    greatest,
    inline,
    lit,
    struct,
    transform,
)

from govlake.functions.text import endpoint
from govlake.model import sections
from govlake.model.sections import Section
from govlake.model.tables import NATURAL_KEY, SENSITIVITY_FLAGS
from govlake.operators.joins import null_safe_join
from govlake.sources.cards import (
    deduplicate_items,
    explode_section_items,
    select_latest,
    get_latest_cards,
    parse_valid_cards,
)
from govlake.sources.scratch import Scratch


def _has_flagged_item(section: Section, flag: str) -> Column:
    """Return whether any deduplicated item in the section has the flag set. Never null."""
    return coalesce(array_contains(deduplicate_items(section)[flag], True), lit(False))


def _has_items(section: Section) -> Column:
    keys = col(f"{section.name}.{section.key[0]}")
    return coalesce(exists(keys, lambda key: key.isNotNull()), lit(False))


def unguarded_sensitive_agents(deliveries: DataFrame) -> DataFrame:
    """Return agents that access sensitive data or knowledge sources and declare no guardrail."""
    flows = sections.DATA_SOURCES.only(*SENSITIVITY_FLAGS)
    knowledge = sections.KNOWLEDGE_SOURCES.only("is_sensitive")
    guardrails = sections.GUARDRAILS.only()
    exposure_cols = {flag: _has_flagged_item(flows, flag) for flag in SENSITIVITY_FLAGS}
    exposure_cols["has_sensitive_knowledge"] = _has_flagged_item(
        knowledge, "is_sensitive"
    )
    cards = parse_valid_cards(
        deliveries, sections.HEADER.only("agent_name"), flows, knowledge, guardrails
    ).withColumns(
        {
            "agent_name": col("header.agent_name"),
            "is_guarded": _has_items(guardrails),
            **exposure_cols,
        }
    )
    return (
        select_latest(cards, "agent_name", "is_guarded", *exposure_cols)
        .filter(~col("is_guarded") & greatest(*exposure_cols))
        .select(*NATURAL_KEY, "agent_name", *exposure_cols)
    )


def compliance_coverage(deliveries: DataFrame) -> DataFrame:
    """Return the in-scope agent count and the fraction with any control, per regulation and jurisdiction.

    Cards do not map controls to regulations, so coverage is per agent and not per requirement.
    """
    regulations = sections.REGULATIONS.only()
    controls = sections.CONTROLS.only()
    cards = get_latest_cards(deliveries, regulations, controls).withColumns(
        {"agent": struct(*NATURAL_KEY), "has_control": _has_items(controls)}
    )
    return aggregate_coverage(
        explode_section_items(cards, regulations, "agent", "has_control")
    )


def aggregate_coverage(obligations: DataFrame) -> DataFrame:
    """Aggregate control coverage by regulation and jurisdiction from items with `agent` and `has_control` columns."""
    return (
        obligations.groupBy("name", "jurisdiction")
        .agg(
            expr("count(DISTINCT agent) AS agents_in_scope"),
            expr(
                "count(DISTINCT agent) FILTER (WHERE has_control) AS agents_with_control"
            ),
            expr("count(DISTINCT requirement) AS requirement_count"),
        )
        .selectExpr("*", "agents_with_control / agents_in_scope AS coverage")
    )


def _build_server_reference(section: Section, item: Column) -> Column:
    """Normalize a server, tool or prompt item to a server reference struct with a common schema."""
    if section.name == sections.MCP_SERVERS.name:
        server_id, name = item["identifier"], item["name"]
    else:
        server_id = item["mcp_server_id"]
        name = lit(None).cast("string")
    return struct(
        server_id.alias("mcp_server_id"),
        lit(section.name).alias("kind"),
        name.alias("name"),
    )


def server_capabilities(deliveries: DataFrame) -> DataFrame:
    """Count the tools, prompts and resources available to each agent through each MCP server it lists.

    Resources belong to the server, so they are counted across all cards of all agents.
    """
    servers = sections.MCP_SERVERS.only("name")
    resources = sections.RESOURCES.only()
    tools = sections.TOOLS.only("mcp_server_id")
    prompts = sections.PROMPT_TEMPLATES.only("mcp_server_id")
    parsed = parse_valid_cards(deliveries, servers, tools, prompts, resources).drop(
        "payload_json_text", "payload_hash"
    )
    cards = Scratch(deliveries.sparkSession).keep(parsed)

    def build_references(section: Section) -> Column:
        return transform(
            deduplicate_items(section),
            lambda item: _build_server_reference(section, item),
        )

    all_references = flatten(
        array_compact(array(*map(build_references, (servers, tools, prompts))))
    )
    kind = col("kind")
    server_usage = (
        select_latest(cards, servers.name, tools.name, prompts.name)
        .select(*NATURAL_KEY, inline(all_references))
        .groupBy(*NATURAL_KEY, "mcp_server_id")
        .agg(
            bool_or(kind == servers.name).alias("is_listed"),
            F.max("name").alias("server_name"),
            count_if(kind == tools.name).alias("tool_count"),
            count_if(kind == prompts.name).alias("prompt_count"),
        )
        .filter("is_listed")
        .drop("is_listed")
    )
    resource_counts = explode_section_items(cards, resources).groupBy("mcp_server_id")
    resource_counts = resource_counts.agg(
        count_distinct("identifier").alias("resource_count")
    )
    return null_safe_join(server_usage, resource_counts, ["mcp_server_id"]).fillna(
        0, ["resource_count"]
    )


def endpoint_inventory(deliveries: DataFrame) -> DataFrame:
    """List the hosts that agents connect to and count the agents that embed credentials in the address."""
    servers = sections.MCP_SERVERS.only("url")
    knowledge = sections.KNOWLEDGE_SOURCES.only("connection_string")
    return aggregate_by_host(
        get_latest_cards(deliveries, servers, knowledge)
        .selectExpr(
            *NATURAL_KEY,
            """stack(2, 'server', mcp_servers.url, 'knowledge', knowledge_sources.connection_string)
            AS (endpoint_kind, addresses)""",
        )
        .withColumn("address", explode(array_compact("addresses")))
    )


def aggregate_by_host(addresses: DataFrame) -> DataFrame:
    """Count agents by endpoint kind, scheme and host from rows with the natural key, `endpoint_kind` and `address`."""
    group_cols = ["endpoint_kind", "scheme", "host"]
    return (
        addresses.withColumn("endpoint", endpoint(col("address")))
        .select(*NATURAL_KEY, "endpoint_kind", "endpoint.*")
        .groupBy(*NATURAL_KEY, *group_cols)
        .agg(bool_or("has_credentials").alias("has_credentials"))
        .groupBy(*group_cols)
        .agg(
            count("*").alias("agent_count"),
            count_if("has_credentials").alias("agents_with_credentials"),
        )
    )
