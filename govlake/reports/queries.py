"""Query entry points that run each report against an input directory."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from govlake import defaults, facts, identity
from govlake.model import sections
from govlake.model.feeds import (
    ASSESSMENT_FEED,
    CARD_DELIVERIES,
    EXPORTED_TABLES,
    GOVERNANCE_FEED,
)
from govlake.model.tables import (
    AGENTS,
    AI_MODELS,
    AI_USE_CASES,
    BUSINESS_APPLICATIONS,
    BUSINESS_PROCESSES,
    CONFIGURATIONS,
    DATA_SOURCES,
    IDENTIFICATIONS,
    TOOLS,
    Table,
)
from govlake.reports import (
    changes,
    delegation,
    governance,
    integrity,
    interfaces,
    inventory,
    lineage,
    posture,
    risk,
    stewardship,
)
from govlake.sources.cards import parse_valid_cards
from govlake.sources.dataset import Dataset, read_inputs


def _read_tables_by_name(
    spark: SparkSession, sf_dir: str, *tables: Table
) -> dict[str, DataFrame]:
    return {table.name: Dataset(spark, sf_dir).read(table) for table in tables}


def _read_agent_risk(spark: SparkSession, sf_dir: str) -> DataFrame:
    return facts.get_latest_risk(*read_inputs(spark, sf_dir, ASSESSMENT_FEED))


def _read_delegation_links(spark: SparkSession, sf_dir: str) -> DataFrame:
    return delegation.delegation_links(*read_inputs(spark, sf_dir, TOOLS, AGENTS))


def current_agent_inventory(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the current version of each agent with its configuration and ownership."""
    return inventory.current_inventory(
        *read_inputs(spark, sf_dir, AGENTS, CONFIGURATIONS, IDENTIFICATIONS)
    )


def agents_as_of(
    spark: SparkSession, sf_dir: str, as_of: datetime = defaults.FEBRUARY_START
) -> DataFrame:
    """Return a point-in-time snapshot of each agent and its configuration."""
    return inventory.inventory_as_of(
        *read_inputs(spark, sf_dir, AGENTS, CONFIGURATIONS), as_of
    )


def snapshot_diff(
    spark: SparkSession,
    sf_dir: str,
    earlier: datetime = defaults.FEBRUARY_START,
    later: datetime = defaults.MARCH_START,
) -> DataFrame:
    """Classify agents as added, removed, changed or unchanged between two snapshots."""
    inputs = read_inputs(spark, sf_dir, AGENTS, CONFIGURATIONS, GOVERNANCE_FEED)
    return inventory.snapshot_diff(
        *[inventory.inventory_snapshot(*inputs, as_of) for as_of in (earlier, later)]
    )


def config_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return field-level configuration changes with their old and new values."""
    return inventory.config_changes(*read_inputs(spark, sf_dir, CONFIGURATIONS))


def audit_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return agents whose stored agent or configuration history is invalid."""
    return inventory.invalid_histories(
        _read_tables_by_name(spark, sf_dir, AGENTS, CONFIGURATIONS)
    )


def model_usage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the agents that depend on each model provider, model and version."""
    return inventory.model_usage(*read_inputs(spark, sf_dir, AI_MODELS))


def redundant_agents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return pairs of agents with near-duplicate tool sets."""
    return inventory.redundant_agents(*read_inputs(spark, sf_dir, TOOLS))


def assign_internal_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign a stable internal ID to every agent in the inventory or any feed, preserving existing IDs."""
    agents, deliveries, *feeds = read_inputs(
        spark, sf_dir, AGENTS, CARD_DELIVERIES, ASSESSMENT_FEED, GOVERNANCE_FEED
    )
    return identity.assign_internal_ids(agents, [parse_valid_cards(deliveries), *feeds])


def orphan_references(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count orphaned agent, parent-flow and server references per table."""
    inputs = _read_tables_by_name(
        spark,
        sf_dir,
        *EXPORTED_TABLES,
        ASSESSMENT_FEED,
        GOVERNANCE_FEED,
        CARD_DELIVERIES,
    )
    agents = inputs.pop(AGENTS.name)
    deliveries = inputs.pop(CARD_DELIVERIES.name)
    return integrity.orphan_counts(agents, inputs, deliveries)


def shadow_agents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return agents that are active in a feed but missing from the inventory."""
    inputs = read_inputs(
        spark, sf_dir, AGENTS, CARD_DELIVERIES, ASSESSMENT_FEED, GOVERNANCE_FEED
    )
    return stewardship.shadow_agents(*inputs)


def shared_asset_conflicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return shared tools, models, applications, processes and use cases with conflicting values across agents."""
    asset_sections = (
        sections.TOOLS.only("tool_name", "mcp_server_id"),
        sections.AI_MODELS.only("model_name", "model_provider", "model_version"),
        sections.BUSINESS_APPLICATIONS.only(
            "application_name", "business_owner", "criticality"
        ),
        sections.BUSINESS_PROCESSES.only(
            "process_name", "process_owner", "criticality"
        ),
        sections.AI_USE_CASES.only("name", "priority", "status"),
    )
    return stewardship.asset_conflicts(
        {
            section: Dataset(spark, sf_dir).read(section.table)
            for section in asset_sections
        }
    )


def event_feed_health(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count duplicate, late and incomplete governance events by source system and day."""
    return stewardship.event_feed_health(*read_inputs(spark, sf_dir, GOVERNANCE_FEED))


def detect_source_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify incoming agents as new, changed or unchanged relative to the stored inventory."""
    return changes.source_changes(*read_inputs(spark, sf_dir, CARD_DELIVERIES, AGENTS))


def detect_server_changes(
    spark: SparkSession, sf_dir: str, cutoff: datetime = defaults.MID_MARCH
) -> DataFrame:
    """Return the MCP servers that agents added, changed or removed between two loads."""
    return changes.server_changes(*read_inputs(spark, sf_dir, CARD_DELIVERIES), cutoff)


def capability_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report when each agent added or removed a tool, model, data flow, guardrail or control."""
    return changes.capability_changes(*read_inputs(spark, sf_dir, CARD_DELIVERIES))


def risk_trend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each agent's risk trend across consecutive assessments."""
    return risk.risk_trend(*read_inputs(spark, sf_dir, ASSESSMENT_FEED))


def risk_reduction(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure how much controls reduce use-case risk, by inherent and residual class."""
    return risk.risk_reduction(*read_inputs(spark, sf_dir, AI_USE_CASES))


def risk_by_ownership(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Roll up current risk by environment, cost centre and owner, with subtotals."""
    return risk.risk_by_ownership(
        *read_inputs(spark, sf_dir, AGENTS, IDENTIFICATIONS),
        _read_agent_risk(spark, sf_dir),
    )


def business_exposure(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the agents that each business application and process depends on, by risk class."""
    inputs = read_inputs(
        spark, sf_dir, AGENTS, BUSINESS_APPLICATIONS, BUSINESS_PROCESSES
    )
    return risk.business_exposure(*inputs, _read_agent_risk(spark, sf_dir))


def top_risk_agents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 20 current agents by risk score, overall and per source system."""
    return risk.top_risk_agents(
        *read_inputs(spark, sf_dir, AGENTS), _read_agent_risk(spark, sf_dir)
    )


def risk_score_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the approximate p50, p90 and p99 of each risk score by source system and month."""
    return risk.score_quantiles(*read_inputs(spark, sf_dir, ASSESSMENT_FEED))


def events_with_config(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join each governance event to its agent's configuration as of the event time."""
    return governance.events_with_config(
        *read_inputs(spark, sf_dir, GOVERNANCE_FEED, CONFIGURATIONS)
    )


def time_in_status(
    spark: SparkSession, sf_dir: str, report_time: datetime = defaults.QUARTER_END
) -> DataFrame:
    """Compute the time each agent spent in each governance status."""
    return governance.time_in_status(
        *read_inputs(spark, sf_dir, GOVERNANCE_FEED), report_time
    )


def incident_episodes(
    spark: SparkSession, sf_dir: str, report_time: datetime = defaults.QUARTER_END
) -> DataFrame:
    """Return the intervals in which each agent had an open incident, with their durations."""
    return governance.incident_episodes(
        *read_inputs(spark, sf_dir, GOVERNANCE_FEED), report_time
    )


def unapproved_deployments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return deployments without a prior approving review."""
    return governance.unapproved_deployments(
        *read_inputs(spark, sf_dir, GOVERNANCE_FEED)
    )


def overdue_reviews(
    spark: SparkSession, sf_dir: str, report_time: datetime = defaults.QUARTER_END
) -> DataFrame:
    """Return current agents whose approval is missing, predates a configuration change, or has expired."""
    return governance.overdue_reviews(
        *read_inputs(spark, sf_dir, AGENTS, CONFIGURATIONS, ASSESSMENT_FEED),
        report_time,
    )


def oversight_gaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return high-risk production agents that run without human oversight."""
    tables = (
        AGENTS,
        CONFIGURATIONS,
        IDENTIFICATIONS,
        BUSINESS_APPLICATIONS,
        BUSINESS_PROCESSES,
    )
    return governance.oversight_gaps(
        *read_inputs(spark, sf_dir, *tables), _read_agent_risk(spark, sf_dir)
    )


def approx_active_agents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate distinct agents and actors per governance activity type over a trailing one-week window."""
    return governance.active_participants(*read_inputs(spark, sf_dir, GOVERNANCE_FEED))


def unguarded_sensitive_agents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return agents that access sensitive data or knowledge sources and declare no guardrail."""
    return posture.unguarded_sensitive_agents(
        *read_inputs(spark, sf_dir, CARD_DELIVERIES)
    )


def compliance_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count in-scope agents and those with a control, per regulation and jurisdiction."""
    return posture.compliance_coverage(*read_inputs(spark, sf_dir, CARD_DELIVERIES))


def mcp_capabilities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the tools, prompts and resources available to each agent through each of its MCP servers."""
    return posture.server_capabilities(*read_inputs(spark, sf_dir, CARD_DELIVERIES))


def endpoint_inventory(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the hosts that agents connect to, without exposing credentials."""
    return posture.endpoint_inventory(*read_inputs(spark, sf_dir, CARD_DELIVERIES))


def normalize_tags(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Normalize, deduplicate and sort the tags of agents and server resources."""
    return interfaces.normalized_tags(
        *read_inputs(spark, sf_dir, IDENTIFICATIONS, CARD_DELIVERIES)
    )


def tool_parameters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one row per input or output parameter of each tool."""
    return interfaces.tool_parameters(*read_inputs(spark, sf_dir, TOOLS))


def prompt_arguments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one row per argument of each agent's prompt templates."""
    return interfaces.prompt_arguments(*read_inputs(spark, sf_dir, CARD_DELIVERIES))


def cross_domain_flows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count total and sensitive data flows between business domains."""
    return lineage.cross_domain_flows(*read_inputs(spark, sf_dir, DATA_SOURCES))


def lineage_hierarchy(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Resolve each data flow's parent chain, flagging missing parents and cycles."""
    return lineage.flow_hierarchy(*read_inputs(spark, sf_dir, DATA_SOURCES))


def sensitive_data_reach(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return every data object reachable by personal, health or payment-card data."""
    return lineage.sensitive_data_reach(*read_inputs(spark, sf_dir, DATA_SOURCES))


def lineage_impact(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the objects and agents within five hops that a fault in each data object would affect."""
    return lineage.fault_impact(*read_inputs(spark, sf_dir, DATA_SOURCES))


def lineage_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the connected components of the lineage graph."""
    return lineage.data_estates(*read_inputs(spark, sf_dir, DATA_SOURCES))


def delegation_reach(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the agents that each agent can delegate to within five hops."""
    return delegation.delegation_reach(_read_delegation_links(spark, sf_dir))


def delegated_sensitive_access(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return agents that can access a sensitive data class only through delegation."""
    return delegation.delegated_sensitive_access(
        _read_delegation_links(spark, sf_dir), *read_inputs(spark, sf_dir, DATA_SOURCES)
    )


def delegation_cycles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return groups of agents that form cycles in the delegation graph."""
    return delegation.delegation_rings(_read_delegation_links(spark, sf_dir))
