"""The 25 published tables of the raw, core and curated layers."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

SCORE_TYPE = DecimalType(10, 2)

# Agent IDs are specific to a source system, so each natural key maps to one surrogate key.
NATURAL_KEY = ("source_system", "agent_id")
AGENT_KEY = "agent_internal_id"

DATA_CLASSES = ("pii", "phi", "pci")
SENSITIVITY_FLAGS = tuple(f"contains_{data_class}" for data_class in DATA_CLASSES)


@dataclass(frozen=True)
class Table:
    """A table definition. `day_of` names the timestamp column used to partition by UTC date, if any."""

    layer: str
    name: str
    schema: StructType = field(compare=False, repr=False)
    day_of: str | None

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()


def _infer_column_type(name: str) -> DataType:
    if name.endswith(("_ts", "_at")):
        return TimestampType()
    if name.endswith("_count"):
        return LongType()
    if name.endswith("_score"):
        return SCORE_TYPE
    if name.startswith(("is_", "contains_")) or name.endswith("_flag"):
        return BooleanType()
    return StringType()


def build_schema(column_names: str, **type_overrides: DataType) -> StructType:
    """Build a schema of nullable columns in the given order, inferring types from names unless overridden."""
    return StructType(
        [
            StructField(name, type_overrides.get(name, _infer_column_type(name)))
            for name in column_names.split()
        ]
    )


def define_table(
    layer: str,
    name: str,
    column_names: str,
    day_of: str | None = "created_ts",
    **type_overrides: DataType,
) -> Table:
    return Table(layer, name, build_schema(column_names, **type_overrides), day_of)


# Table names, column names and column order are the published interface that SQL users rely on.

RAW_CARDS = define_table(
    "raw",
    "agent_card_json",
    """ingest_id source_file_name source_file_path source_system agent_id card_version payload_json_text
    payload_hash ingestion_run_id ingested_at is_valid_json load_status load_error_message""",
    day_of="ingested_at",
)
INGESTION_LOG = define_table(
    "raw",
    "ingestion_log",
    """ingestion_run_id pipeline_name pipeline_version source_system file_count record_count success_count
    failure_count started_at completed_at status error_summary created_at""",
    day_of="created_at",
)

AGENTS = define_table(
    "core",
    "agents",
    """agent_id agent_name agent_description protocol_version preferred_transport supports_auth_ext_card
    card_version source_hash source_system record_hash valid_from_ts valid_to_ts is_current created_ts
    updated_ts agent_internal_id""",
    supports_auth_ext_card=BooleanType(),
)
AI_MODELS = define_table(
    "core",
    "agent_ai_models",
    """ai_model_id agent_id model_name model_provider model_version model_type is_primary_model usage_role
    created_ts updated_ts owner department_executive description agent_internal_id""",
)
AI_USE_CASES = define_table(
    "core",
    "agent_ai_use_cases",
    """agent_id identifier name description proposed_by owner function problem_statement expected_benefits
    priority status created_ts updated_ts agent_internal_id agent_risk_exposure_are no_of_associated_agents
    inherent_risk_classification residual_risk_classification agent_risk_tier_art blended_risk_score
    inherent_risk_classification_score residual_risk_classification_score solution_approach""",
    agent_risk_exposure_are=SCORE_TYPE,
    no_of_associated_agents=IntegerType(),
)
BUSINESS_APPLICATIONS = define_table(
    "core",
    "agent_business_applications",
    """business_application_id agent_id application_name application_type owning_team business_owner
    environment_name criticality integration_role created_ts updated_ts agent_internal_id""",
)
BUSINESS_PROCESSES = define_table(
    "core",
    "agent_business_processes",
    """business_process_id agent_id process_name process_stage process_owner business_function criticality
    integration_role created_ts updated_ts agent_internal_id""",
)
CONFIGURATIONS = define_table(
    "core",
    "agent_configurations",
    """agent_id access_scope memory_type data_freshness_policy autonomy_level reasoning_model
    human_in_the_loop_flag execution_mode record_hash valid_from_ts valid_to_ts is_current created_ts
    updated_ts agent_internal_id""",
)
CONTROLS = define_table(
    "core",
    "agent_controls",
    "agent_id identifier name objective domain created_ts updated_ts agent_internal_id",
)
DATA_SOURCES = define_table(
    "core",
    "agent_data_sources",
    """agent_id access_level contains_pii contains_phi contains_pci created_ts updated_ts relationship_id
    parent_relationship_id source_object_id source_object_domain source_object_name source_object_type
    target_object_id target_object_domain target_object_name target_object_type agent_internal_id""",
)
GOVERNANCE_EVENTS = define_table(
    "core",
    "agent_governance_events",
    "governance_event_id agent_id event_type event_ts actor_name status notes created_ts agent_internal_id",
)
GUARDRAILS = define_table(
    "core",
    "agent_guardrails",
    "agent_id name description model created_ts updated_ts agent_internal_id",
)
IDENTIFICATIONS = define_table(
    "core",
    "agent_identifications",
    """agent_id goal_orientation role instruction owner environment tags governance_status reviewer
    cost_center is_current created_ts updated_ts agent_internal_id""",
    tags=ArrayType(StringType()),
)
KNOWLEDGE_SOURCES = define_table(
    "core",
    "agent_knowledge_sources",
    """agent_id identifier name access_mechanism description source_type connection_string format
    refresh_frequency is_sensitive owner status created_ts updated_ts agent_internal_id""",
)
LLM_MODELS = define_table(
    "core",
    "agent_llm_models",
    "agent_id name version_number created_ts updated_ts agent_internal_id",
)
MCP_SERVERS = define_table(
    "core",
    "agent_mcp_servers",
    """agent_id name url version_number status last_updated_ts created_ts updated_ts agent_internal_id
    identifier source_hash""",
)
MEMORIES = define_table(
    "core",
    "agent_memories",
    "agent_id identifier name type status description created_ts updated_ts agent_internal_id",
)
PHYSICAL_AI = define_table(
    "core",
    "agent_physical_ai",
    "agent_id identifier name type sensory_input_source created_ts updated_ts agent_internal_id",
)
PROMPT_TEMPLATES = define_table(
    "core",
    "agent_prompt_templates",
    "agent_id identifier name description created_ts updated_ts agent_internal_id mcp_server_id arguments",
)
REGULATIONS = define_table(
    "core",
    "agent_regulations_or_frameworks",
    "agent_id name type regulatory_authority jurisdiction requirement created_ts updated_ts agent_internal_id",
)
RESOURCES = define_table(
    "core",
    "agent_resource",
    "identifier mcp_server_id name description uri_template mime_type type tags version created_ts updated_ts",
    day_of=None,
)
RISK_ASSESSMENTS = define_table(
    "core",
    "agent_risk_assessments",
    """risk_assessment_id agent_id assessment_name assessor_name assessment_ts blended_risk_score
    blended_risk_class aivss_score aivss_class regulatory_risk_score regulatory_risk_class state_name
    record_hash valid_from_ts valid_to_ts is_current created_ts updated_ts agent_internal_id summary""",
)
TOOLS = define_table(
    "core",
    "agent_tools",
    """tool_id agent_id tool_name tool_description delegation_possible allowed_delegates input_schema_json_text
    output_schema_json_text default_config_json_text created_ts updated_ts agent_internal_id mcp_server_id""",
    delegation_possible=BooleanType(),
)

AGENT_360 = define_table(
    "curated",
    "agent_360",
    """agent_id agent_name agent_description autonomy_level memory_type reasoning_model tool_count
    data_source_count business_application_count business_process_count ai_model_count primary_ai_model_name
    primary_ai_model_provider contains_pii contains_phi contains_pci latest_risk_score latest_risk_class
    latest_event_status snapshot_ts agent_internal_id summary""",
    day_of="snapshot_ts",
)
RISK_DASHBOARD = define_table(
    "curated",
    "agent_risk_dashboard",
    """agent_id agent_internal_id agent_name assessment_ts blended_risk_score blended_risk_class aivss_score
    aivss_class regulatory_risk_score regulatory_risk_class state_name primary_ai_model_name
    business_application_count business_process_count snapshot_ts""",
    day_of="snapshot_ts",
)

LAYERS = ("raw", "core", "curated")
PUBLISHED_TABLES = (
    RAW_CARDS,
    INGESTION_LOG,
    AGENTS,
    AI_MODELS,
    AI_USE_CASES,
    BUSINESS_APPLICATIONS,
    BUSINESS_PROCESSES,
    CONFIGURATIONS,
    CONTROLS,
    DATA_SOURCES,
    GOVERNANCE_EVENTS,
    GUARDRAILS,
    IDENTIFICATIONS,
    KNOWLEDGE_SOURCES,
    LLM_MODELS,
    MCP_SERVERS,
    MEMORIES,
    PHYSICAL_AI,
    PROMPT_TEMPLATES,
    REGULATIONS,
    RESOURCES,
    RISK_ASSESSMENTS,
    TOOLS,
    AGENT_360,
    RISK_DASHBOARD,
)
