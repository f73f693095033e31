"""The agent card schema: maps each section of the JSON document to its core table.

Card fields have the same names as their target columns, so each section derives its fields from its table.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql.types import ArrayType, DataType, StructField, StructType

from govlake.model import tables
from govlake.model.tables import Table

USE_CASE_ROLLUPS = (
    "no_of_associated_agents",
    "agent_risk_exposure_are",
    "agent_risk_tier_art",
    "blended_risk_score",
)

# Columns derived by the load jobs rather than read from a section.
_COMPUTED_COLUMNS = {
    *tables.NATURAL_KEY,
    tables.AGENT_KEY,
    "source_hash",
    "record_hash",
    "valid_from_ts",
    "valid_to_ts",
    "is_current",
    "created_ts",
    "updated_ts",
    *USE_CASE_ROLLUPS,
}


@dataclass(frozen=True)
class Section:
    """A card section: an array of items identified by `key`, or a single object if there is no key.

    The first key field is required for each item; the remaining key fields are nullable.
    """

    name: str
    table: Table
    key: tuple[str, ...]
    fields: tuple[str, ...]
    field_type: DataType | None = None

    @property
    def values(self) -> tuple[str, ...]:
        return tuple(name for name in self.fields if name not in self.key)

    @property
    def version_start(self) -> str:
        """The column holding a version's start timestamp, for single-object sections."""
        return (
            "valid_from_ts" if "valid_from_ts" in self.table.columns else "created_ts"
        )

    @property
    def item_type(self) -> StructType:
        if self.field_type is not None:
            return StructType(
                [StructField(name, self.field_type) for name in self.fields]
            )
        return StructType([self.table.schema[name] for name in self.fields])

    @property
    def data_type(self) -> DataType:
        return ArrayType(self.item_type) if self.key else self.item_type

    def only(self, *value_fields: str) -> Section:
        """Return a copy pruned to the key and `value_fields`, so other fields are never parsed or shuffled."""
        return replace(self, fields=(*self.key, *value_fields))

    def read_as(self, field_type: DataType) -> Section:
        """Return a copy that parses every field as `field_type` instead of its target column's type."""
        return replace(self, field_type=field_type)


def _build_section(name: str, table: Table, *key: str) -> Section:
    return Section(
        name,
        table,
        key,
        tuple(column for column in table.columns if column not in _COMPUTED_COLUMNS),
    )


# Header fields are at the top level of the card.
HEADER = _build_section("header", tables.AGENTS)
CONFIGURATION = _build_section("configuration", tables.CONFIGURATIONS)
IDENTIFICATION = _build_section("identification", tables.IDENTIFICATIONS)

TOOLS = _build_section("tools", tables.TOOLS, "tool_id")
AI_MODELS = _build_section("ai_models", tables.AI_MODELS, "ai_model_id")
LLM_MODELS = _build_section("llm_models", tables.LLM_MODELS, "name", "version_number")
AI_USE_CASES = _build_section("ai_use_cases", tables.AI_USE_CASES, "identifier")
BUSINESS_APPLICATIONS = _build_section(
    "business_applications", tables.BUSINESS_APPLICATIONS, "business_application_id"
)
BUSINESS_PROCESSES = _build_section(
    "business_processes", tables.BUSINESS_PROCESSES, "business_process_id"
)
DATA_SOURCES = _build_section("data_sources", tables.DATA_SOURCES, "relationship_id")
KNOWLEDGE_SOURCES = _build_section(
    "knowledge_sources", tables.KNOWLEDGE_SOURCES, "identifier"
)
MCP_SERVERS = _build_section("mcp_servers", tables.MCP_SERVERS, "identifier")
PROMPT_TEMPLATES = _build_section(
    "prompt_templates", tables.PROMPT_TEMPLATES, "identifier"
)
MEMORIES = _build_section("memories", tables.MEMORIES, "identifier")
PHYSICAL_AI = _build_section("physical_ai", tables.PHYSICAL_AI, "identifier")
GUARDRAILS = _build_section("guardrails", tables.GUARDRAILS, "name")
CONTROLS = _build_section("controls", tables.CONTROLS, "identifier")
REGULATIONS = _build_section(
    "regulations", tables.REGULATIONS, "name", "jurisdiction", "requirement"
)

# Resources are nested in each `mcp_servers` item, whose identifier is their `mcp_server_id`.
RESOURCES = _build_section("resources", tables.RESOURCES, "mcp_server_id", "identifier")

ALL = (
    HEADER,
    CONFIGURATION,
    IDENTIFICATION,
    TOOLS,
    AI_MODELS,
    LLM_MODELS,
    AI_USE_CASES,
    BUSINESS_APPLICATIONS,
    BUSINESS_PROCESSES,
    DATA_SOURCES,
    KNOWLEDGE_SOURCES,
    MCP_SERVERS,
    PROMPT_TEMPLATES,
    MEMORIES,
    PHYSICAL_AI,
    GUARDRAILS,
    CONTROLS,
    REGULATIONS,
    RESOURCES,
)
