"""Query entry points that run the batch jobs on an input directory.

Each query runs its job in a temporary lake and returns the stored result.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import date, datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from govlake import defaults, facts
from govlake.functions.times import timestamp_literal
from govlake.identity import build_id_registry
from govlake.model import sections, support, tables
from govlake.model.feeds import (
    ASSESSMENT_FEED,
    CARD_DELIVERIES,
    EXPORTED_TABLES,
    GOVERNANCE_FEED,
)
from govlake.model.sections import Section
from govlake.model.tables import AGENT_KEY, NATURAL_KEY, Table
from govlake.operators.joins import null_safe_join
from govlake.plans import (
    export,
    feeds,
    ingest,
    maintenance,
    migrate,
    normalize,
    publish,
    repair,
    revert,
)
from govlake.plans.catalog import Catalog
from govlake.plans.conformance import check_card_values
from govlake.plans.refresh import refresh
from govlake.reports.stored import run_report
from govlake.sources.cards import validate_cards
from govlake.sources.dataset import Dataset
from govlake.sources.lake import Lake

_AUDIT_TIMESTAMP_COLUMNS = ("created_ts", "updated_ts")
_VERSION_END_COLUMNS = ("valid_to_ts", "is_current")


def _init_dataset_and_lake(
    spark: SparkSession, sf_dir: str, *seed_tables: Table
) -> tuple[Dataset, Lake]:
    """Return the input dataset and a temporary lake seeded with the given tables from it."""
    dataset = Dataset(spark, sf_dir)
    lake = Lake.temporary(spark)
    maintenance.import_tables(lake, dataset, seed_tables)
    return dataset, lake


def _get_available_catalog(lake: Lake) -> Catalog:
    """Return a catalog with the default namespaces, adding a unique prefix if any of them already exist."""
    default_catalog = Catalog(lake)
    namespace_exists = any(
        lake.spark.catalog.databaseExists(default_catalog.namespace(layer))
        for layer in tables.LAYERS
    )
    return (
        Catalog(lake, prefix=f"tmp_{uuid4().hex[:12]}_")
        if namespace_exists
        else default_catalog
    )


def bootstrap_catalog(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Install the catalog, write the tools, reinstall over the existing data, and list the installed tables."""
    dataset, lake = _init_dataset_and_lake(spark, sf_dir)
    catalog = _get_available_catalog(lake)
    catalog.install()
    lake.append(tables.TOOLS, dataset.read(tables.TOOLS))
    catalog.install()
    return catalog.installed_tables()


def ingest_cards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest card deliveries into the raw layer and return its rows without the payloads."""
    dataset, lake = _init_dataset_and_lake(spark, sf_dir)
    ingest.ingest_raw_cards(lake, dataset.read(CARD_DELIVERIES))
    return lake.read(tables.RAW_CARDS).drop("payload_json_text")


def ingestion_log(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return counts, timestamps, status and errors for each collection run and source system."""
    dataset, lake = _init_dataset_and_lake(spark, sf_dir)
    validation_results = validate_cards(dataset.read(CARD_DELIVERIES)).select(
        "ingest_id",
        *ingest.RUN_KEY,
        "source_file_path",
        "ingested_at",
        "load_error_message",
    )
    ingest.log_runs(lake, validation_results.distinct(), "ingest_cards")
    return lake.read(tables.INGESTION_LOG).drop(
        "pipeline_name", "pipeline_version", "created_at"
    )


def conform_card_fields(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count card values that do not conform to their column's type, by source system and field."""
    dataset, lake = _init_dataset_and_lake(spark, sf_dir)
    return check_card_values(lake, dataset.read(CARD_DELIVERIES))


def normalize_cards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the 19 card-derived tables in one job and return row and agent counts for each."""
    lake = _load_sections(spark, sf_dir, *sections.ALL)
    return maintenance.compute_table_counts(
        {section.table.name: lake.read(section.table) for section in sections.ALL}
    )


def _load_sections(spark: SparkSession, sf_dir: str, *parts: Section) -> Lake:
    dataset, lake = _init_dataset_and_lake(spark, sf_dir)
    normalize.load_cards(lake, dataset.read(CARD_DELIVERIES), parts)
    return lake


def _load_and_read_section(
    spark: SparkSession, sf_dir: str, section: Section, *columns: str
) -> DataFrame:
    return normalize.read_with_source_system(
        _load_sections(spark, sf_dir, section), section
    ).select(*NATURAL_KEY, *columns)


def _load_and_read_items(
    spark: SparkSession, sf_dir: str, section: Section, *value_columns: str
) -> DataFrame:
    return _load_and_read_section(
        spark,
        sf_dir,
        section,
        *section.key,
        *(value_columns or section.values),
        *_AUDIT_TIMESTAMP_COLUMNS,
    )


def load_agents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the SCD2 history of each agent's name, protocol, transport and card version."""
    agents = _load_sections(spark, sf_dir, sections.HEADER).read(tables.AGENTS)
    return agents.select(
        *NATURAL_KEY,
        "valid_from_ts",
        AGENT_KEY,
        *sections.HEADER.fields,
        "source_hash",
        "record_hash",
        *_VERSION_END_COLUMNS,
    )


def load_configurations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the SCD2 history of each agent's autonomy, memory, access scope and human oversight."""
    section = sections.CONFIGURATION
    return _load_and_read_section(
        spark,
        sf_dir,
        section,
        "valid_from_ts",
        *section.fields,
        "record_hash",
        *_VERSION_END_COLUMNS,
    )


def load_identifications(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load each agent's role, owner, environment, tags and governance status history, flagging the current version."""
    section = sections.IDENTIFICATION
    return _load_and_read_section(
        spark,
        sf_dir,
        section,
        "created_ts",
        *section.fields,
        "is_current",
        "updated_ts",
    )


def load_tools(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load each agent's current tools, with their schemas, servers and delegation rights."""
    return _load_and_read_items(spark, sf_dir, sections.TOOLS)


def load_ai_models(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load each agent's current AI models, with provider, owner and primary flag."""
    return _load_and_read_items(spark, sf_dir, sections.AI_MODELS)


def load_data_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load each agent's current data flows, which form the edges of the lineage graph."""
    section = sections.DATA_SOURCES
    return _load_and_read_items(
        spark,
        sf_dir,
        section,
        *dict.fromkeys(["parent_relationship_id", *section.values]),
    )


def load_ai_use_cases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load each agent's current use cases, with their risk classifications and agent counts."""
    section = sections.AI_USE_CASES
    value_columns = sorted(section.values, key=lambda name: "risk" in name)
    return _load_and_read_items(
        spark, sf_dir, section, *value_columns, "no_of_associated_agents"
    )


def load_mcp_servers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load each agent's current MCP servers, with a hash of each entry."""
    return _load_and_read_items(
        spark, sf_dir, sections.MCP_SERVERS, *sections.MCP_SERVERS.values, "source_hash"
    )


def load_resources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the latest record of each MCP server resource across all agents."""
    section = sections.RESOURCES
    return (
        _load_sections(spark, sf_dir, section)
        .read(section.table)
        .select(*section.key, *section.values, *_AUDIT_TIMESTAMP_COLUMNS)
    )


def load_business_applications(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load each agent's current business applications."""
    return _load_and_read_items(spark, sf_dir, sections.BUSINESS_APPLICATIONS)


def load_business_processes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load each agent's current business processes."""
    return _load_and_read_items(spark, sf_dir, sections.BUSINESS_PROCESSES)


def load_llm_models(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load each agent's current language models and their versions."""
    return _load_and_read_items(spark, sf_dir, sections.LLM_MODELS)


def load_knowledge_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load each agent's current knowledge sources, with their addresses and sensitivity."""
    return _load_and_read_items(spark, sf_dir, sections.KNOWLEDGE_SOURCES)


def load_prompt_templates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load each agent's current prompt templates, with their servers and arguments."""
    return _load_and_read_items(spark, sf_dir, sections.PROMPT_TEMPLATES)


def load_memories(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load each agent's current memory stores."""
    return _load_and_read_items(spark, sf_dir, sections.MEMORIES)


def load_physical_ai(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the physical devices that each agent currently controls."""
    return _load_and_read_items(spark, sf_dir, sections.PHYSICAL_AI)


def load_guardrails(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load each agent's current guardrails."""
    return _load_and_read_items(spark, sf_dir, sections.GUARDRAILS)


def load_controls(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load each agent's current governance controls."""
    return _load_and_read_items(spark, sf_dir, sections.CONTROLS)


def load_regulations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load each agent's current obligations, by regulation, jurisdiction and requirement."""
    return _load_and_read_items(spark, sf_dir, sections.REGULATIONS)


def load_risk_assessments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the SCD2 history of each risk assessment, filling in missing scores and classes."""
    dataset, lake = _init_dataset_and_lake(spark, sf_dir)
    feeds.load_assessments(lake, dataset.read(ASSESSMENT_FEED))
    return feeds.read_assessments_with_source_system(lake).select(
        "risk_assessment_id",
        "valid_from_ts",
        *feeds.ASSESSMENT_FIELDS,
        "record_hash",
        *_VERSION_END_COLUMNS,
    )


def load_governance_events(
    spark: SparkSession, sf_dir: str, first_load_until: datetime = defaults.MARCH_START
) -> DataFrame:
    """Return the audit trail after two overlapping loads: the feed before `first_load_until`, then the full feed."""
    dataset, lake = _init_dataset_and_lake(spark, sf_dir)
    events = feeds.fill_missing_ids(
        dataset.read(GOVERNANCE_FEED), build_id_registry(dataset.read(tables.AGENTS))
    )
    feeds.append_events(
        lake, events.filter(col("ingested_at") < timestamp_literal(first_load_until))
    )
    feeds.append_events(lake, events)
    return lake.read(tables.GOVERNANCE_EVENTS)


def scan_time_range(
    spark: SparkSession,
    sf_dir: str,
    start: datetime = defaults.AUDIT_START,
    end: datetime = defaults.AUDIT_END,
) -> DataFrame:
    """Return event deliveries ingested in `[start, end)`, scanning only the matching archive partitions."""
    dataset, lake = _init_dataset_and_lake(spark, sf_dir)
    lake.append(support.EVENT_ARCHIVE, dataset.read(GOVERNANCE_FEED))
    return lake.read_range(support.EVENT_ARCHIVE, start, end)


def merge_agent_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge cards, including late-arriving ones, into the exported agent history."""
    dataset, lake = _init_dataset_and_lake(spark, sf_dir, tables.AGENTS)
    normalize.load_cards(lake, dataset.read(CARD_DELIVERIES), [sections.HEADER])
    return lake.read(tables.AGENTS).select(
        *NATURAL_KEY,
        AGENT_KEY,
        *sections.HEADER.fields,
        "valid_from_ts",
        *_VERSION_END_COLUMNS,
    )


def _read_stored_items(lake: Lake, section: Section) -> DataFrame:
    return lake.read(section.table).select(
        AGENT_KEY, *section.key, "agent_id", *section.values, *_AUDIT_TIMESTAMP_COLUMNS
    )


def replace_agent_tools(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replace each registered agent's exported tools with those on its latest card."""
    dataset, lake = _init_dataset_and_lake(spark, sf_dir, tables.TOOLS)
    maintenance.replace_children(
        lake, dataset.read(CARD_DELIVERIES), dataset.read(tables.AGENTS), sections.TOOLS
    )
    return _read_stored_items(lake, sections.TOOLS)


def upsert_ai_models(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert models from the cards into the exported table, labeling each row INSERTED, UPDATED or KEPT."""
    section = sections.AI_MODELS
    dataset, lake = _init_dataset_and_lake(spark, sf_dir, section.table)
    actions = maintenance.upsert_children(
        lake, dataset.read(CARD_DELIVERIES), dataset.read(tables.AGENTS), section
    )
    return null_safe_join(
        _read_stored_items(lake, section), actions, [AGENT_KEY, *section.key]
    ).fillna("KEPT", ["action"])


def delete_retired_agents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Erase retired agents and report the deleted and remaining rows for each exported table."""
    _, lake = _init_dataset_and_lake(spark, sf_dir, *EXPORTED_TABLES)
    return maintenance.erase_retired_agents(lake, EXPORTED_TABLES)


def use_case_risk(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write each use case's agent count, exposure, tier and blended score to its rows and return the roll-up."""
    dataset, lake = _init_dataset_and_lake(spark, sf_dir, tables.AI_USE_CASES)
    return publish.publish_use_case_risk(
        lake, facts.get_latest_risk(dataset.read(ASSESSMENT_FEED))
    )


def agent_360(
    spark: SparkSession, sf_dir: str, snapshot_ts: datetime = defaults.QUARTER_END
) -> DataFrame:
    """Publish and return the profile of every current agent."""
    dataset, lake = _init_dataset_and_lake(spark, sf_dir)
    return publish.publish_snapshot(
        lake, publish.CoreInputs.of_export(dataset), tables.AGENT_360, snapshot_ts
    )


def agent_risk_dashboard(
    spark: SparkSession, sf_dir: str, snapshot_ts: datetime = defaults.QUARTER_END
) -> DataFrame:
    """Publish and return risk scores, review state and business asset counts for every assessed current agent."""
    dataset, lake = _init_dataset_and_lake(spark, sf_dir)
    return publish.publish_snapshot(
        lake, publish.CoreInputs.of_export(dataset), tables.RISK_DASHBOARD, snapshot_ts
    )


def backfill_risk_snapshots(
    spark: SparkSession,
    sf_dir: str,
    first_day: date = defaults.FEBRUARY_FIRST_DAY,
    last_day: date = defaults.FEBRUARY_LAST_DAY,
) -> DataFrame:
    """Backfill daily point-in-time risk snapshots, using only the data known as of each UTC midnight."""
    dataset, lake = _init_dataset_and_lake(spark, sf_dir)
    publish.backfill_risk_snapshots(
        lake,
        dataset.read(tables.AGENTS),
        dataset.read(ASSESSMENT_FEED),
        first_day,
        last_day,
    )
    return lake.read(support.RISK_SNAPSHOTS)


def refresh_all_layers(
    spark: SparkSession, sf_dir: str, snapshot_ts: datetime = defaults.QUARTER_END
) -> DataFrame:
    """Build all three layers from the raw feeds alone and return a summary of each published profile."""
    dataset, lake = _init_dataset_and_lake(spark, sf_dir)
    feed_dfs = map(dataset.read, (CARD_DELIVERIES, ASSESSMENT_FEED, GOVERNANCE_FEED))
    refresh(_get_available_catalog(lake), *feed_dfs, snapshot_ts)
    assessed_agents = lake.read(tables.RISK_DASHBOARD).select(
        AGENT_KEY, lit(True).alias("on_dashboard")
    )
    return (
        lake.read(tables.AGENT_360)
        .join(
            facts.get_current_version(lake.read(tables.AGENTS), "source_system"),
            AGENT_KEY,
        )
        .join(assessed_agents, AGENT_KEY, "left")
        .fillna(False, ["on_dashboard"])
        .select(
            *NATURAL_KEY,
            "agent_name",
            "autonomy_level",
            *[
                column
                for column in tables.AGENT_360.columns
                if column.endswith("_count")
            ],
            "primary_ai_model_name",
            "contains_pii",
            "latest_risk_score",
            "latest_event_status",
            "on_dashboard",
            "snapshot_ts",
        )
    )


def lake_posture_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the core tables and report each agent's safeguards, obligations and connected assets."""
    return run_report(
        spark,
        _load_sections(spark, sf_dir, *sections.ALL).root.uri,
        "lake_posture_report",
    )


def migrate_catalog(
    spark: SparkSession, sf_dir: str, catalog_name: str = "spark_catalog"
) -> DataFrame:
    """Migrate the exported tables to the named catalog and return row, null and distinct counts per column."""
    dataset, lake = _init_dataset_and_lake(spark, sf_dir)
    sources = {
        table: spark.read.parquet(dataset.path(table)) for table in EXPORTED_TABLES
    }
    target = replace(_get_available_catalog(lake), catalog_name=catalog_name)
    migrate.migrate(sources, target)
    return migrate.profile_columns(sources, target)


def repair_core_tables(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Repair each stored table and report its quarantined rows by reason, repaired versions and remaining rows."""
    _, lake = _init_dataset_and_lake(spark, sf_dir, *EXPORTED_TABLES)
    return repair.repair_tables(lake)


def revert_bad_load(
    spark: SparkSession,
    sf_dir: str,
    source_system: str = defaults.BAD_LOAD_SOURCE,
    start: datetime = defaults.BAD_LOAD_START,
    end: datetime = defaults.BAD_LOAD_END,
) -> DataFrame:
    """Load all cards, revert one source's time range, and report each agent's withdrawn cards and restored state."""
    dataset, lake = _init_dataset_and_lake(spark, sf_dir)
    ingest.ingest_raw_cards(lake, dataset.read(CARD_DELIVERIES))
    normalize.load_cards(lake, dataset.read(CARD_DELIVERIES))
    revert.revert_load(lake, source_system, start, end)
    return revert.withdrawal_report(lake)


def export_agent_cards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rebuild each current agent's card from the stored tables, then export and return the cards."""
    dataset, lake = _init_dataset_and_lake(spark, sf_dir)
    return export.export_cards(
        {table: dataset.read(table) for table in EXPORTED_TABLES},
        lake.root.child("export").uri,
    )
