"""Definitions of the three input feeds, and the core tables included in an inventory export.

A gateway assigns each feed record its id (the first column) and `ingested_at` exactly once.
Delivery is at-least-once, so rows with the same id are exact duplicates.
"""

from govlake.model import tables
from govlake.model.tables import define_table

CARD_DELIVERIES = define_table(
    "feed",
    "card_deliveries",
    "ingest_id source_system source_file_path payload_json_text ingestion_run_id ingested_at",
    day_of="ingested_at",
)
ASSESSMENT_FEED = define_table(
    "feed",
    "assessment_feed",
    """ingest_id risk_assessment_id source_system agent_id agent_internal_id assessment_name assessor_name
    assessment_ts blended_risk_score blended_risk_class aivss_score aivss_class regulatory_risk_score
    regulatory_risk_class state_name summary ingested_at""",
    day_of="ingested_at",
)
GOVERNANCE_FEED = define_table(
    "feed",
    "governance_feed",
    """governance_event_id source_system agent_id agent_internal_id event_type event_ts actor_name status notes
    ingested_at""",
    day_of="ingested_at",
)

EXPORTED_TABLES = (
    tables.AGENTS,
    tables.CONFIGURATIONS,
    tables.IDENTIFICATIONS,
    tables.TOOLS,
    tables.AI_MODELS,
    tables.DATA_SOURCES,
    tables.BUSINESS_APPLICATIONS,
    tables.BUSINESS_PROCESSES,
    tables.AI_USE_CASES,
)
