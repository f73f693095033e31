"""Auxiliary tables that jobs maintain alongside the published tables, in the lake's `support` directory."""

from dataclasses import replace

from pyspark.sql.types import (
    ArrayType,
    IntegerType,
    StringType,
    StructType,
    TimestampType,
)

from govlake.model import sections
from govlake.model.feeds import ASSESSMENT_FEED, EXPORTED_TABLES, GOVERNANCE_FEED
from govlake.model.tables import RAW_CARDS, define_table, build_schema

# The versioned fields and item keys of every valid card, retained for comparison with late-arriving cards.
# `sections` lists the columns populated by the load.
CARD_DIGESTS = define_table(
    "support",
    "card_digests",
    "ingest_id source_system agent_id agent_internal_id ingested_at payload_hash sections "
    + " ".join(section.name for section in sections.ALL),
    day_of=None,
    sections=ArrayType(StringType()),
    **{
        section.name: (section.only() if section.key else section).data_type
        for section in sections.ALL
    },
)

# Every delivered assessment revision, retained for comparison with late-arriving revisions.
ASSESSMENT_REVISIONS = replace(
    ASSESSMENT_FEED, layer="support", name="assessment_revisions"
)

# The latest streamed revision of each assessment.
LATEST_REVISIONS = replace(ASSESSMENT_FEED, layer="support", name="last_revisions")

# The event feed exactly as delivered, including duplicates, for auditing.
EVENT_ARCHIVE = replace(GOVERNANCE_FEED, layer="support", name="event_archive")

UNREGISTERED_CARDS = define_table(
    "support",
    "unregistered_cards",
    "ingest_id table_name source_system agent_id ingested_at",
    day_of=None,
)
FAILED_VALUES = define_table(
    "support",
    "failed_card_values",
    "ingest_id source_system field_path item_position value",
    day_of=None,
    item_position=IntegerType(),
)
PENDING_ERASURES = define_table(
    "support", "pending_erasures", "agent_internal_id", day_of=None
)
# An erased agent's cards up to `last_card_ts` are ignored on redelivery.
TOMBSTONES = define_table(
    "support", "tombstones", "source_system agent_id last_card_ts", day_of=None
)

# Deliveries removed from the raw layer by a revert. They are ignored on redelivery.
WITHDRAWN_CARDS = replace(RAW_CARDS, layer="support", name="withdrawn_cards")

# One quarantine table per inventory table, holding the full rows removed by repairs.
QUARANTINE_TABLES = {
    table: replace(
        table,
        layer="support",
        name=f"quarantined_{table.name}",
        schema=StructType(
            [*table.schema, *build_schema("table_name quarantine_reason repair_id")]
        ),
        day_of=None,
    )
    for table in EXPORTED_TABLES
}

RISK_SNAPSHOTS = define_table(
    "support",
    "risk_snapshots",
    "snapshot_ts agent_internal_id agent_name risk_assessment_id assessment_ts state_name risk_score",
    day_of="snapshot_ts",
)
LATEST_RISK = define_table(
    "support",
    "latest_risk",
    "agent_internal_id risk_assessment_id assessment_ts state_name risk_score risk_class",
    day_of="assessment_ts",
)
COUNTED_EVENTS = define_table(
    "support",
    "counted_events",
    "governance_event_id event_ts event_type status batch",
    day_of="event_ts",
)
# Counts of each batch's new events by pane, the longest time interval with no window boundary inside it.
PANE_COUNTS = define_table(
    "support",
    "pane_counts",
    "count_id pane_ts event_type status event_count",
    day_of="pane_ts",
)
EVENT_COUNTS = define_table(
    "support",
    "event_counts",
    "window_start window_end event_type status event_count",
    day_of="window_start",
    window_start=TimestampType(),
    window_end=TimestampType(),
)
INCIDENT_ALERTS = define_table(
    "support",
    "incident_alerts",
    "governance_event_id agent_internal_id event_ts contains_pii contains_phi contains_pci owner environment",
    day_of="event_ts",
)

ALL = (
    CARD_DIGESTS,
    ASSESSMENT_REVISIONS,
    LATEST_REVISIONS,
    EVENT_ARCHIVE,
    UNREGISTERED_CARDS,
    FAILED_VALUES,
    PENDING_ERASURES,
    TOMBSTONES,
    WITHDRAWN_CARDS,
    *QUARANTINE_TABLES.values(),
    RISK_SNAPSHOTS,
    LATEST_RISK,
    COUNTED_EVENTS,
    PANE_COUNTS,
    EVENT_COUNTS,
    INCIDENT_ALERTS,
)
