"""Change detection between card deliveries, and between deliveries and the stored inventory."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, struct
from pyspark.sql.types import StringType

from govlake.functions.times import timestamp_literal
from govlake.model import sections
from govlake.model.sections import Section
from govlake.model.tables import NATURAL_KEY
from govlake.operators.frames import not_null
from govlake.operators.history import filter_current
from govlake.operators.latest import latest
from govlake.operators.sequences import Lag, add_window_columns, profile_keys
from govlake.sources.cards import (
    DELIVERY_ORDER,
    deduplicate_items,
    select_latest,
    parse_valid_cards,
)
from govlake.sources.scratch import Scratch

CAPABILITY_SECTIONS = (
    sections.TOOLS,
    sections.AI_MODELS,
    sections.DATA_SOURCES,
    sections.GUARDRAILS,
    sections.CONTROLS,
)


def source_changes(deliveries: DataFrame, agents: DataFrame) -> DataFrame:
    """Classify each agent's latest card as NEW, CHANGED or UNCHANGED against the stored hash of its raw payload."""
    stored = latest(
        filter_current(agents),
        NATURAL_KEY,
        ["valid_from_ts", "source_hash", "is_current"],
    )
    return (
        select_latest(parse_valid_cards(deliveries), "payload_hash")
        .join(stored, list(NATURAL_KEY), "left")
        .selectExpr(
            *NATURAL_KEY,
            "ingest_id",
            "payload_hash",
            "source_hash AS stored_hash",
            """CASE WHEN is_current IS NULL THEN 'NEW'
                WHEN payload_hash = source_hash THEN 'UNCHANGED' ELSE 'CHANGED' END AS change_type""",
        )
    )


def server_changes(deliveries: DataFrame, cutoff: datetime) -> DataFrame:
    """Compare the MCP servers on each agent's latest card at or after `cutoff` with its latest card before it.

    Fields are compared as raw strings, so the same timestamp in a different format counts as a change.
    """
    section = sections.MCP_SERVERS.read_as(StringType())
    cards = parse_valid_cards(deliveries, section).withColumn(
        "is_new", col("ingested_at") >= timestamp_literal(cutoff)
    )
    agent_window = Window.partitionBy(*NATURAL_KEY)
    return (
        select_latest(cards, section.name, per=[*NATURAL_KEY, "is_new"])
        .withColumn("has_new_card", F.max("is_new").over(agent_window))
        .filter("has_new_card")
        .select(
            *NATURAL_KEY, "is_new", explode(deduplicate_items(section)).alias("server")
        )
        .groupBy(*NATURAL_KEY, col("server.identifier").alias("mcp_server_id"))
        .agg(
            expr("max(server) FILTER (WHERE NOT is_new) AS old"),
            expr("max(server) FILTER (WHERE is_new) AS new"),
        )
        .selectExpr(
            *NATURAL_KEY,
            "mcp_server_id",
            """CASE WHEN old IS NULL THEN 'NEW' WHEN new IS NULL THEN 'REMOVED'
                WHEN old = new THEN 'UNCHANGED' ELSE 'CHANGED' END AS change_type""",
            "old.version_number AS old_version",
            "new.version_number AS new_version",
        )
    )


def capability_changes(
    deliveries: DataFrame, tracked_sections: Sequence[Section] = CAPABILITY_SECTIONS
) -> DataFrame:
    """Return the items ADDED to or REMOVED from the tracked sections between each agent's consecutive cards."""
    item_key_arrays = [
        expr(
            f"coalesce(array_compact({section.name}.{section.key[0]}), array()) AS {section.name}"
        )
        for section in tracked_sections
    ]
    cards = parse_valid_cards(
        deliveries, *[section.only() for section in tracked_sections]
    ).withColumn("now", struct(*item_key_arrays))
    cards = Scratch(deliveries.sparkSession).keep(
        cards.select(*NATURAL_KEY, *DELIVERY_ORDER, "now")
    )
    snapshots = latest(cards, [*NATURAL_KEY, "ingested_at"], ["ingest_id", "now"]).drop(
        "ingest_id"
    )
    diff_exprs = [
        f"'{section.name}', '{change_type}', array_except({left}.{section.name}, {right}.{section.name})"
        for section in tracked_sections
        for change_type, left, right in (
            ("ADDED", "now", "before"),
            ("REMOVED", "before", "now"),
        )
    ]
    return (
        add_window_columns(
            snapshots,
            profile_keys(cards, *NATURAL_KEY),
            ["ingested_at"],
            before=Lag("now"),
        )
        .filter(not_null("before"))
        .selectExpr(
            "*",
            f"stack({len(diff_exprs)}, {', '.join(diff_exprs)}) AS (section, change_type, keys)",
        )
        .selectExpr(
            *NATURAL_KEY,
            "ingested_at AS changed_at",
            "section",
            "explode(keys) AS item_key",
            "change_type",
        )
    )
