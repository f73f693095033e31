"""Revert a bad load by withdrawing its deliveries and restoring the core tables as if they had never been loaded.

Only the agents, use cases and resources referenced by the withdrawn cards are recomputed. Their history is rebuilt
from the card digests. Only the latest remaining cards are reread from the raw layer.

Imported versions and items are preserved unless a card overwrote them. Those overwritten by a withdrawn card no longer
exist in the lake and must be reimported. The ingestion log records what was originally loaded and is not modified.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, explode, lit

from govlake.functions.risk import DEFAULT_POLICY, RiskPolicy
from govlake.functions.times import timestamp_literal
from govlake.model import sections
from govlake.model.sections import RESOURCES, Section
from govlake.model.support import CARD_DIGESTS, WITHDRAWN_CARDS
from govlake.model.tables import (
    AGENT_KEY,
    AGENTS,
    CONFIGURATIONS,
    NATURAL_KEY,
    RAW_CARDS,
    TOOLS,
)
from govlake.operators.frames import not_null, union_all
from govlake.operators.history import filter_current
from govlake.operators.joins import anti_join, disable_broadcast, semi_join
from govlake.operators.latest import latest
from govlake.operators.merge import filter_newer_changes, add_stored_timestamps
from govlake.plans.normalize import (
    extract_card_items,
    filter_digests_by_sections,
    store_items,
    get_version_keys,
    build_section_history,
)
from govlake.session import run_concurrently
from govlake.sources.cards import (
    DELIVERY_ORDER,
    explode_section_items,
    select_latest,
    get_latest_resources,
    parse_valid_cards,
)
from govlake.sources.lake import Lake, collect_partition_days
from govlake.sources.scratch import Scratch


@dataclass(frozen=True)
class _RevertContext:
    """Withdrawn card digests, the affected agents' remaining digests, and the latest remaining cards, fully parsed."""

    withdrawn: DataFrame
    remaining: DataFrame
    cards: DataFrame

    def about(self, section: Section) -> _RevertContext:
        return _RevertContext(
            *[
                filter_digests_by_sections(df, [section])
                for df in (self.withdrawn, self.remaining, self.cards)
            ]
        )


def revert_load(
    lake: Lake,
    source_system: str,
    start: datetime,
    end: datetime,
    policy: RiskPolicy = DEFAULT_POLICY,
) -> None:
    """Move a source system's deliveries in `[start, end)` to `withdrawn_cards` and restore the core tables.

    Deliveries are quarantined first, which excludes them from later loads, and their digests are deleted last. This
    makes the revert idempotent: a rerun completes an interrupted revert and is otherwise a no-op.
    """
    ingested_at = col("ingested_at")
    should_revert = (
        col("source_system").eqNullSafe(source_system)
        & (ingested_at >= timestamp_literal(start))
        & (ingested_at < timestamp_literal(end))
    )
    deliveries_to_withdraw = lake.read_range(RAW_CARDS, start, end).filter(
        should_revert
    )
    if partition_days := collect_partition_days(RAW_CARDS, deliveries_to_withdraw):
        lake.append_new(WITHDRAWN_CARDS, deliveries_to_withdraw, ["ingest_id"])
        lake.replace_days(
            RAW_CARDS,
            lake.read(RAW_CARDS, partition_days).filter(~should_revert),
            partition_days,
        )

    withdrawn_ids = (
        lake.read_range(WITHDRAWN_CARDS, start, end)
        .filter(should_revert)
        .select("ingest_id")
    )
    with Scratch(lake.spark) as scratch:
        withdrawn = scratch.keep(
            semi_join(lake.read(CARD_DIGESTS).filter(should_revert), withdrawn_ids)
        )
        affected_sections = {
            name
            for (name,) in withdrawn.select(explode("sections")).distinct().collect()
        }
        if not affected_sections:
            return
        active_digests = anti_join(
            lake.read(CARD_DIGESTS), lake.read(WITHDRAWN_CARDS).select("ingest_id")
        )
        remaining = scratch.keep(
            semi_join(active_digests, withdrawn.select(AGENT_KEY).distinct())
        )
        listings = scratch.keep(
            _get_latest_listings(active_digests, _get_resource_keys(withdrawn))
        )
        cards_to_reparse = union_all(
            [select_latest(remaining, per=[AGENT_KEY, "sections"]), listings]
        )
        cards = _reparse_cards(
            lake,
            scratch.keep(
                cards_to_reparse.select(
                    AGENT_KEY, "sections", *DELIVERY_ORDER
                ).distinct()
            ),
            scratch,
        )

        def restore_section(section: Section) -> None:
            context = _RevertContext(withdrawn, remaining, cards).about(section)
            if section == RESOURCES:
                _restore_resources(lake, context, listings)
            elif section.key:
                _restore_items(lake, context, section, policy, scratch)
            else:
                _restore_versions(lake, context, section, scratch)

        run_concurrently(
            lake.spark,
            [
                partial(restore_section, section)
                for section in sections.ALL
                if section.name in affected_sections
            ],
        )
    lake.delete(CARD_DIGESTS, withdrawn_ids)


def _get_resource_keys(digests: DataFrame) -> DataFrame:
    return (
        explode_section_items(digests, RESOURCES)
        .filter(not_null(*RESOURCES.key))
        .select(*RESOURCES.key)
        .distinct()
    )


def _get_latest_listings(digests: DataFrame, resource_keys: DataFrame) -> DataFrame:
    """Return the latest card that lists each resource, across all agents, and the time it was first listed."""
    card_columns = [*DELIVERY_ORDER, AGENT_KEY, "sections"]
    listings = semi_join(
        explode_section_items(digests, RESOURCES, *card_columns), resource_keys
    )
    return latest(
        listings, RESOURCES.key, card_columns, created_ts=F.min("ingested_at")
    )


def _reparse_cards(lake: Lake, card_keys: DataFrame, scratch: Scratch) -> DataFrame:
    raw_cards = lake.read(RAW_CARDS, collect_partition_days(RAW_CARDS, card_keys)).join(
        card_keys, list(DELIVERY_ORDER)
    )
    cards = scratch.keep(
        parse_valid_cards(raw_cards, *sections.ALL).select(*CARD_DIGESTS.columns)
    )
    if (missing_count := card_keys.count() - cards.count()) > 0:
        raise LookupError(
            f"{missing_count} cards to restore were loaded but never landed. Land them and revert again."
        )
    return cards


def _read_affected_rows(
    lake: Lake,
    context: _RevertContext,
    section: Section,
    keys: Sequence[str],
    scratch: Scratch,
) -> tuple[DataFrame, DataFrame]:
    """Return the affected agents' keys and their rows in the section's table, materialized once for reuse."""
    affected_keys = scratch.keep(context.withdrawn.select(*keys).distinct())
    return affected_keys, scratch.keep(
        semi_join(lake.read(section.table), affected_keys)
    )


def _restore_versions(
    lake: Lake, context: _RevertContext, section: Section, scratch: Scratch
) -> None:
    keys = get_version_keys(section)
    affected_keys, stored = _read_affected_rows(lake, context, section, keys, scratch)
    withdrawn_starts = context.withdrawn.select(
        *keys, col("ingested_at").alias(section.version_start)
    ).distinct()
    remaining = semi_join(context.remaining, disable_broadcast(affected_keys))
    valid_versions = anti_join(stored, disable_broadcast(withdrawn_starts))
    lake.replace(
        section.table,
        build_section_history(section, [remaining], valid_versions),
        affected_keys,
        stored,
    )


def _restore_items(
    lake: Lake,
    context: _RevertContext,
    section: Section,
    policy: RiskPolicy,
    scratch: Scratch,
) -> None:
    """Discard rows and creation timestamps written by withdrawn cards, then reapply the latest remaining cards."""

    def get_withdrawn_timestamps(column_name: str) -> DataFrame:
        return disable_broadcast(
            context.withdrawn.select(
                AGENT_KEY, col("ingested_at").alias(column_name)
            ).distinct()
        )

    affected_keys, stored = _read_affected_rows(
        lake, context, section, [AGENT_KEY], scratch
    )
    valid_items = anti_join(stored, get_withdrawn_timestamps("updated_ts"))
    cards = select_latest(
        semi_join(context.cards, disable_broadcast(affected_keys)),
        "agent_id",
        section.name,
        per=[AGENT_KEY],
    )
    cards = cards.withColumnRenamed("ingested_at", "updated_ts")
    cards_to_apply = scratch.keep(
        filter_newer_changes(cards, valid_items, [AGENT_KEY], ties_apply=True)
    )
    restored = union_all(
        [
            extract_card_items(cards_to_apply, section, policy),
            anti_join(valid_items, disable_broadcast(cards_to_apply.select(AGENT_KEY))),
        ]
    )
    restored = add_stored_timestamps(
        restored,
        anti_join(stored, get_withdrawn_timestamps("created_ts")),
        [AGENT_KEY, *section.key],
    )
    restored = restored.withColumn("created_ts", col("stored_created_ts"))
    store_items(
        lake, section, restored, [context.remaining], affected_keys, scratch, stored
    )


def _restore_resources(
    lake: Lake, context: _RevertContext, listings: DataFrame
) -> None:
    created_timestamps = listings.select(*RESOURCES.key, "created_ts")
    restored = (
        get_latest_resources(context.cards)
        .drop("created_ts")
        .join(disable_broadcast(created_timestamps), list(RESOURCES.key))
    )
    lake.replace(RESOURCES.table, restored, _get_resource_keys(context.withdrawn))


def withdrawal_report(lake: Lake) -> DataFrame:
    """Return the withdrawn card count and a core table summary for each agent that ever sent a valid card."""
    cards = union_all(
        lake.read(table)
        .filter("load_status = 'LOADED'")
        .select(*NATURAL_KEY, lit(is_withdrawn).alias("is_withdrawn"))
        for table, is_withdrawn in ((RAW_CARDS, False), (WITHDRAWN_CARDS, True))
    )
    version_aggs = [
        count("*").alias("config_version_count"),
        F.max("valid_from_ts").alias("config_from_ts"),
    ]
    tool_counts = (
        lake.read(TOOLS)
        .groupBy(AGENT_KEY)
        .agg(count_distinct("tool_id").alias("tool_count"))
    )
    agent_summary = (
        filter_current(lake.read(AGENTS))
        .select(*NATURAL_KEY, AGENT_KEY, "agent_name")
        .join(
            disable_broadcast(
                lake.read(CONFIGURATIONS).groupBy(AGENT_KEY).agg(*version_aggs)
            ),
            AGENT_KEY,
            "left",
        )
        .join(disable_broadcast(tool_counts), AGENT_KEY, "left")
    )
    return (
        cards.groupBy(*NATURAL_KEY)
        .agg(count_if("is_withdrawn").alias("withdrawn_count"))
        .join(disable_broadcast(agent_summary), list(NATURAL_KEY), "left")
        .select(
            *NATURAL_KEY,
            "withdrawn_count",
            "config_version_count",
            "config_from_ts",
            "agent_name",
            "tool_count",
        )
        .fillna(0, ["config_version_count", "tool_count"])
    )
