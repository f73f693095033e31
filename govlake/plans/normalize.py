"""Normalize agent cards into 19 core tables.

A batch is parsed once, and each table is then loaded from its own column of the result. The core tables alone
cannot handle late-arriving cards: history tables collapse repeated observations, and child tables drop removed
items. A small digest of every card is therefore stored in `card_digests`. The digests make loads idempotent and
order-independent, so batches can be replayed or retried after a failure without rereading earlier cards.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count_distinct,
    inline,
    isnull,
    least,
    lit,
    struct,
    timestamp_micros,
)

from govlake.functions.hashing import record_hash
from govlake.functions.risk import DEFAULT_POLICY, RiskPolicy
from govlake.identity import build_id_registry, with_internal_ids
from govlake.model import sections
from govlake.model.sections import Section
from govlake.model.support import CARD_DIGESTS, TOMBSTONES, WITHDRAWN_CARDS
from govlake.model.tables import AGENT_KEY, AGENTS, NATURAL_KEY
from govlake.operators.frames import conform_to_schema, not_null, union_all
from govlake.operators.history import build_scd2_history
from govlake.operators.joins import (
    null_safe_join,
    anti_join,
    disable_broadcast,
    semi_join,
)
from govlake.operators.latest import latest
from govlake.operators.merge import filter_newer_changes, add_stored_timestamps
from govlake.session import run_concurrently
from govlake.sources.cards import (
    DELIVERY_ORDER,
    deduplicate_items,
    explode_section_items,
    select_latest,
    get_latest_resources,
    parse_valid_cards,
)
from govlake.sources.lake import Lake
from govlake.sources.scratch import Scratch


def load_cards(
    lake: Lake,
    deliveries: DataFrame,
    parts: Sequence[Section] = sections.ALL,
    policy: RiskPolicy = DEFAULT_POLICY,
) -> None:
    """Load the valid cards in `deliveries` into the core tables for the given sections."""
    cards = _exclude_erased(
        lake, parse_valid_cards(_exclude_withdrawn(lake, deliveries), *parts)
    )
    parsed_cards = with_internal_ids(cards, build_id_registry(lake.read(AGENTS)))
    with Scratch(lake.spark) as scratch:
        batch = scratch.keep(
            parsed_cards.select(
                *[
                    column
                    for column in parsed_cards.columns
                    if column in CARD_DIGESTS.columns
                ]
            )
        )
        digests = _read_related_digests(lake, batch, parts, scratch)

        def load_section(section: Section) -> None:
            stored_digests = filter_digests_by_sections(digests, [section])
            if section == sections.RESOURCES:
                _upsert_resources(lake, batch, stored_digests)
            elif section.key:
                _replace_items(lake, batch, stored_digests, section, policy, scratch)
            else:
                _merge_versions(lake, batch, stored_digests, section)

        load_tasks = [partial(load_section, section) for section in parts]
        run_concurrently(
            lake.spark,
            [*load_tasks, partial(_append_digests, lake, batch, digests, parts)],
        )


def _exclude_withdrawn(lake: Lake, deliveries: DataFrame) -> DataFrame:
    if lake.is_unused(WITHDRAWN_CARDS):
        return deliveries
    return deliveries.join(
        lake.stored_keys(WITHDRAWN_CARDS, deliveries, ["ingest_id"]),
        "ingest_id",
        "left_anti",
    )


def _exclude_erased(lake: Lake, cards: DataFrame) -> DataFrame:
    """Filter out cards ingested at or before their agent's tombstone cutoff."""
    if lake.is_unused(TOMBSTONES):
        return cards
    tombstones = (
        lake.read(TOMBSTONES)
        .groupBy(*NATURAL_KEY)
        .agg(F.max("last_card_ts").alias("erased_until"))
    )
    retained_cards = null_safe_join(cards, tombstones, NATURAL_KEY).filter(
        "erased_until IS NULL OR ingested_at > erased_until"
    )
    return retained_cards.drop("erased_until")


def _read_related_digests(
    lake: Lake, batch: DataFrame, parts: Sequence[Section], scratch: Scratch
) -> DataFrame:
    """Read the stored digests relevant to a batch once, for reuse across all tables.

    Includes the digests of the batch's agents and, when loading resources, any with a matching `ingested_at`.
    """
    digests = lake.read(CARD_DIGESTS)
    if lake.is_unused(CARD_DIGESTS):
        return digests
    related_digests = semi_join(digests, batch.select(*NATURAL_KEY).distinct())
    if sections.RESOURCES in parts:
        min_micros, max_micros = batch.selectExpr(
            "min(unix_micros(ingested_at))", "max(unix_micros(ingested_at))"
        ).first()
        digests_in_range = digests.filter(
            col("ingested_at").between(
                *[timestamp_micros(lit(micros)) for micros in (min_micros, max_micros)]
            )
        )
        related_digests = related_digests.union(
            semi_join(digests_in_range, batch.select("ingested_at").distinct())
        )
    return scratch.keep(related_digests)


def read_with_source_system(lake: Lake, section: Section) -> DataFrame:
    """Read a core table keyed by internal id and add each row's source system from the card digests."""
    source_systems = lake.read(CARD_DIGESTS).select(AGENT_KEY, *NATURAL_KEY).distinct()
    return null_safe_join(
        lake.read(section.table), source_systems, [AGENT_KEY, "agent_id"]
    )


def filter_digests_by_sections(
    digests: DataFrame, parts: Sequence[Section]
) -> DataFrame:
    """Return the digests written by loads that included all the given sections."""
    return digests.filter(
        " AND ".join(f"array_contains(sections, '{section.name}')" for section in parts)
    )


def _project_item_keys(cards: DataFrame, parts: Sequence[Section]) -> DataFrame:
    """Keep only the key fields in each section's item array."""
    item_key_columns = {
        section.name: arrays_zip(
            *[col(f"{section.name}.{key}").alias(key) for key in section.key]
        )
        for section in parts
        if section.key
    }
    return cards.withColumns(item_key_columns)


def _append_digests(
    lake: Lake, batch: DataFrame, digests: DataFrame, parts: Sequence[Section]
) -> None:
    new_digests = anti_join(
        _project_item_keys(batch, parts),
        filter_digests_by_sections(digests, parts).select("ingest_id").distinct(),
    )
    lake.append(
        CARD_DIGESTS,
        new_digests.withColumn("sections", lit([section.name for section in parts])),
    )


def get_version_keys(section: Section) -> tuple[str, ...]:
    return NATURAL_KEY if section == sections.HEADER else (AGENT_KEY,)


def build_section_history(
    section: Section, card_dfs: Sequence[DataFrame], stored_versions: DataFrame
) -> DataFrame:
    """Build a section's SCD2 history from parsed cards or their digests, combined with stored versions.

    Each stored version is treated as an observation at its start time, preserving history that predates the cards.
    It has no `ingest_id`, so a card with the same timestamp takes precedence.
    """
    table = section.table
    start_column = section.version_start
    passthrough_columns = [
        column
        for column in (*NATURAL_KEY, AGENT_KEY, "source_hash")
        if column in table.columns
    ]
    observations = [
        df.withColumnRenamed("payload_hash", "source_hash").select(
            *passthrough_columns, *DELIVERY_ORDER, f"{section.name}.*"
        )
        for df in card_dfs
    ]
    stored_versions = stored_versions.filter(not_null(start_column)).select(
        *passthrough_columns, *section.fields, col(start_column).alias("ingested_at")
    )
    versions = build_scd2_history(
        union_all([*observations, stored_versions]),
        get_version_keys(section),
        section.fields,
    )
    return (
        versions
        if "valid_to_ts" in table.columns
        else versions.withColumn("updated_ts", col("last_seen"))
    )


def _merge_versions(
    lake: Lake, batch: DataFrame, stored_digests: DataFrame, section: Section
) -> None:
    """Rebuild the history of the batch's agents from their incoming cards, digests and stored versions."""
    table = section.table
    keys = get_version_keys(section)
    agents = batch.select(*keys, col(AGENT_KEY).alias("issued_id")).distinct()
    scope = agents.select(*keys)
    stored_versions = null_safe_join(
        lake.read_around(table, scope), agents, keys, "inner"
    ).withColumn(AGENT_KEY, col("issued_id"))
    lake.replace(
        table,
        build_section_history(
            section,
            [batch, semi_join(stored_digests, disable_broadcast(scope))],
            stored_versions,
        ),
        scope,
    )


def _replace_items(
    lake: Lake,
    batch: DataFrame,
    stored_digests: DataFrame,
    section: Section,
    policy: RiskPolicy,
    scratch: Scratch,
) -> None:
    """Replace each batch agent's items with those on its latest card, using the first-seen time as `created_ts`.

    An agent with only late-arriving cards in the batch keeps its rows, though their `created_ts` may be backdated.
    """
    table = section.table
    keys = [AGENT_KEY, *section.key]
    scope = batch.select(AGENT_KEY).distinct()
    stored_digests = semi_join(stored_digests, disable_broadcast(scope))
    last_known_deliveries = stored_digests.groupBy(AGENT_KEY).agg(
        F.max(struct(*DELIVERY_ORDER)).alias("last_known")
    )
    latest_cards = (
        select_latest(batch, "agent_id", section.name, per=[AGENT_KEY])
        .join(disable_broadcast(last_known_deliveries), AGENT_KEY, "left")
        .filter(isnull("last_known") | (struct(*DELIVERY_ORDER) >= col("last_known")))
        .withColumnRenamed("ingested_at", "updated_ts")
    )
    if lake.is_unused(table):
        items = extract_card_items(latest_cards, section, policy)
    else:
        candidate_items = lake.read_around(table, scope)
        stored_items = semi_join(candidate_items, scope)
        # Imported rows have no digest, so also compare against the stored timestamps.
        cards_to_apply = scratch.keep(
            filter_newer_changes(
                latest_cards, stored_items, [AGENT_KEY], ties_apply=True
            )
        )
        incoming_items = add_stored_timestamps(
            extract_card_items(cards_to_apply, section, policy), stored_items, keys
        )
        retained_items = semi_join(
            candidate_items,
            anti_join(scope, disable_broadcast(cards_to_apply.select(AGENT_KEY))),
        )
        items = union_all(
            [
                incoming_items.withColumnRenamed("stored_created_ts", "created_ts"),
                retained_items,
            ]
        )
    store_items(
        lake,
        section,
        items,
        [_project_item_keys(batch, [section]), stored_digests],
        scope,
        scratch,
    )


def store_items(
    lake: Lake,
    section: Section,
    items: DataFrame,
    digest_dfs: Sequence[DataFrame],
    scope: DataFrame,
    scratch: Scratch,
    prefetched_items: DataFrame | None = None,
) -> None:
    """Replace all items of the agents in `scope`, capping `created_ts` at the earliest digest listing each item.

    `prefetched_items` holds those agents' stored rows, if they have already been read.
    """
    # A struct join key is null-safe and avoids a second shuffle of the listings.
    table = section.table
    item_key = struct(AGENT_KEY, *section.key)
    listings = union_all(
        explode_section_items(df, section, AGENT_KEY, "ingested_at")
        for df in digest_dfs
    )
    first_listed = listings.groupBy(item_key.alias("item")).agg(
        F.min("ingested_at").alias("first_listed")
    )
    items = conform_to_schema(items, table.schema).join(
        disable_broadcast(first_listed), item_key == col("item"), "left"
    )
    items = items.withColumn("created_ts", least("created_ts", "first_listed")).drop(
        "item", "first_listed"
    )
    if section == sections.AI_USE_CASES:
        items = scratch.keep(items)
        if not lake.is_unused(table):
            # The agent count is denormalized onto every row of a use case, including agents outside the batch.
            stored_items = (
                semi_join(lake.read(table), scope)
                if prefetched_items is None
                else prefetched_items
            )
            affected_ids = scratch.keep(
                items.select("identifier")
                .union(stored_items.select("identifier"))
                .distinct()
            )
            other_agent_items = anti_join(
                semi_join(lake.read_around(table, affected_ids), affected_ids), scope
            )
            items = items.unionByName(other_agent_items)
            scope = affected_ids
            prefetched_items = None
        items = _with_agent_counts(items)
    lake.replace(table, items, scope, prefetched_items)


def extract_card_items(
    cards: DataFrame, section: Section, policy: RiskPolicy
) -> DataFrame:
    items = cards.select(
        AGENT_KEY, "agent_id", "updated_ts", inline(deduplicate_items(section))
    )
    if section == sections.MCP_SERVERS:
        return items.withColumn("source_hash", record_hash(*section.fields))
    if section == sections.AI_USE_CASES:
        risk_class_columns = (
            "inherent_risk_classification",
            "residual_risk_classification",
        )
        return items.withColumns(
            {
                name: policy.class_or_default(name, f"{name}_score")
                for name in risk_class_columns
            }
        )
    return items


def _with_agent_counts(use_cases: DataFrame) -> DataFrame:
    count_column = "no_of_associated_agents"
    agent_counts = (
        use_cases.filter(not_null("identifier"))
        .groupBy("identifier")
        .agg(count_distinct(AGENT_KEY).alias(count_column))
    )
    return null_safe_join(use_cases.drop(count_column), agent_counts, ["identifier"])


def _upsert_resources(lake: Lake, batch: DataFrame, stored_digests: DataFrame) -> None:
    """Upsert the latest record per resource without deleting any, using digests to break timestamp ties."""
    section = sections.RESOURCES
    table, key = section.table, section.key
    incoming_resources = get_latest_resources(batch)
    if lake.is_unused(table):
        lake.append(table, incoming_resources)
        return
    scope = (
        explode_section_items(_project_item_keys(batch, [section]), section)
        .filter(not_null(*key))
        .select(*key)
        .distinct()
    )
    same_ts_listings = explode_section_items(
        semi_join(stored_digests, batch.select("ingested_at").distinct()),
        section,
        *DELIVERY_ORDER,
    )
    tie_breakers = latest(
        same_ts_listings.withColumnRenamed("ingested_at", "updated_ts"),
        [*key, "updated_ts"],
        ["ingest_id"],
    )
    stored_resources = null_safe_join(
        semi_join(lake.read(table), scope), tie_breakers, [*key, "updated_ts"]
    )
    combined_resources = union_all(
        [stored_resources, incoming_resources.withColumn("is_listed", lit(True))]
    )
    order_columns = ["updated_ts", "ingest_id", "is_listed", *section.values]
    lake.replace(
        table,
        latest(combined_resources, key, order_columns, created_ts=F.min("created_ts")),
        scope,
    )
