"""Core table maintenance: import tables, replace or upsert a single section, and erase agents."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, count, count_distinct, inline, isnull, lit

from govlake.functions.text import normalize_label
from govlake.identity import STORED_ID, build_id_registry, with_stored_ids
from govlake.model import sections
from govlake.model.sections import Section
from govlake.model.support import (
    CARD_DIGESTS,
    PENDING_ERASURES,
    TOMBSTONES,
    UNREGISTERED_CARDS,
)
from govlake.model.tables import AGENT_KEY, AGENTS, IDENTIFICATIONS, NATURAL_KEY, Table
from govlake.operators.frames import not_null, union_all
from govlake.operators.history import filter_current
from govlake.operators.joins import semi_join
from govlake.operators.latest import latest
from govlake.operators.merge import (
    filter_newer_changes,
    compute_upserts,
    add_stored_timestamps,
)
from govlake.session import run_concurrently
from govlake.sources.cards import (
    DELIVERY_ORDER,
    deduplicate_items,
    explode_section_items,
    select_latest,
    parse_valid_cards,
)
from govlake.sources.dataset import Dataset
from govlake.sources.lake import Lake
from govlake.sources.scratch import Scratch

# All tables that describe an agent. Raw cards, assessments and events form the audit trail and are never erased.
INVENTORY_TABLES = (
    *(section.table for section in sections.ALL if AGENT_KEY in section.table.columns),
    CARD_DIGESTS,
)


def import_tables(lake: Lake, export: Dataset, tables: Sequence[Table]) -> None:
    """Overwrite the given tables with the rows of an export, preserving duplicates and nulls."""
    run_concurrently(
        lake.spark,
        [partial(lake.replace, table, export.read(table)) for table in tables],
    )


def compute_table_counts(table_dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Return `row_count` and `agent_count` per table. `agent_count` is null for tables with no agent key column."""

    def compute_counts(name: str, df: DataFrame) -> DataFrame:
        agent_count = (
            count_distinct(AGENT_KEY)
            if AGENT_KEY in df.columns
            else lit(None).cast("long")
        )
        return df.agg(
            lit(name).alias("table_name"),
            count("*").alias("row_count"),
            agent_count.alias("agent_count"),
        )

    return union_all(compute_counts(name, df) for name, df in table_dfs.items())


def _filter_registered_cards(
    lake: Lake,
    deliveries: DataFrame,
    agents: DataFrame,
    section: Section,
    scratch: Scratch,
) -> DataFrame:
    """Return valid cards of registered agents. Other valid cards are recorded in `unregistered_cards` for replay."""
    cards = parse_valid_cards(deliveries, section).select(
        *NATURAL_KEY, *DELIVERY_ORDER, section.name
    )
    cards = scratch.keep(
        with_stored_ids(cards, build_id_registry(agents)).withColumnRenamed(
            STORED_ID, AGENT_KEY
        )
    )
    unregistered_cards = cards.filter(isnull(AGENT_KEY)).withColumn(
        "table_name", lit(section.table.name)
    )
    lake.append_new(UNREGISTERED_CARDS, unregistered_cards, ["ingest_id", "table_name"])
    return cards.filter(not_null(AGENT_KEY))


def replace_children(
    lake: Lake, deliveries: DataFrame, agents: DataFrame, section: Section
) -> None:
    """Replace each agent's stored items with those on its latest card, if the card is newer than all of them.

    A card with no items clears the stored ones. Only agents registered in `agents` are changed. Retained items keep
    their creation timestamp.
    """
    stored_df = lake.read(section.table)
    with Scratch(lake.spark) as scratch:
        cards = _filter_registered_cards(lake, deliveries, agents, section, scratch)
        cards = select_latest(cards, "agent_id", section.name, per=[AGENT_KEY])
        newer_cards = scratch.keep(
            filter_newer_changes(
                cards.withColumnRenamed("ingested_at", "updated_ts"),
                stored_df,
                [AGENT_KEY],
            )
        )
        items = newer_cards.select(
            AGENT_KEY, "agent_id", "updated_ts", inline(deduplicate_items(section))
        )
        replacement_df = add_stored_timestamps(
            items, stored_df, [AGENT_KEY, *section.key]
        )
        replacement_df = replacement_df.withColumn(
            "created_ts", coalesce("stored_created_ts", "updated_ts")
        )
        lake.replace(section.table, replacement_df, newer_cards.select(AGENT_KEY))


def upsert_children(
    lake: Lake, deliveries: DataFrame, agents: DataFrame, section: Section
) -> DataFrame:
    """Upsert the latest version of each item without deleting any items.

    Only agents registered in `agents` are changed. Returns the upserted keys, each with its `action`.
    """
    keys = [AGENT_KEY, *section.key]
    with Scratch(lake.spark) as scratch:
        cards = _filter_registered_cards(lake, deliveries, agents, section, scratch)
        items = explode_section_items(
            cards, section, AGENT_KEY, "agent_id", *DELIVERY_ORDER
        )
        changes = latest(
            items, keys, [*DELIVERY_ORDER, "position", "agent_id", *section.values]
        )
        changes = changes.withColumnRenamed("ingested_at", "updated_ts")
        upserts = Scratch(lake.spark).keep(
            compute_upserts(changes, lake.read(section.table), keys)
        )
    lake.replace(section.table, upserts, upserts.select(*keys))
    return upserts.select(*keys, "action")


def find_retired_agents(identifications: DataFrame) -> DataFrame:
    retired_agents = filter_current(identifications).filter(
        normalize_label("governance_status") == "retired"
    )
    return retired_agents.filter(not_null(AGENT_KEY)).select(AGENT_KEY)


def erase_agents(
    lake: Lake, agents: DataFrame, tables: Sequence[Table] = INVENTORY_TABLES
) -> None:
    """Delete all rows for the given agents, including historical versions.

    The agents are recorded as pending erasures first and cleared last, so a restart completes the same erasure even
    if the rows that identified them are already deleted. A tombstone prevents old cards from restoring an agent; a
    newer card registers it again.
    """
    lake.append_new(PENDING_ERASURES, agents.filter(not_null(AGENT_KEY)), [AGENT_KEY])
    pending_erasures = lake.read(PENDING_ERASURES)
    card_timestamps = union_all(
        semi_join(lake.read(table), pending_erasures).selectExpr(
            *NATURAL_KEY, f"{timestamp_expr} AS last_card_ts"
        )
        for table, timestamp_expr in (
            (CARD_DIGESTS, "ingested_at"),
            (AGENTS, "greatest(valid_from_ts, updated_ts)"),
        )
    )
    lake.append_new(
        TOMBSTONES,
        latest(card_timestamps.dropna(), NATURAL_KEY, ["last_card_ts"]),
        TOMBSTONES.columns,
    )
    run_concurrently(
        lake.spark, [partial(lake.delete, table, pending_erasures) for table in tables]
    )
    lake.delete(PENDING_ERASURES, pending_erasures)


def erase_retired_agents(
    lake: Lake, tables: Sequence[Table] = INVENTORY_TABLES
) -> DataFrame:
    """Erase agents whose current governance status is retired, and return deleted and remaining counts per table."""

    def get_current_counts() -> DataFrame:
        return compute_table_counts({table.name: lake.read(table) for table in tables})

    counts_before = Scratch(lake.spark).keep(
        get_current_counts().selectExpr("table_name", "row_count AS rows_before")
    )
    erase_agents(lake, find_retired_agents(lake.read(IDENTIFICATIONS)), tables)
    return counts_before.join(get_current_counts(), "table_name").selectExpr(
        "table_name",
        "rows_before",
        "rows_before - row_count AS rows_deleted",
        "row_count AS rows_after",
        "agent_count AS agents_after",
    )
