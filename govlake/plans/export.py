"""Rebuild agent cards from the core tables to export the inventory to another registry or an auditor."""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    collect_list,
    size,
    sort_array,
    struct,
    to_json,
)

from govlake.model import sections
from govlake.model.sections import Section
from govlake.model.tables import AGENT_KEY, AGENTS, NATURAL_KEY, Table
from govlake.operators.frames import not_null
from govlake.operators.history import filter_current
from govlake.operators.latest import latest
from govlake.sources.folders import Folder
from govlake.sources.scratch import Scratch

_OBJECT_SECTIONS = (sections.CONFIGURATION, sections.IDENTIFICATION)
_ARRAY_SECTIONS = (
    sections.TOOLS,
    sections.AI_MODELS,
    sections.DATA_SOURCES,
    sections.BUSINESS_APPLICATIONS,
    sections.BUSINESS_PROCESSES,
    sections.AI_USE_CASES,
)
_EXPORT_VERSION_PATTERN = re.compile(r"edition-(\d+)")
_COMPLETION_MARKER = "_COMPLETE"


def _get_latest_current_version(
    df: DataFrame, section: Section, *columns: str
) -> DataFrame:
    current_df = filter_current(df).filter(not_null(AGENT_KEY))
    return latest(
        current_df, [AGENT_KEY], [section.version_start, *columns, *section.fields]
    )


def _collect_section_items(df: DataFrame, section: Section) -> DataFrame:
    items = latest(
        df.filter(not_null(AGENT_KEY, *section.key)),
        [AGENT_KEY, *section.key],
        ["updated_ts", *section.values],
    )
    sorted_items = sort_array(collect_list(struct(*section.key, *section.values)))
    return items.groupBy(AGENT_KEY).agg(sorted_items.alias(section.name))


def rebuild_cards(core_tables: Mapping[Table, DataFrame]) -> DataFrame:
    """Build one JSON line per current agent in the delivered card format, along with its item count.

    Object sections use the latest current version, and array items use the last updated row per key. Null fields are
    omitted. Duplicate and superseded rows are dropped before items are collected, so a task holds no more data per
    agent than its card contains.
    """
    cards = _get_latest_current_version(
        core_tables[AGENTS], sections.HEADER, *NATURAL_KEY
    )
    for section in _OBJECT_SECTIONS:
        section_struct = struct(*section.fields).alias(section.name)
        cards = cards.join(
            _get_latest_current_version(core_tables[section.table], section).select(
                AGENT_KEY, section_struct
            ),
            AGENT_KEY,
            "left",
        )
    for section in _ARRAY_SECTIONS:
        cards = cards.join(
            _collect_section_items(core_tables[section.table], section),
            AGENT_KEY,
            "left",
        )
    cards = cards.withColumns(
        {section.name: coalesce(section.name, array()) for section in _ARRAY_SECTIONS}
    )
    payload_fields = [
        "agent_id",
        *sections.HEADER.fields,
        *[section.name for section in (*_OBJECT_SECTIONS, *_ARRAY_SECTIONS)],
    ]
    return cards.select(
        AGENT_KEY,
        *NATURAL_KEY,
        sum(size(section.name).cast("long") for section in _ARRAY_SECTIONS).alias(
            "item_count"
        ),
        to_json(struct(*payload_fields), {"ignoreNullFields": "true"}).alias(
            "payload_json_text"
        ),
    )


def _list_export_versions(folder: Folder) -> dict[int, Folder]:
    matches = filter(None, map(_EXPORT_VERSION_PATTERN.fullmatch, folder.names()))
    return {int(match[1]): folder.child(match[0]) for match in matches}


def get_current_export_path(spark: SparkSession, folder: str) -> str:
    """Return the path of the completed export with the highest version number."""
    versions = _list_export_versions(Folder(spark, folder))
    for version in sorted(versions, reverse=True):
        if _COMPLETION_MARKER in versions[version].names():
            return versions[version].uri
    raise FileNotFoundError(f"{folder} holds no complete export.")


def export_cards(core_tables: Mapping[Table, DataFrame], folder: str) -> DataFrame:
    """Write the cards as UTF-8 JSON Lines and return the exported `rebuild_cards` rows.

    Each run writes to `<folder>/edition-<number>`, which supersedes the previous export once its completion marker
    is written. Readers therefore never see a partial export, and nothing in the caller's folder is deleted.
    """
    spark = core_tables[AGENTS].sparkSession
    cards = Scratch(spark).keep(rebuild_cards(core_tables))
    export_root = Folder(spark, folder)
    version_folder = export_root.child(
        f"edition-{max(_list_export_versions(export_root), default=0) + 1:06d}"
    )
    cards.select("payload_json_text").write.text(version_folder.uri)
    version_folder.write_text(_COMPLETION_MARKER)
    return cards
