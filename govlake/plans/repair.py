"""Repair imported core tables: quarantine invalid rows with a reason and fix version histories.

A row is quarantined with the first reason that applies:

- `copy`: it is an exact duplicate of another row.
- `orphan`: its agent key is null or missing from `agents`.
- `keyless`: its row key is null. For versioned tables, the row key is the version start time.
- `superseded`: another row with the same agent and key is current, was updated later or ends later.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
)

from govlake.functions.hashing import record_hash
from govlake.model import sections
from govlake.model.sections import Section
from govlake.model.support import QUARANTINE_TABLES
from govlake.model.tables import AGENT_KEY, AGENTS
from govlake.operators.frames import not_null, number_duplicates, union_all
from govlake.operators.joins import null_safe_join
from govlake.operators.sequences import drop_consecutive_duplicates, profile_keys
from govlake.session import run_concurrently
from govlake.sources.lake import Lake
from govlake.sources.scratch import Scratch

QUARANTINE_REASONS = ("copy", "orphan", "keyless", "superseded")

_PRECEDENCE_COLUMNS = ("is_current", "updated_ts", "valid_to_ts")


def _get_key_column(section: Section) -> Column:
    if section == sections.IDENTIFICATION:
        return coalesce("created_ts", "updated_ts")
    return col(section.key[0] if section.key else section.version_start)


def _read_known_agents(lake: Lake) -> DataFrame:
    """Return the distinct agent keys in `agents` and its quarantine table.

    Quarantined keys are included so that a rerun does not orphan the child rows of an agent with only `keyless` rows.
    """
    agent_keys = union_all(
        lake.read(table).select(AGENT_KEY)
        for table in (AGENTS, QUARANTINE_TABLES[AGENTS])
    )
    return (
        agent_keys.filter(not_null(AGENT_KEY))
        .distinct()
        .withColumn("is_known", lit(True))
    )


def _add_quarantine_reason(
    df: DataFrame, section: Section, known_agents: DataFrame
) -> DataFrame:
    """Add `row_key` and `quarantine_reason` columns. The reason is null for valid rows."""
    rank = struct(
        *[name for name in _PRECEDENCE_COLUMNS if name in df.columns],
        record_hash(*df.columns).alias("digest"),
    )
    ranking_columns = {"row_key": _get_key_column(section), "rank": rank}
    top_ranked = (
        df.withColumns(ranking_columns)
        .groupBy(AGENT_KEY, "row_key")
        .agg(F.max("rank")["digest"].alias("winner"))
    )
    numbered = number_duplicates(df, "copy_number").withColumns(ranking_columns)
    reason_expr = """CASE WHEN copy_number > 1 THEN 'copy' WHEN is_known IS NULL THEN 'orphan'
        WHEN row_key IS NULL THEN 'keyless' WHEN rank.digest != winner THEN 'superseded' END"""
    joined = null_safe_join(
        null_safe_join(numbered, top_ranked, [AGENT_KEY, "row_key"]),
        known_agents,
        [AGENT_KEY],
    )
    return joined.select(
        *df.columns, "row_key", expr(reason_expr).alias("quarantine_reason")
    )


def _repair_validity_intervals(valid_rows: DataFrame, section: Section) -> DataFrame:
    """Close each version at the start of the agent's next version, if any. `is_mended` flags the modified rows."""
    if section.key:
        return valid_rows.withColumn("is_mended", lit(False))
    versions = drop_consecutive_duplicates(
        valid_rows, profile_keys(valid_rows, AGENT_KEY), ["row_key"], ["row_key"]
    )
    closing_values = {"is_current": lit(False)}
    if "valid_to_ts" in valid_rows.columns:
        closing_values["valid_to_ts"] = col("next_start")
    is_closed = struct(*closing_values).eqNullSafe(
        struct(*[value.alias(name) for name, value in closing_values.items()])
    )
    needs_repair = isnotnull("next_start") & ~is_closed
    updates = {
        name: when(needs_repair, value).otherwise(col(name))
        for name, value in closing_values.items()
    }
    return versions.withColumns({"is_mended": needs_repair, **updates})


def _repair_table(
    lake: Lake, section: Section, known_agents: DataFrame, report_scratch: Scratch
) -> DataFrame:
    table = section.table
    with Scratch(lake.spark) as scratch:
        classified = scratch.keep(
            _add_quarantine_reason(lake.read(table), section, known_agents)
        )
        repaired = scratch.keep(
            _repair_validity_intervals(
                classified.filter(isnull("quarantine_reason")), section
            )
        )
        # The repair ID is a fingerprint of the input, so a restarted repair overwrites its own quarantine rows.
        fingerprint = concat_ws(
            "/", count("*"), F.sum(xxhash64(*table.columns).cast("decimal(38, 0)"))
        )
        repair_id = lit(classified.agg(fingerprint).first()[0]).alias("repair_id")
        quarantined = classified.filter(not_null("quarantine_reason")).withColumn(
            "table_name", lit(table.name)
        )
        lake.replace(
            QUARANTINE_TABLES[table],
            quarantined.select("*", repair_id),
            lake.spark.range(1).select(repair_id),
        )
        lake.replace(table, repaired)

        metric_inputs = [
            classified.selectExpr("true AS was_stored", "quarantine_reason"),
            repaired.select("is_mended"),
            lake.read(table).selectExpr("true AS is_stored"),
        ]
        return report_scratch.keep(
            union_all(metric_inputs).agg(
                lit(table.name).alias("table_name"),
                count("was_stored").alias("rows_before"),
                *[
                    count_if(col("quarantine_reason") == reason).alias(
                        f"{reason}_count"
                    )
                    for reason in QUARANTINE_REASONS
                ],
                count_if("is_mended").alias("mended_count"),
                count("is_stored").alias("rows_after"),
            )
        )


def repair_tables(lake: Lake) -> DataFrame:
    """Repair the nine inventory tables in place and return quarantined, repaired and remaining row counts for each.

    Full rows are written to quarantine before their table is modified. Rerunning after an interruption produces the
    same tables and quarantine contents, but the report covers only the remaining work.
    """
    report_scratch = Scratch(lake.spark)
    with Scratch(lake.spark) as scratch:
        known_agents = scratch.keep(_read_known_agents(lake))
        repairable_sections = [
            section for section in sections.ALL if section.table in QUARANTINE_TABLES
        ]
        repair_tasks = [
            partial(_repair_table, lake, section, known_agents, report_scratch)
            for section in repairable_sections
        ]
        return union_all(run_concurrently(lake.spark, repair_tasks))
