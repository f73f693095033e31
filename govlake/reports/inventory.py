"""Inventory reports: current state, point-in-time snapshots and change history."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    grouping_id,
    lit,
    struct,
)

from govlake import facts
from govlake.functions.times import timestamp_literal
from govlake.model.sections import CONFIGURATION
from govlake.model.tables import AGENT_KEY, NATURAL_KEY
from govlake.operators.frames import not_null, union_all
from govlake.operators.history import audit_history
from govlake.operators.latest import latest
from govlake.operators.sequences import Lag, add_window_columns, profile_keys
from govlake.operators.similarity import find_similar_owners
from govlake.sources.scratch import Scratch


def current_inventory(
    agents: DataFrame, configurations: DataFrame, identifications: DataFrame
) -> DataFrame:
    """Return current agents with their current configuration and ownership, with no fallback to older versions."""
    config = facts.get_current_version(
        configurations, "autonomy_level", "access_scope", "human_in_the_loop_flag"
    )
    ownership = facts.get_current_version(
        identifications, "owner", "environment", "cost_center", "governance_status"
    )
    return (
        facts.get_current_version(agents, *NATURAL_KEY, "agent_name", "card_version")
        .join(config, AGENT_KEY, "left")
        .join(ownership, AGENT_KEY, "left")
    )


def inventory_as_of(
    agents: DataFrame, configurations: DataFrame, as_of: datetime
) -> DataFrame:
    """Return each agent and its configuration as of the given timestamp."""
    agent_versions = facts.get_version_as_of(
        agents, as_of, *NATURAL_KEY, "agent_name", "protocol_version", "card_version"
    )
    config = facts.get_version_as_of(configurations, as_of, *CONFIGURATION.fields)
    return agent_versions.withColumnRenamed(
        "valid_from_ts", "agent_valid_from_ts"
    ).join(
        config.withColumnRenamed("valid_from_ts", "config_valid_from_ts"),
        AGENT_KEY,
        "left",
    )


def inventory_snapshot(
    agents: DataFrame, configurations: DataFrame, events: DataFrame, as_of: datetime
) -> DataFrame:
    """Return each agent's name, main settings and latest governance status as of the given timestamp."""
    config = facts.get_version_as_of(
        configurations, as_of, "autonomy_level", "memory_type", "reasoning_model"
    )
    return (
        facts.get_version_as_of(agents, as_of, "agent_name")
        .join(config, AGENT_KEY, "left")
        .drop("valid_from_ts")
        .join(
            facts.latest_event_status(
                events.filter(col("event_ts") <= timestamp_literal(as_of))
            ),
            AGENT_KEY,
            "left",
        )
    )


def snapshot_diff(old_snapshot: DataFrame, new_snapshot: DataFrame) -> DataFrame:
    """Classify each agent in two snapshots as ADDED, REMOVED, CHANGED or UNCHANGED, and list the changed fields.

    `snapshot_ts` is excluded from the comparison, so the inputs can also be two daily snapshots of a curated table.
    """
    fields = sorted(set(old_snapshot.columns) - {AGENT_KEY, "snapshot_ts"})
    diff_exprs = ", ".join(
        f"if(old IS NULL OR new IS NULL OR old.{f} <=> new.{f}, NULL, '{f}')"
        for f in fields
    )
    return (
        old_snapshot.select(AGENT_KEY, struct(*fields).alias("old"))
        .join(
            new_snapshot.select(AGENT_KEY, struct(*fields).alias("new")),
            AGENT_KEY,
            "full",
        )
        .withColumn("changed_fields", expr(f"array_compact(array({diff_exprs}))"))
        .selectExpr(
            AGENT_KEY,
            """CASE WHEN old IS NULL THEN 'ADDED' WHEN new IS NULL THEN 'REMOVED'
                WHEN size(changed_fields) > 0 THEN 'CHANGED' ELSE 'UNCHANGED' END AS change_type""",
            "changed_fields",
        )
    )


def config_changes(configurations: DataFrame) -> DataFrame:
    """Return one row per configuration field changed since the agent's previous version, with old and new values."""
    fields = CONFIGURATION.fields
    versions = latest(
        configurations.filter(not_null(AGENT_KEY, "valid_from_ts")),
        [AGENT_KEY, "valid_from_ts"],
        fields,
    )
    stack_args = ", ".join(
        f"'{field}', string(before.{field}), string({field})" for field in fields
    )
    return (
        add_window_columns(
            versions,
            profile_keys(configurations, AGENT_KEY),
            ["valid_from_ts"],
            before=Lag(struct(*fields)),
        )
        .filter(not_null("before"))
        .selectExpr(
            AGENT_KEY,
            "valid_from_ts AS changed_at",
            f"stack({len(fields)}, {stack_args}) AS (field_name, old_value, new_value)",
        )
        .filter("NOT old_value <=> new_value")
    )


def invalid_histories(histories: Mapping[str, DataFrame]) -> DataFrame:
    """Return the agents with an invalid version history in each table.

    A history is invalid if it has gaps, overlaps, invalid intervals or duplicates, or lacks exactly one current row.
    """
    return union_all(
        audit_history(df.filter(not_null(AGENT_KEY)), [AGENT_KEY]).select(
            lit(name).alias("table_name"), "*"
        )
        for name, df in histories.items()
    )


def model_usage(ai_models: DataFrame) -> DataFrame:
    """Count distinct agents at each rollup level: provider, model and version."""
    group_columns = ["model_provider", "model_name", "model_version"]
    agent_models = ai_models.filter(not_null(AGENT_KEY))
    total_agent_count = agent_models.agg(count_distinct(AGENT_KEY)).scalar()
    return (
        agent_models.groupingSets(
            [[AGENT_KEY, *group_columns[:depth]] for depth in (3, 2, 1)],
            AGENT_KEY,
            *group_columns,
        )
        .agg(
            bit_count(grouping_id()).alias("grouping_level"),
            facts.any_true("is_primary_model"),
        )
        .groupBy("grouping_level", *group_columns)
        .agg(
            count("*").alias("agent_count"),
            count_if("is_primary_model").alias("primary_agent_count"),
        )
        .withColumn("agent_share", col("agent_count") / total_agent_count)
    )


def redundant_agents(
    tools: DataFrame, threshold: float = 0.8, min_tools: int = 3
) -> DataFrame:
    """Return consolidation candidates: agent pairs whose tool sets have a Jaccard similarity of at least `threshold`."""
    memberships = tools.filter(not_null(AGENT_KEY, "tool_id")).selectExpr(
        f"{AGENT_KEY} AS owner", "tool_id AS item"
    )
    pairs = find_similar_owners(
        memberships, threshold, min_tools, Scratch(tools.sparkSession)
    )
    return pairs.toDF("agent_a", "agent_b", "shared_tools", "total_tools").selectExpr(
        "*", "shared_tools / total_tools AS similarity"
    )
