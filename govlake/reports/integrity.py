"""Referential integrity checks. No table declares key constraints, so orphaned IDs would otherwise go undetected."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, count, expr, lit

from govlake.model import sections
from govlake.model.feeds import CARD_DELIVERIES
from govlake.model.tables import AGENT_KEY, DATA_SOURCES
from govlake.operators.frames import create_literal_df, not_null, union_all
from govlake.sources.cards import get_latest_cards

_CHECK_KEY = ["table_name", "column_name"]
_PARENT_KEY = "parent_relationship_id"
_SERVER_REFERENCING_SECTIONS = (
    sections.TOOLS.only("mcp_server_id"),
    sections.PROMPT_TEMPLATES.only("mcp_server_id"),
)
_SERVER_ID_PATHS = [
    f"{section.name}.mcp_server_id" for section in _SERVER_REFERENCING_SECTIONS
]


def _check_agent_references(
    agents: DataFrame, child_tables: Mapping[str, DataFrame]
) -> DataFrame:
    references = union_all(
        df.select(lit(name).alias("table_name"), AGENT_KEY)
        for name, df in child_tables.items()
    )
    known_agents = agents.select(AGENT_KEY).distinct().withColumn("found", lit(True))
    reference_counts = (
        references.filter(not_null(AGENT_KEY))
        .groupBy("table_name", AGENT_KEY)
        .agg(count("*").alias("uses"))
    )
    return reference_counts.join(known_agents, AGENT_KEY, "left").select(
        "table_name", lit(AGENT_KEY).alias("column_name"), "uses", "found"
    )


def _check_parent_references(data_sources: DataFrame) -> DataFrame:
    """Check parent references by unpivoting each row's ID and parent ID, so one aggregation replaces a self-join."""
    unpivot_expr = f"stack(2, relationship_id, 0L, {AGENT_KEY} IS NOT NULL, {_PARENT_KEY}, 1L, false) AS (id, uses, found)"
    return (
        data_sources.selectExpr(AGENT_KEY, unpivot_expr)
        .filter(not_null("id"))
        .groupBy(AGENT_KEY, "id")
        .agg(F.sum("uses").alias("uses"), bool_or("found").alias("found"))
        .select(
            lit(DATA_SOURCES.name).alias("table_name"),
            lit(_PARENT_KEY).alias("column_name"),
            "uses",
            "found",
        )
    )


def _check_server_references(deliveries: DataFrame) -> DataFrame:
    stack_args = ", ".join(
        f"'{path}', array_compact({path})" for path in _SERVER_ID_PATHS
    )
    return (
        get_latest_cards(
            deliveries, sections.MCP_SERVERS.only(), *_SERVER_REFERENCING_SECTIONS
        )
        .selectExpr(
            "mcp_servers.identifier AS listed",
            f"stack({len(_SERVER_ID_PATHS)}, {stack_args}) AS (column_name, ids)",
        )
        .selectExpr("*", "explode(ids) AS id")
        .selectExpr("column_name", "1L AS uses", "array_contains(listed, id) AS found")
        .withColumn("table_name", lit(CARD_DELIVERIES.name))
    )


def orphan_counts(
    agents: DataFrame, child_tables: Mapping[str, DataFrame], deliveries: DataFrame
) -> DataFrame:
    """Count total and orphaned references per table and column.

    Checks the agent key of every row in `child_tables`, the parent ID of each data flow among them, and the server ID
    of each tool and prompt on an agent's latest card.
    """
    checks = [
        *((name, AGENT_KEY) for name in child_tables),
        *((CARD_DELIVERIES.name, path) for path in _SERVER_ID_PATHS),
    ]
    check_results = [
        _check_agent_references(agents, child_tables),
        _check_server_references(deliveries),
    ]
    if DATA_SOURCES.name in child_tables:
        checks.append((DATA_SOURCES.name, _PARENT_KEY))
        check_results.append(_check_parent_references(child_tables[DATA_SOURCES.name]))
    zero_counts = create_literal_df(agents.sparkSession, _CHECK_KEY, checks).withColumn(
        "uses", lit(0)
    )
    return (
        union_all([*check_results, zero_counts])
        .groupBy(*_CHECK_KEY)
        .agg(
            expr("sum(uses) AS reference_count"),
            expr("sum(if(found, 0, uses)) AS orphan_count"),
        )
    )
