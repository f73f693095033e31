"""Data quality reports for the data stewards who maintain the inventory and its feeds."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, isnull, lit, unix_micros

from govlake.functions.text import is_filled, normalize_label
from govlake.functions.times import utc_day
from govlake.model.sections import Section
from govlake.model.tables import AGENT_KEY, NATURAL_KEY
from govlake.operators.frames import not_null, union_all
from govlake.operators.latest import latest
from govlake.sources.cards import parse_valid_cards


def shadow_agents(
    agents: DataFrame, deliveries: DataFrame, assessments: DataFrame, events: DataFrame
) -> DataFrame:
    """Return agents found in a feed but never in the inventory, with record counts and first/last seen timestamps."""
    feeds = {
        "card": (parse_valid_cards(deliveries), "ingest_id"),
        "assessment": (assessments, "risk_assessment_id"),
        "event": (events, "governance_event_id"),
    }
    feed_records = union_all(
        df.selectExpr(
            *NATURAL_KEY, f"'{kind}' AS kind", f"{id_col} AS record", "ingested_at"
        )
        for kind, (df, id_col) in feeds.items()
    )
    return (
        feed_records.filter(is_filled("source_system") & is_filled("agent_id"))
        .groupBy(*NATURAL_KEY, "kind", "record")
        .agg(
            F.min("ingested_at").alias("first_seen_ts"),
            F.max("ingested_at").alias("last_seen_ts"),
        )
        .groupBy(*NATURAL_KEY)
        .agg(
            *[expr(f"count_if(kind = '{kind}') AS {kind}_count") for kind in feeds],
            F.min("first_seen_ts").alias("first_seen_ts"),
            F.max("last_seen_ts").alias("last_seen_ts"),
        )
        .join(
            agents.select(*NATURAL_KEY, lit(True).alias("is_held")).distinct(),
            list(NATURAL_KEY),
            "left",
        )
        .filter("is_held IS NULL")
        .drop("is_held")
    )


def asset_conflicts(assets: Mapping[Section, DataFrame]) -> DataFrame:
    """Return shared asset fields with conflicting values across agents, along with the most frequent value.

    Only each agent's latest row per asset is counted. Blank values, case and surrounding whitespace are ignored.
    """

    def unpivot_latest_values(section: Section, df: DataFrame) -> DataFrame:
        (key,) = section.key
        stack_args = ", ".join(f"'{name}', {name}" for name in section.values)
        return latest(
            df.filter(not_null(AGENT_KEY, key)),
            [AGENT_KEY, key],
            ["updated_ts", *section.values],
        ).selectExpr(
            f"'{section.table.name}' AS table_name",
            f"{key} AS asset_id",
            f"stack({len(section.values)}, {stack_args}) AS (field_name, value)",
        )

    group_cols = ["table_name", "asset_id", "field_name"]
    return (
        union_all(unpivot_latest_values(section, df) for section, df in assets.items())
        .filter(is_filled("value"))
        .groupBy(*group_cols, normalize_label("value").alias("value"))
        .agg(count("*").alias("agents"))
        .groupBy(*group_cols)
        .agg(
            count("*").alias("value_count"),
            expr("max(struct(agents, value)).value AS leading_value"),
            F.max("agents").alias("agreeing_agent_count"),
            expr("sum(agents) - max(agents) AS dissenting_agent_count"),
        )
        .filter("value_count > 1")
    )


def event_feed_health(
    feed: DataFrame, late_threshold: timedelta = timedelta(hours=1)
) -> DataFrame:
    """Count duplicate, late, future-dated and incomplete events per source system and UTC ingestion date."""
    lag_micros = unix_micros("ingested_at") - unix_micros("event_ts")
    return (
        feed.groupBy(
            "governance_event_id",
            "source_system",
            utc_day("ingested_at").alias("ingest_day"),
            lag_micros.alias("lag"),
            isnull(AGENT_KEY).alias("is_unattributed"),
        )
        .agg(expr("count(*) - 1 AS copies"))
        .groupBy("source_system", "ingest_day")
        .agg(
            count("*").alias("event_count"),
            F.sum("copies").alias("copy_count"),
            count_if(col("lag") > late_threshold // timedelta(microseconds=1)).alias(
                "late_count"
            ),
            count_if(col("lag") < 0).alias("future_dated_count"),
            count_if(isnull("lag")).alias("undated_count"),
            count_if("is_unattributed").alias("unattributed_count"),
            F.max("lag").alias("longest_lag_micros"),
        )
    )
