"""Publish the curated layer: daily agent profile and risk snapshots, and use-case risk roll-ups."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, expr, greatest, lead, least, lit

from govlake import facts
from govlake.functions.risk import DEFAULT_POLICY, RiskPolicy
from govlake.functions.times import (
    as_utc,
    timestamp_literal,
    epoch_day_to_timestamp,
    next_midnight_number,
)
from govlake.model import tables
from govlake.model.feeds import ASSESSMENT_FEED, GOVERNANCE_FEED
from govlake.model.sections import USE_CASE_ROLLUPS
from govlake.model.support import RISK_SNAPSHOTS
from govlake.model.tables import AGENT_KEY, SENSITIVITY_FLAGS, Table
from govlake.operators.frames import not_null
from govlake.operators.history import filter_current
from govlake.operators.joins import null_safe_join
from govlake.operators.latest import latest
from govlake.reports.risk import use_case_risk
from govlake.session import run_concurrently
from govlake.sources.dataset import Dataset
from govlake.sources.lake import Lake
from govlake.sources.scratch import Scratch

_EPOCH = date(1970, 1, 1)


@dataclass(frozen=True)
class CoreInputs:
    """Inputs for building snapshots. `assessments(*columns)` returns the current version of each assessment."""

    read: Callable[[Table], DataFrame]
    assessments: Callable[..., DataFrame]
    events: Table

    @classmethod
    def of_lake(cls, lake: Lake) -> CoreInputs:
        return cls(
            lake.read,
            lambda *_: filter_current(lake.read(tables.RISK_ASSESSMENTS)),
            tables.GOVERNANCE_EVENTS,
        )

    @classmethod
    def of_export(
        cls, export: Dataset, policy: RiskPolicy = DEFAULT_POLICY
    ) -> CoreInputs:
        """Create inputs from exported inventory tables, reading assessments and events directly from their feeds."""

        def read_assessments(*columns: str) -> DataFrame:
            scored_revisions = facts.fill_missing_scores(
                export.read(ASSESSMENT_FEED), policy
            )
            return facts.get_latest_revisions(
                scored_revisions, AGENT_KEY, "assessment_ts", *columns
            )

        return cls(export.read, read_assessments, GOVERNANCE_FEED)

    def latest_assessment(self, *columns: str) -> DataFrame:
        return facts.latest_assessment(self.assessments(*columns), *columns)

    def business_links(self) -> dict[str, tuple[DataFrame, str]]:
        return {
            "business_application_count": (
                self.read(tables.BUSINESS_APPLICATIONS),
                "business_application_id",
            ),
            "business_process_count": (
                self.read(tables.BUSINESS_PROCESSES),
                "business_process_id",
            ),
        }


def agent_profiles(core: CoreInputs, snapshot_ts: datetime) -> DataFrame:
    """Build one `agent_360` row per current agent, with its assets, data sensitivity flags and latest risk.

    Child tables have no history, so `snapshot_ts` only labels the current state.
    """
    models = core.read(tables.AI_MODELS)
    data_sources = core.read(tables.DATA_SOURCES)
    profiles = facts.with_asset_counts(
        facts.get_current_version(
            core.read(tables.AGENTS), "agent_id", "agent_name", "agent_description"
        ),
        tool_count=(core.read(tables.TOOLS), "tool_id"),
        data_source_count=(data_sources, "relationship_id"),
        ai_model_count=(models, "ai_model_id"),
        **core.business_links(),
    )
    for fact_df in (
        facts.get_current_version(
            core.read(tables.CONFIGURATIONS),
            "autonomy_level",
            "memory_type",
            "reasoning_model",
        ),
        facts.get_primary_model(models),
        facts.get_sensitivity_flags(data_sources),
        core.latest_assessment("blended_risk_score", "blended_risk_class", "summary"),
        facts.latest_event_status(core.read(core.events)),
    ):
        profiles = profiles.join(fact_df, AGENT_KEY, "left")
    return (
        profiles.fillna(False, list(SENSITIVITY_FLAGS))
        .withColumnsRenamed(
            {
                "blended_risk_score": "latest_risk_score",
                "blended_risk_class": "latest_risk_class",
            }
        )
        .withColumn("snapshot_ts", timestamp_literal(snapshot_ts))
        .select(*tables.AGENT_360.columns)
    )


def risk_dashboard(core: CoreInputs, snapshot_ts: datetime) -> DataFrame:
    """Build one `agent_risk_dashboard` row per current agent that has an assessment, scored or not."""
    agents = facts.get_current_version(
        core.read(tables.AGENTS), "agent_id", "agent_name"
    )
    latest_assessments = core.latest_assessment(
        "state_name",
        *facts.SCORE_TO_CLASS_COLUMN,
        *facts.SCORE_TO_CLASS_COLUMN.values(),
    )
    return (
        facts.with_asset_counts(
            agents.join(latest_assessments, AGENT_KEY), **core.business_links()
        )
        .join(facts.get_primary_model(core.read(tables.AI_MODELS)), AGENT_KEY, "left")
        .withColumn("snapshot_ts", timestamp_literal(snapshot_ts))
        .select(*tables.RISK_DASHBOARD.columns)
    )


_SNAPSHOT_BUILDERS = {
    tables.AGENT_360: agent_profiles,
    tables.RISK_DASHBOARD: risk_dashboard,
}


def publish_snapshot(
    lake: Lake, core: CoreInputs, table: Table, snapshot_ts: datetime
) -> DataFrame:
    """Overwrite only the curated table's partition for the UTC day of `snapshot_ts` and return the snapshot."""
    partition_days = [as_utc(snapshot_ts).date().isoformat()]
    lake.replace_days(
        table, _SNAPSHOT_BUILDERS[table](core, snapshot_ts), partition_days
    )
    return lake.read(table, partition_days)


def publish_use_case_risk(
    lake: Lake, agent_risk: DataFrame, policy: RiskPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Aggregate agent `risk_score` by use case, update the stored use-case rows, and return the roll-up."""
    use_cases = lake.read(tables.AI_USE_CASES)
    rollup = Scratch(lake.spark).keep(use_case_risk(use_cases, agent_risk, policy))
    lake.replace(
        tables.AI_USE_CASES,
        null_safe_join(use_cases.drop(*USE_CASE_ROLLUPS), rollup, ["identifier"]),
    )
    return rollup


def publish_all(
    lake: Lake, snapshot_ts: datetime, policy: RiskPolicy = DEFAULT_POLICY
) -> None:
    """Publish both snapshots and the use-case roll-ups from the lake's core tables."""
    core = CoreInputs.of_lake(lake)
    agent_risk = core.latest_assessment("blended_risk_score").withColumnRenamed(
        "blended_risk_score", "risk_score"
    )
    snapshot_tasks = [
        partial(publish_snapshot, lake, core, table, snapshot_ts)
        for table in _SNAPSHOT_BUILDERS
    ]
    run_concurrently(
        lake.spark,
        [*snapshot_tasks, partial(publish_use_case_risk, lake, agent_risk, policy)],
    )


def compute_daily_risk(
    agents: DataFrame,
    assessment_feed: DataFrame,
    first_day: date,
    last_day: date,
    policy: RiskPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Compute each agent's point-in-time risk at every UTC midnight in a date range, using data delivered by then.

    Both inputs are read once for the whole range: each row is exploded into one row per midnight at which it is valid.
    """
    range_start = lit((first_day - _EPOCH).days)
    range_end = lit((last_day - _EPOCH).days + 1)

    def get_first_effective_day(ts_column: str) -> Column:
        return greatest(next_midnight_number(ts_column), range_start)

    def explode_days(df: DataFrame, valid_until: Column) -> DataFrame:
        intervals = (
            df.withColumn("until", least(valid_until, range_end))
            .filter(not_null(AGENT_KEY))
            .filter("since < until")
        )
        return intervals.withColumn("day", expr("explode(sequence(since, until - 1))"))

    value_columns = ["assessment_ts", "state_name", "risk_score"]
    revisions = facts.score_revisions(assessment_feed, policy).filter(
        col("ingested_at") <= epoch_day_to_timestamp(range_end - 1)
    )
    # Keep one revision per assessment and day, so each window partition has at most one row per day in the range.
    daily_revisions = latest(
        revisions.withColumn("since", get_first_effective_day("ingested_at")),
        ["risk_assessment_id", "since"],
        ["ingested_at", "ingest_id", AGENT_KEY, *value_columns],
    )
    next_revision_day = lead("since").over(
        Window.partitionBy("risk_assessment_id").orderBy("since")
    )
    order_columns = ["assessment_ts", "risk_assessment_id", *value_columns]
    risk_intervals = latest(
        daily_revisions.withColumn("superseded", next_revision_day),
        [AGENT_KEY, "since", "superseded"],
        order_columns,
    )
    daily_risk = latest(
        explode_days(risk_intervals, col("superseded")),
        ["day", AGENT_KEY],
        order_columns,
    )

    versions = agents.filter(not_null("valid_from_ts")).withColumn(
        "since", get_first_effective_day("valid_from_ts")
    )
    daily_versions = explode_days(versions, next_midnight_number("valid_to_ts"))
    daily_names = latest(
        daily_versions, ["day", AGENT_KEY], ["valid_from_ts", "agent_name"]
    )
    snapshots = daily_names.join(daily_risk, ["day", AGENT_KEY]).withColumn(
        "snapshot_ts", epoch_day_to_timestamp(col("day"))
    )
    return snapshots.select(*RISK_SNAPSHOTS.columns)


def backfill_risk_snapshots(
    lake: Lake,
    agents: DataFrame,
    assessment_feed: DataFrame,
    first_day: date,
    last_day: date,
    policy: RiskPolicy = DEFAULT_POLICY,
) -> None:
    """Rebuild the risk snapshots from `first_day` to `last_day` inclusive, leaving other days unchanged."""
    partition_days = [
        (first_day + timedelta(offset)).isoformat()
        for offset in range((last_day - first_day).days + 1)
    ]
    lake.replace_days(
        RISK_SNAPSHOTS,
        compute_daily_risk(agents, assessment_feed, first_day, last_day, policy),
        partition_days,
    )
