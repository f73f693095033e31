"""Reports on reviews, oversight and the governance event audit trail."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    date_add,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnull,
    lit,
    sequence,
    unix_micros,
    when,
    xxhash64,
)

from govlake import facts
from govlake.functions.risk import DEFAULT_POLICY, RiskPolicy
from govlake.functions.text import normalize_label
from govlake.functions.times import timestamp_literal, utc_day
from govlake.model.tables import AGENT_KEY
from govlake.operators.frames import not_null
from govlake.operators.intervals import join_as_of, build_timeline
from govlake.operators.sequences import (
    drop_consecutive_duplicates,
    last_preceding,
    add_window_columns,
    profile_keys,
)

_EVENT_KEY = "governance_event_id"
# 2^14 HyperLogLog registers give a standard error below 1% at any cardinality.
_SKETCH_BITS = 14


def events_with_config(events: DataFrame, configurations: DataFrame) -> DataFrame:
    """Deduplicate events and as-of join each to its agent's configuration at event time, if any."""
    config_columns = [
        "valid_from_ts",
        "autonomy_level",
        "access_scope",
        "execution_mode",
        "human_in_the_loop_flag",
    ]
    distinct_events = events.select(
        _EVENT_KEY, AGENT_KEY, "event_type", "event_ts", "status"
    ).distinct()
    key_profile = profile_keys(
        events.select(AGENT_KEY).union(configurations.select(AGENT_KEY)), AGENT_KEY
    )
    return (
        join_as_of(
            distinct_events,
            build_timeline(configurations, [AGENT_KEY], config_columns),
            key_profile,
            "event_ts",
            _EVENT_KEY,
        )
        .select(*distinct_events.columns, "version.*")
        .withColumnRenamed("valid_from_ts", "config_valid_from_ts")
    )


def _micros_until_next(default_end: Column) -> Column:
    return unix_micros(coalesce("next_start", default_end)) - unix_micros("event_ts")


def time_in_status(events: DataFrame, report_time: datetime) -> DataFrame:
    """Return the duration and number of intervals per agent and status. A status lasts until the next event."""
    report_ts = timestamp_literal(report_time)
    status_events = events.filter(
        not_null(AGENT_KEY, "status") & (col("event_ts") < report_ts)
    )
    distinct_events = status_events.select(
        AGENT_KEY, "event_ts", _EVENT_KEY, "status"
    ).distinct()
    duration = _micros_until_next(report_ts)
    return (
        drop_consecutive_duplicates(
            distinct_events,
            profile_keys(status_events, AGENT_KEY),
            ["event_ts", _EVENT_KEY],
            ["status"],
        )
        .groupBy(AGENT_KEY, "status")
        .agg(
            F.sum(duration).alias("total_micros"),
            count("*").alias("spell_count"),
            F.max(duration).alias("longest_spell_micros"),
            bool_or(isnull("next_start")).alias("is_latest"),
        )
    )


def incident_episodes(events: DataFrame, report_time: datetime) -> DataFrame:
    """Return the intervals in which each agent had an open incident, with their durations as of `report_time`.

    Events have no incident ID, so an episode runs from an `open` event to the agent's next `closed` event.
    """
    report_ts = timestamp_literal(report_time)
    status = normalize_label("status")
    is_incident_event = (
        (normalize_label("event_type") == "incident")
        & status.isin("open", "closed")
        & (col("event_ts") < report_ts)
    )
    incident_events = events.filter(not_null(AGENT_KEY) & is_incident_event).select(
        AGENT_KEY, "event_ts", _EVENT_KEY, status.alias("status")
    )
    return (
        drop_consecutive_duplicates(
            incident_events.distinct(),
            profile_keys(incident_events, AGENT_KEY),
            ["event_ts", _EVENT_KEY],
            ["status"],
        )
        .filter("status = 'open'")
        .select(
            AGENT_KEY,
            col(_EVENT_KEY).alias("opening_event_id"),
            col("event_ts").alias("opened_ts"),
            col("next_start").alias("closed_ts"),
            _micros_until_next(report_ts).alias("open_micros"),
        )
    )


def unapproved_deployments(events: DataFrame) -> DataFrame:
    """Return deployments whose agent's latest completed review, at or before deployment, is missing or not approved."""
    event_type = normalize_label("event_type")
    relevant_events = events.filter(
        not_null(AGENT_KEY, "event_ts")
        & event_type.isin("deployment", "review_completed")
    ).select(
        _EVENT_KEY,
        AGENT_KEY,
        "event_ts",
        "actor_name",
        "status",
        (event_type == "deployment").alias("is_deployment"),
    )
    reviews_first_order = ["event_ts", "is_deployment", _EVENT_KEY]
    review = expr(
        f"""CASE WHEN NOT is_deployment
        THEN struct({_EVENT_KEY} AS review_event_id, event_ts AS review_ts, status AS review_status) END"""
    )
    return (
        add_window_columns(
            relevant_events.distinct(),
            profile_keys(relevant_events, AGENT_KEY),
            reviews_first_order,
            review=last_preceding(review),
        )
        .filter(
            col("is_deployment")
            & ~normalize_label("review.review_status").eqNullSafe("approved")
        )
        .select(_EVENT_KEY, AGENT_KEY, "event_ts", "actor_name", "review.*")
    )


def overdue_reviews(
    agents: DataFrame,
    configurations: DataFrame,
    assessment_feed: DataFrame,
    report_time: datetime,
    max_approval_age: timedelta = timedelta(days=30),
) -> DataFrame:
    """Return current agents due for review: NEVER_APPROVED, RECONFIGURED since approval, or with a STALE approval."""
    approvals = (
        facts.get_latest_revisions(
            assessment_feed, AGENT_KEY, "assessment_ts", "state_name"
        )
        .filter(normalize_label("state_name") == "approved")
        .groupBy(AGENT_KEY)
        .agg(F.max("assessment_ts").alias("last_approved_ts"))
    )
    config_changes = configurations.groupBy(AGENT_KEY).agg(
        F.max("valid_from_ts").alias("last_config_ts")
    )
    last_approved_ts = col("last_approved_ts")
    reason = (
        when(last_approved_ts.isNull(), "NEVER_APPROVED")
        .when(col("last_config_ts") > last_approved_ts, "RECONFIGURED")
        .when(
            last_approved_ts < timestamp_literal(report_time - max_approval_age),
            "STALE",
        )
    )
    return (
        facts.get_current_agent_ids(agents)
        .join(approvals, AGENT_KEY, "left")
        .join(config_changes, AGENT_KEY, "left")
        .select(AGENT_KEY, reason.alias("reason"), "last_approved_ts", "last_config_ts")
        .filter(not_null("reason"))
    )


def oversight_gaps(
    agents: DataFrame,
    configurations: DataFrame,
    identifications: DataFrame,
    applications: DataFrame,
    processes: DataFrame,
    agent_risk: DataFrame,
    policy: RiskPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Return high-risk production agents that declare no human in the loop, with their critical asset counts."""
    unsupervised_agents = (
        agent_risk.filter(col("risk_score") >= policy.high_from)
        .select(AGENT_KEY, "risk_score")
        .join(facts.get_current_agent_ids(agents), AGENT_KEY)
        .join(
            facts.get_current_agent_ids(
                identifications.filter(normalize_label("environment") == "prod")
            ),
            AGENT_KEY,
        )
        .join(
            facts.get_current_agent_ids(
                configurations.filter("human_in_the_loop_flag")
            ),
            AGENT_KEY,
            "left_anti",
        )
    )
    is_critical = normalize_label("criticality") == "critical"
    return facts.with_asset_counts(
        unsupervised_agents,
        critical_application_count=(
            applications.filter(is_critical),
            "business_application_id",
        ),
        critical_process_count=(processes.filter(is_critical), "business_process_id"),
    )


def active_participants(events: DataFrame, trailing_days: int = 7) -> DataFrame:
    """Estimate distinct agents and actors per UTC day and event type over a trailing window that includes that day.

    HyperLogLog sketches are built once per day and merged across the window to avoid rescanning the events.
    """

    def build_sketch(column: str) -> Column:
        # Hash first because the sketch ignores empty strings, which must count as a distinct value here.
        return hll_sketch_agg(when(not_null(column), xxhash64(column)), _SKETCH_BITS)

    return (
        events.filter(not_null("event_ts"))
        .groupBy(utc_day("event_ts").alias("day"), "event_type")
        .agg(
            build_sketch(AGENT_KEY).alias("agents"),
            build_sketch("actor_name").alias("actors"),
        )
        .withColumn("age", explode(sequence(lit(0), lit(trailing_days - 1))))
        .groupBy(date_add("day", "age").alias("event_day"), "event_type")
        .agg(
            hll_sketch_estimate(hll_union_agg("agents")).alias("agent_estimate"),
            hll_sketch_estimate(hll_union_agg("actors")).alias("actor_estimate"),
            F.min("age").alias("days_idle"),
        )
        .filter("days_idle = 0")
        .drop("days_idle")
    )
