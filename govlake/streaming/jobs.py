"""Streaming jobs that incrementally update lake tables. Each returns a writer for `start` or `run_available_now`.

Records can be redelivered or arrive arbitrarily late, so no watermark is safe and a state store would grow
without bound. The lake tables hold the state instead. Every micro-batch is applied idempotently, so Spark's
at-least-once processing after a restart still produces exactly-once results.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date, timedelta
from math import gcd

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, window
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from govlake import facts
from govlake.functions.hashing import record_hash
from govlake.functions.risk import DEFAULT_POLICY, RiskPolicy
from govlake.functions.text import normalize_label
from govlake.functions.times import utc_day
from govlake.identity import get_externally_issued_ids, with_internal_ids
from govlake.model import sections, support
from govlake.model.sections import Section
from govlake.model.tables import AGENT_KEY, AGENTS, RAW_CARDS, SENSITIVITY_FLAGS
from govlake.operators.frames import not_null
from govlake.operators.joins import null_safe_join, semi_join
from govlake.plans import feeds, ingest, normalize
from govlake.sources.lake import Lake, LakeReader, collect_partition_days
from govlake.sources.scratch import Scratch

_EVENT_ID = "governance_event_id"


def start(
    writer: DataStreamWriter, checkpoint_dir: str, trigger_interval: str = "1 minute"
) -> StreamingQuery:
    """Start the query with a processing-time trigger, resuming from the checkpoint."""
    return (
        writer.option("checkpointLocation", checkpoint_dir)
        .trigger(processingTime=trigger_interval)
        .start()
    )


def run_available_now(writer: DataStreamWriter, checkpoint_dir: str) -> None:
    """Process all data that has arrived since the last checkpoint, then stop."""
    writer.option("checkpointLocation", checkpoint_dir).trigger(
        availableNow=True
    ).start().awaitTermination()


def _for_each_batch(
    stream_df: DataFrame, process_batch: Callable[[DataFrame], None]
) -> DataStreamWriter:
    return stream_df.writeStream.foreachBatch(
        lambda batch_df, _: process_batch(batch_df)
    )


def _batch_name(lake: Lake, batch_id: int) -> str:
    """Build a micro-batch name that is stable across restarts, since the query id is stored in the checkpoint."""
    return f"stream-{lake.spark.sparkContext.getLocalProperty('sql.streaming.queryId')}-{batch_id}"


def land_cards(lake: Lake, deliveries: DataFrame) -> DataStreamWriter:
    """Ingest new deliveries into the raw layer and log each micro-batch as a separate ingestion run."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        run_id = _batch_name(lake, batch_id)
        ingest.ingest_raw_cards(
            lake, batch_df.withColumn("ingestion_run_id", lit(run_id))
        )
        ingested_df = lake.read(
            RAW_CARDS, collect_partition_days(RAW_CARDS, batch_df)
        ).filter(col("ingestion_run_id") == run_id)
        ingest.log_runs(lake, ingested_df, "stream_land_cards")

    return deliveries.writeStream.foreachBatch(process_batch)


def load_cards(
    lake: Lake, deliveries: DataFrame, parts: Sequence[Section] = sections.ALL
) -> DataStreamWriter:
    """Update the core tables for the given card sections, correcting history for late-arriving cards."""
    return _for_each_batch(
        deliveries, lambda batch_df: normalize.load_cards(lake, batch_df, parts)
    )


def append_events(lake: Lake, events: DataFrame) -> DataStreamWriter:
    """Append each governance event to the audit trail exactly once, keeping the internal id supplied by the feed."""
    return _for_each_batch(events, lambda batch_df: feeds.append_events(lake, batch_df))


def append_identified_events(lake: Lake, events: DataFrame) -> DataStreamWriter:
    """Append each event exactly once, resolving its agent's internal id from the lake as a batch refresh does."""

    def process_batch(batch_df: DataFrame) -> None:
        registered_ids = get_externally_issued_ids(
            LakeReader(lake.spark, lake.root.uri).read(AGENTS)
        )
        feeds.append_events(lake, with_internal_ids(batch_df, registered_ids))

    return _for_each_batch(events, process_batch)


def _shift_days(days: set[str], offsets: range) -> set[str]:
    ordinals = {
        date.fromisoformat(day).toordinal() + offset
        for day in days
        for offset in offsets
    }
    return {
        date.fromordinal(ordinal).isoformat()
        for ordinal in ordinals
        if 1 <= ordinal <= date.max.toordinal()
    }


def count_events(
    lake: Lake,
    events: DataFrame,
    length: timedelta = timedelta(hours=24),
    slide: timedelta = timedelta(hours=6),
) -> DataStreamWriter:
    """Maintain `event_counts`: deduplicated event counts by type and status over sliding windows.

    Each micro-batch counts only its new events and stores the partial counts under its batch name. Nearby windows
    are then re-aggregated from the partial counts of all batches, so late events fall into the correct windows and
    none is counted twice. A lake supports only one combination of window length and slide.
    """
    durations_us = [
        duration // timedelta(microseconds=1) for duration in (length, slide)
    ]
    pane_duration, *window_args = [
        f"{duration} microseconds" for duration in (gcd(*durations_us), *durations_us)
    ]
    days_spanned = -(-length // timedelta(days=1))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_name = _batch_name(lake, batch_id)
        days = collect_partition_days(support.COUNTED_EVENTS, batch_df)
        lake.append_new(
            support.COUNTED_EVENTS,
            batch_df.withColumn("batch", lit(batch_name)),
            [_EVENT_ID],
        )
        pane_counts = (
            lake.read(support.COUNTED_EVENTS, days)
            .filter(col("batch") == batch_name)
            .groupBy(
                "batch",
                window("event_ts", pane_duration).start.alias("pane_ts"),
                "event_type",
                "status",
            )
            .agg(count("*").alias("event_count"))
            .withColumn(
                "count_id", record_hash("batch", "pane_ts", "event_type", "status")
            )
        )
        lake.append_new(support.PANE_COUNTS, pane_counts, ["count_id"])
        start_days = _shift_days(days, range(-days_spanned, 1))
        window_counts = (
            lake.read(
                support.PANE_COUNTS, _shift_days(start_days, range(days_spanned + 1))
            )
            .groupBy(window("pane_ts", *window_args), "event_type", "status")
            .agg(F.sum("event_count").alias("event_count"))
            .selectExpr("window.start AS window_start", "window.end AS window_end", "*")
            .filter(utc_day("window_start").cast("string").isin(sorted(start_days)))
        )
        lake.replace_days(support.EVENT_COUNTS, window_counts, start_days)

    timestamped_events = events.filter(not_null("event_ts")).select(
        _EVENT_ID, "event_ts", "event_type", "status"
    )
    return timestamped_events.writeStream.foreachBatch(process_batch)


def track_latest_risk(
    lake: Lake, revisions: DataFrame, policy: RiskPolicy = DEFAULT_POLICY
) -> DataStreamWriter:
    """Maintain the `latest_risk` table: one row per agent with its most recent assessment.

    A revision can reassign an assessment to another agent, so both agents are recomputed. The previous agent falls
    back to its next most recent assessment, or its row is deleted. This needs only the latest streamed revision of
    each assessment. That state is updated last so that a replayed batch detects the same reassignment. Older
    revisions are retained only for backfills.
    """
    state_table = support.LATEST_REVISIONS
    value_columns = [
        column for column in state_table.columns if column != "risk_assessment_id"
    ]

    def union_with_state(df: DataFrame, keys_df: DataFrame) -> DataFrame:
        return (
            df
            if lake.is_unused(state_table)
            else df.unionByName(semi_join(lake.read(state_table), keys_df))
        )

    def process_batch(batch_df: DataFrame) -> None:
        lake.append_new(support.ASSESSMENT_REVISIONS, batch_df, ["ingest_id"])
        with Scratch(lake.spark) as scratch:
            assessment_ids = batch_df.select("risk_assessment_id").distinct()
            affected_revisions = scratch.keep(
                union_with_state(batch_df, assessment_ids)
            )
            affected_agents = (
                affected_revisions.filter(not_null(AGENT_KEY))
                .select(AGENT_KEY)
                .distinct()
            )
            agent_revisions = union_with_state(affected_revisions, affected_agents)
            lake.replace(
                support.LATEST_RISK,
                facts.get_latest_risk(agent_revisions, policy),
                affected_agents,
            )
            lake.replace(
                state_table,
                facts.get_latest_revisions(affected_revisions, *value_columns),
                assessment_ids,
            )

    return _for_each_batch(revisions, process_batch)


def sensitive_agent_contacts(
    data_sources: DataFrame, identifications: DataFrame
) -> DataFrame:
    """Return the agents that handle sensitive data, with their sensitivity flags, owner and environment."""
    sensitive_agents = facts.get_sensitivity_flags(
        data_sources.filter(" OR ".join(SENSITIVITY_FLAGS))
    )
    return sensitive_agents.join(
        facts.get_current_version(identifications, "owner", "environment"),
        AGENT_KEY,
        "left",
    )


def alert_on_incidents(
    lake: Lake, events: DataFrame, data_sources: DataFrame, identifications: DataFrame
) -> DataStreamWriter:
    """Append one row to `incident_alerts` for each incident opened on an agent that handles sensitive data.

    The inventory is snapshotted once, when the stream is defined.
    """
    contacts = Scratch(lake.spark).keep(
        sensitive_agent_contacts(data_sources, identifications)
    )
    open_incidents = events.filter(
        (normalize_label("event_type") == "incident")
        & (normalize_label("status") == "open")
        & not_null(AGENT_KEY)
    )

    def process_batch(batch_df: DataFrame) -> None:
        lake.append_new(
            support.INCIDENT_ALERTS,
            null_safe_join(batch_df, contacts, [AGENT_KEY], "inner"),
            [_EVENT_ID],
        )

    return _for_each_batch(
        open_incidents.select(_EVENT_ID, AGENT_KEY, "event_ts"), process_batch
    )
