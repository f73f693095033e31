"""Query wrappers for the streaming jobs. Each processes all available data from an input feed into a temporary lake."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from govlake.model import support, tables
from govlake.model.feeds import ASSESSMENT_FEED, CARD_DELIVERIES, GOVERNANCE_FEED
from govlake.model.sections import HEADER
from govlake.model.tables import NATURAL_KEY, Table
from govlake.sources.dataset import Dataset, read_inputs
from govlake.sources.lake import Lake
from govlake.streaming import jobs


def _run_stream_job(
    spark: SparkSession,
    sf_dir: str,
    feed: Table,
    job: Callable[..., DataStreamWriter],
    *arguments,
) -> Lake:
    lake = Lake.temporary(spark)
    writer = job(lake, Dataset(spark, sf_dir).stream(feed), *arguments)
    jobs.run_available_now(writer, f"{lake.root.uri}/checkpoints/{job.__name__}")
    return lake


def stream_land_cards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest the card delivery stream and return the resulting raw-layer rows."""
    raw_cards = _run_stream_job(spark, sf_dir, CARD_DELIVERIES, jobs.land_cards).read(
        tables.RAW_CARDS
    )
    return raw_cards.selectExpr(
        "ingest_id",
        "source_system",
        "if(load_status = 'LOADED', agent_id, NULL) AS agent_id",
        "payload_hash",
        "ingested_at",
        "load_status",
        "load_error_message",
        "ingestion_run_id",
    )


def stream_merge_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the SCD Type 2 agent history from the card delivery stream."""
    agents = _run_stream_job(
        spark, sf_dir, CARD_DELIVERIES, jobs.load_cards, [HEADER]
    ).read(tables.AGENTS)
    return agents.select(
        *NATURAL_KEY, "valid_from_ts", *HEADER.fields, "valid_to_ts", "is_current"
    )


def stream_dedup_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate the at-least-once event stream into an exactly-once audit trail."""
    return _run_stream_job(spark, sf_dir, GOVERNANCE_FEED, jobs.append_events).read(
        tables.GOVERNANCE_EVENTS
    )


def stream_event_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count events by type and status over 24-hour windows that slide every six hours."""
    return _run_stream_job(spark, sf_dir, GOVERNANCE_FEED, jobs.count_events).read(
        support.EVENT_COUNTS
    )


def stream_latest_risk(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each agent's latest risk, updated incrementally from the assessment revision stream."""
    return _run_stream_job(spark, sf_dir, ASSESSMENT_FEED, jobs.track_latest_risk).read(
        support.LATEST_RISK
    )


def stream_sensitive_incidents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return an owner alert for each incident opened on an agent that handles sensitive data."""
    inventory = read_inputs(spark, sf_dir, tables.DATA_SOURCES, tables.IDENTIFICATIONS)
    return _run_stream_job(
        spark, sf_dir, GOVERNANCE_FEED, jobs.alert_on_incidents, *inventory
    ).read(support.INCIDENT_ALERTS)
