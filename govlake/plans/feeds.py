"""Load the two flat feeds: risk assessments and governance events."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull

from govlake.facts import fill_missing_scores
from govlake.functions.risk import DEFAULT_POLICY, RiskPolicy
from govlake.identity import (
    STORED_ID,
    build_id_registry,
    with_internal_ids,
    with_stored_ids,
)
from govlake.model.feeds import ASSESSMENT_FEED
from govlake.model.support import ASSESSMENT_REVISIONS
from govlake.model.tables import AGENT_KEY, AGENTS, GOVERNANCE_EVENTS, RISK_ASSESSMENTS
from govlake.operators.frames import conform_to_schema
from govlake.operators.history import build_scd2_history
from govlake.operators.joins import null_safe_join, semi_join
from govlake.operators.latest import latest
from govlake.session import run_concurrently
from govlake.sources.lake import UNDATED, Lake, collect_partition_days

_ASSESSMENT_KEY = "risk_assessment_id"
ASSESSMENT_FIELDS = [
    name
    for name in ASSESSMENT_FEED.columns
    if name not in (_ASSESSMENT_KEY, "ingest_id", "ingested_at")
]


def build_assessment_history(
    revisions: DataFrame, policy: RiskPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Build the SCD Type 2 history of each assessment. Missing scores are filled before revisions are compared."""
    return build_scd2_history(
        fill_missing_scores(revisions, policy), [_ASSESSMENT_KEY], ASSESSMENT_FIELDS
    )


def load_assessments(
    lake: Lake,
    feed: DataFrame,
    policy: RiskPolicy = DEFAULT_POLICY,
    id_registry: DataFrame | None = None,
) -> None:
    """Rebuild the history of the batch's assessments from their revisions, so late arrivals are ordered correctly.

    Before the batch's first day, only revisions that started a version matter, so other old partitions are skipped.
    If `id_registry` is given, agents are resolved by natural key instead of the feed's internal ID.
    """
    affected_keys = feed.select(_ASSESSMENT_KEY).distinct()
    append_revisions = partial(
        lake.append_new, ASSESSMENT_REVISIONS, feed, ["ingest_id"]
    )

    def rebuild_history(revisions: DataFrame) -> None:
        if id_registry is not None:
            revisions = with_internal_ids(revisions, id_registry)
        lake.replace(
            RISK_ASSESSMENTS, build_assessment_history(revisions, policy), affected_keys
        )

    if lake.is_unused(ASSESSMENT_REVISIONS):
        # On the initial load the batch contains every revision, so the history can be built while they are written.
        run_concurrently(
            lake.spark,
            [
                append_revisions,
                partial(
                    rebuild_history,
                    conform_to_schema(feed, ASSESSMENT_REVISIONS.schema),
                ),
            ],
        )
        return
    append_revisions()
    first_day = min(collect_partition_days(ASSESSMENT_REVISIONS, feed), default=UNDATED)
    days = {day for day in lake.stored_days(ASSESSMENT_REVISIONS) if day >= first_day}
    days |= lake.days_matching(RISK_ASSESSMENTS, affected_keys)
    rebuild_history(semi_join(lake.read(ASSESSMENT_REVISIONS, days), affected_keys))


def read_stored_revisions(lake: Lake) -> DataFrame:
    """Read all stored revisions in the feed's schema, with agents mapped to the lake's internal IDs."""
    return with_internal_ids(
        lake.read(ASSESSMENT_REVISIONS), build_id_registry(lake.read(AGENTS))
    )


def read_assessments_with_source_system(lake: Lake) -> DataFrame:
    """Read the stored assessment versions, each with the source system of the revision that started it."""
    version_key = [_ASSESSMENT_KEY, "valid_from_ts"]
    revisions = lake.read(ASSESSMENT_REVISIONS).withColumnRenamed(
        "ingested_at", "valid_from_ts"
    )
    source_systems = latest(
        revisions, version_key, ["ingest_id", "source_system"]
    ).drop("ingest_id")
    return null_safe_join(lake.read(RISK_ASSESSMENTS), source_systems, version_key)


def fill_missing_ids(feed: DataFrame, id_registry: DataFrame) -> DataFrame:
    """Fill null internal IDs from the registry. Only rows with a null ID are joined."""
    filled_df = with_stored_ids(feed.filter(isnull(AGENT_KEY)), id_registry).withColumn(
        AGENT_KEY, col(STORED_ID)
    )
    return feed.filter(isnotnull(AGENT_KEY)).unionByName(filled_df.drop(STORED_ID))


def append_events(lake: Lake, feed: DataFrame) -> None:
    """Append each event to the audit trail once, even if it is redelivered or late. Stored events are immutable."""
    lake.append_new(
        GOVERNANCE_EVENTS,
        feed.withColumnRenamed("ingested_at", "created_ts"),
        ["governance_event_id"],
    )
